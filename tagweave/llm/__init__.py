"""Preparing text for language-model training: scans, filters, deduplication, mixing and sharding."""
