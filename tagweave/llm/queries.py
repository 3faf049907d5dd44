"""The jobs of this package over a folder of tables: each takes (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.sources.tables import read_table

from . import (decontaminate, exact_dedup, license_scan, merkle, mixing, quality, ranked_search, repeats, sharding, simhash,
               token_counts, toxicity)

# A document of more tokens does not fit the model's context.
CONTEXT_TOKENS = 1024
# The languages' shares of the tokens in the mix.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_scan.license_report(read_table(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context."""
    merges = token_counts.load_merges(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return (token_counts.count_tokens(read_table(spark, base_dir, "documents"), merges)
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without its passages that occur more than once."""
    return repeats.remove_repeats(read_table(spark, base_dir, "documents")).drop("kept")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight equal shards of all documents."""
    return sharding.sharded(read_table(spark, base_dir, "documents"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document."""
    return toxicity.toxicity_report(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that the languages get their shares of the tokens."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.mixed(docs, language_labels(docs, read_table(spark, base_dir, "labels")), LANGUAGE_WEIGHTS)


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The reviewed documents with their language as the domain."""
    return docs.select("doc_id", "lang").join(labels.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.col("lang").alias("domain"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document that stays for every document with the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in the dataset's Merkle trees, with its proof checked on a changed copy.

    In the copy, about a seventh of the documents have another length on record; their proofs must fail.
    """
    docs = read_table(spark, base_dir, "documents")
    digest = lambda n_chars: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(changed, digest(F.col("n_chars") + 1)).alias("copy"))
    found = merkle.manifest(rows, "lang", "doc_id")
    siblings = F.filter(F.concat("siblings", "part_siblings"), lambda s: s.isNotNull())
    subroot = merkle.folded(F.coalesce("copy", "leaf"), F.col("index"), F.col("siblings"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(F.transform(siblings, merkle.hex_text), ""), 256).alias("proof_sha256"),
        merkle.folded(subroot, F.col("part_index"), F.col("part_siblings")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
