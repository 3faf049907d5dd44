"""Reading the input tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables, one Parquet file or folder each, under a base folder:
#   doc_texts    documents as rows of text, several versions per document
#   doc_files    a binary listing of a folder of mixed files
#   tag_index    the write log of an existing search index
#   pos_lexicon  raw lines of a part-of-speech dictionary
#   word_lists   raw lines of the stop list and the user dictionary
#   documents    a multilingual table of prose (doc_id, text, ...)
TABLES = ("doc_texts", "doc_files", "tag_index", "pos_lexicon", "word_lists", "documents")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
