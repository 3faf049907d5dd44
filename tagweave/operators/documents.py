"""From the raw document feed to the documents table.

The feed (``doc_texts``) holds several versions of a document, rows delivered
twice and versions that arrive late.  ``latest_document_versions`` reduces it
to one current row per document; ``prepare_documents`` cleans and projects the
text the rest of the job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions.text import first_line, flatten_content, normalize_whitespace, strip_scheme
from tagweave.operators.util import dense_sequence

DOCUMENT_COLUMNS = ["doc_id", "path", "source", "text", "updated_at"]


def latest_document_versions(doc_texts: DataFrame) -> DataFrame:
    """One row per doc_id: the current version.

    The winner has the greatest ``updated_at``, then the greatest
    ``ingested_at``, then the greatest text (code-point order, null lowest);
    path and source break any remaining tie so the result is deterministic.
    A ``max`` over a struct with strings is a sort aggregate; its map side
    combines repeated deliveries and versions before the shuffle, and a late
    older version can never win.
    """
    best = F.max(F.struct("updated_at", "ingested_at", "text", "path", "source")).alias("v")
    return (doc_texts.groupBy("doc_id").agg(best)
            .select("doc_id", "v.path", "v.source", "v.text", "v.updated_at"))


def normalize_whitespace_rows(doc_texts: DataFrame) -> DataFrame:
    """Every feed row with its normalised text and whether it became empty."""
    norm = normalize_whitespace(F.col("text"))
    return (doc_texts.select("doc_id", "ingested_at", norm.alias("text"))
            .withColumn("empty", F.col("text") == F.lit("")))


def prepare_documents(latest: DataFrame) -> DataFrame:
    """The documents table: ``doc_id, path, first_line, content``.

    Text is normalised and rows that become '' are dropped (text of only
    spaces stays).  ``path`` loses a leading ``file:``; ``first_line`` is the
    text before the first line break ('' for one-line text); ``content`` is
    the text on one line, which the title rules and the segmenter read.
    """
    norm = latest.select("doc_id", "path", normalize_whitespace(F.col("text")).alias("text"))
    kept = norm.where(F.length("text") > 0)
    return kept.select(
        "doc_id",
        strip_scheme(F.col("path")).alias("path"),
        first_line(F.col("text")).alias("first_line"),
        flatten_content(F.col("text")).alias("content"),
    )


def assign_doc_ids(docs: DataFrame, order_col: str = "doc_id", out_col: str = "seq") -> DataFrame:
    """Dense 0-based numbers in ``order_col`` order, independent of partitioning."""
    return dense_sequence(docs.select(order_col), [order_col], out_col=out_col).select(order_col, out_col)
