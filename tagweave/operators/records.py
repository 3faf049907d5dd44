"""Assembling tagged records: topic, terms, title and keywords per document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions.keywords import clean_title, extract_title, merge_keywords

RECORD_FIELDS = ["document", "title", "keywords", "topic", "rate", "content"]


def doc_terms(top: DataFrame) -> DataFrame:
    """``doc_id, doc_terms``: each document's top terms as an array in rank order."""
    g = top.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("rt"))
    return g.select("doc_id", F.transform("rt", lambda x: x["term"]).alias("doc_terms"))


def assemble_documents(dominant: DataFrame, docs: DataFrame, top: DataFrame) -> DataFrame:
    """Inner joins on doc_id: topic and rate, path, first line, content and the top terms.

    The narrow tables are joined first and the text last, so the widest rows
    cross only one shuffle.
    """
    narrow = dominant.join(doc_terms(top), "doc_id")
    return narrow.join(docs, "doc_id").select(
        "doc_id", "topic", "rate", "path", "first_line", "content", "doc_terms")


def attach_topic_terms(assembled: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``topic_terms``, the word list of the document's dominant topic.

    The label table has one row per topic, so it is broadcast.
    """
    lab = F.broadcast(labels.select("topic", F.col("terms").alias("topic_terms")))
    return assembled.join(lab, "topic")


def document_titles(docs: DataFrame) -> DataFrame:
    """``doc_id, title``: the title rules on the content, then the heading markers deleted."""
    return docs.select("doc_id", clean_title(extract_title(F.col("content"))).alias("title"))


def tag_records(with_terms: DataFrame) -> DataFrame:
    """Tagged records: ``document, title, keywords, topic, rate, content, first_line``."""
    return with_terms.select(
        F.col("path").alias("document"),
        clean_title(extract_title(F.col("content"))).alias("title"),
        merge_keywords(F.col("doc_terms"), F.col("topic_terms")).alias("keywords"),
        "topic", "rate", "content", "first_line")


def format_records(records: DataFrame) -> DataFrame:
    """Six string fields for the search index; keywords joined with ','."""
    return records.select(
        "document", "title",
        F.array_join("keywords", ",").alias("keywords"),
        F.col("topic").cast("string").alias("topic"),
        F.col("rate").cast("string").alias("rate"),
        "content")


def write_records(records: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write records as a table (``parquet``) or as JSON lines (``json``)."""
    if fmt not in ("parquet", "json"):
        raise ValueError("fmt must be 'parquet' or 'json'")
    records.write.mode(mode).format(fmt).save(path)
