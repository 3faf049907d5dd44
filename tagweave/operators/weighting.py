"""Term weighting: document frequency, TF-IDF, hashed features and top terms.

TF-IDF here is unnormalised ``tf * ln((N + 1) / (df + 1))`` with ``N`` all
documents, token-less ones included; it uses every filtered token, so the
vocabulary cap does not apply.  Top terms are a per-document ranking window,
which Spark plans as a window group limit (each task keeps the first rows of
each document before the final sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.functions.hashing import HASH_WIDTH, java_hash_bucket
from tagweave.operators.counts import exploded_terms

TOP_TERMS = 4
LETTER_RUN = r"\p{L}+"


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """``doc_id, term, tf``: the count of each distinct term in each document."""
    return occurrence_counts(exploded_terms(tokens))


def occurrence_counts(terms: DataFrame) -> DataFrame:
    """``doc_id, term, tf`` from one row per token occurrence (``doc_id, term``)."""
    return terms.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def idf_value(df: F.Column, n_docs: int) -> F.Column:
    """``ln((N + 1) / (df + 1))``, natural log, no minimum document frequency."""
    return F.log(F.lit(float(n_docs + 1)) / (df + 1))


def inverse_doc_freq(tf: DataFrame, n_docs: int, key: str = "term") -> DataFrame:
    """``key, df, idf`` from per-document counts over ``n_docs`` documents.

    ``n_docs`` is a number rather than a joined table, so the planner sees
    the IDF table's real size and can broadcast it or shuffle it by key.
    """
    # Reading ``tf`` keeps the per-document aggregate identical to the one the
    # score join reads, so Spark reuses its shuffle instead of tokenising twice.
    df = tf.groupBy(key).agg(F.count_if(F.col("tf") > 0).alias("df"))
    return df.select(key, "df", idf_value(F.col("df"), n_docs).alias("idf"))


def document_count(tokens: DataFrame) -> int:
    """The number of documents, token-less ones included (a count that reads no text)."""
    return tokens.select("doc_id").count()


def tfidf_scores(tf: DataFrame, idf: DataFrame, key: str = "term") -> DataFrame:
    """``doc_id, key, tf, score`` with ``score = tf * idf``."""
    return tf.join(idf.select(key, "idf"), key).select(
        "doc_id", key, "tf", (F.col("tf") * F.col("idf")).alias("score"))


def top_terms(scores: DataFrame, n: int = TOP_TERMS, tie_cols: list | None = None) -> DataFrame:
    """The ``n`` best rows of each document by score, then ``tie_cols`` ascending; adds ``rank``."""
    ties = [F.col(c).asc() for c in (tie_cols or ["term"])]
    w = Window.partitionBy("doc_id").orderBy(F.col("score").desc(), *ties)
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def collapse_tied_scores(top: DataFrame) -> DataFrame:
    """Keep one row per (document, score), the greatest term, and renumber ``rank``.

    This reproduces keywords kept in a map keyed by score, where a later term
    with the same score replaced an earlier one.
    """
    best = top.groupBy("doc_id", "score").agg(F.max("term").alias("term"))
    w = Window.partitionBy("doc_id").orderBy(F.col("score").desc())
    return best.select("doc_id", F.row_number().over(w).cast("int").alias("rank"), "term", "score")


def hashed_tf(tf: DataFrame, width: int = HASH_WIDTH) -> DataFrame:
    """``doc_id, bucket, tf``: term counts summed per hash bucket (colliding terms merge)."""
    return (tf.withColumn("bucket", java_hash_bucket(F.col("term"), width))
            .groupBy("doc_id", "bucket").agg(F.sum("tf").cast("long").alias("tf")))


def bucket_terms(tokens: DataFrame, width: int = HASH_WIDTH) -> DataFrame:
    """``bucket, term, n_terms``: each used bucket's least term and how many terms share it."""
    terms = exploded_terms(tokens).select("term").distinct()
    return (terms.withColumn("bucket", java_hash_bucket(F.col("term"), width))
            .groupBy("bucket").agg(F.min("term").alias("term"), F.count(F.lit(1)).alias("n_terms")))


def top_hashed_terms(htf: DataFrame, buckets: DataFrame, n_docs: int, n: int = TOP_TERMS) -> DataFrame:
    """``doc_id, rank, bucket, term, score``: top buckets by TF-IDF, shown through their term.

    The bucket table has at most ``width`` rows, so it is broadcast.
    """
    idf = inverse_doc_freq(htf, n_docs, key="bucket")
    scores = tfidf_scores(htf, idf, key="bucket")
    named = scores.join(F.broadcast(buckets.select("bucket", "term")), "bucket")
    return top_terms(named, n, tie_cols=["term", "bucket"]).select("doc_id", "rank", "bucket", "term", "score")


def letter_run_tokens(docs: DataFrame, text_col: str = "text", min_len: int = 2) -> DataFrame:
    """``doc_id, tokens``: lower-cased runs of Unicode letters of at least ``min_len`` characters."""
    runs = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(LETTER_RUN), 0)
    toks = F.filter(F.transform(runs, lambda r: F.lower(r)), lambda r: F.length(r) >= min_len)
    return docs.select("doc_id", toks.alias("tokens"))


def top_tfidf(tokens: DataFrame, n_docs: int, n: int = TOP_TERMS) -> DataFrame:
    """``doc_id, rank, term, score``: the ``n`` most distinctive terms of each document.

    ``tokens`` is ``doc_id, tokens``; ``n_docs`` counts every document,
    token-less ones included.
    """
    tf = term_frequencies(tokens)
    idf = inverse_doc_freq(tf, n_docs)
    return top_terms(tfidf_scores(tf, idf), n).select("doc_id", "rank", "term", "score")
