"""Corpus counts and the topic-model vocabulary.

All inputs are the token table ``doc_id, tokens array<string>, n_tokens``.
Counts are hash aggregates with map-side combining, so a term that fills a
third of the corpus is reduced on every map task before it is shuffled.
"""

from __future__ import annotations

import math
from typing import Iterator

import pandas as pd
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.operators.util import broadcast_if_small, dense_sequence

VOCAB_SIZE = 30_000


def exploded_terms(tokens: DataFrame) -> DataFrame:
    """``doc_id, term``: one row per token occurrence."""
    return tokens.select("doc_id", F.explode("tokens").alias("term"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """``term, n``: occurrences of each term in the whole corpus."""
    return exploded_terms(tokens).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def distinct_terms(tokens: DataFrame) -> DataFrame:
    """One row: ``n_terms, n_tokens, n_docs`` (token-less documents counted)."""
    counts = term_counts(tokens).agg(F.count(F.lit(1)).alias("n_terms"),
                                     F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_tokens"))
    docs = tokens.agg(F.count(F.lit(1)).alias("n_docs"))
    return counts.crossJoin(docs)


def build_vocabulary(counts: DataFrame, size: int = VOCAB_SIZE, min_count: int = 1) -> DataFrame:
    """``term_id, term, n``: the ``size`` most frequent terms (-1: all), numbered by falling count.

    Ties are broken by term in code-point order.  The terms are range-partitioned
    and numbered with per-partition offsets, whatever the size.
    """
    eligible = counts.where(F.col("n") >= min_count)
    keyed = eligible.withColumn("neg_n", -F.col("n"))
    numbered = dense_sequence(keyed, ["neg_n", "term"], out_col="term_id")
    if size >= 0:
        numbered = numbered.where(F.col("term_id") < size)
    return numbered.select(F.col("term_id").cast("int"), "term", "n")


def doc_term_matrix(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """``doc_id, term_id, tf``: per-document counts of vocabulary terms only."""
    v = broadcast_if_small(vocab.select("term", "term_id"))
    return (exploded_terms(tokens).join(v, "term")
            .groupBy("doc_id", "term_id").agg(F.count(F.lit(1)).alias("tf")))


def corpus_summary(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row: ``n_docs, vocab_size, n_tokens`` (in-vocabulary tokens only)."""
    docs = tokens.agg(F.count(F.lit(1)).alias("n_docs"))
    v = vocab.agg(F.count(F.lit(1)).alias("vocab_size"),
                  F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_tokens"))
    return docs.crossJoin(v).select("n_docs", "vocab_size", "n_tokens")


def vectorizer(vocab: DataFrame, output_col: str = "features") -> CountVectorizerModel:
    """A count vectoriser whose vector index ``i`` is vocabulary term ``term_id = i``.

    The vocabulary is bounded by its size parameter, so it travels to the
    tasks inside the vectoriser; documents are vectorised where they lie,
    without a shuffle.
    """
    terms = [r["term"] for r in vocab.orderBy("term_id").select("term").toLocalIterator()]
    return CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol=output_col)


def count_vectors(tokens: DataFrame, vocab: DataFrame, output_col: str = "features",
                  model: CountVectorizerModel | None = None) -> DataFrame:
    """``doc_id, features``: sparse count vectors over the vocabulary, for the topic model."""
    model = model or vectorizer(vocab, output_col)
    return model.transform(tokens.select("doc_id", "tokens")).select("doc_id", model.getOutputCol())


def approx_distinct_terms(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: ``n_terms_est`` (HyperLogLog++, relative error ``rsd``) and exact ``n_docs``."""
    est = exploded_terms(tokens).agg(F.approx_count_distinct("term", rsd).cast("long").alias("n_terms_est"))
    docs = tokens.agg(F.count(F.lit(1)).alias("n_docs"))
    return est.crossJoin(docs)


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Reduce counters by the (k+1)-th largest value and keep those still positive (at most k)."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def approx_frequent_terms(tokens: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """``term, n_est``: every term above ``support`` of all tokens, in one pass.

    Each task folds its documents into a Misra-Gries summary of
    ``k = ceil(1/error)`` counters and ships only that summary and its token
    total; summaries are merged by adding counters and again keeping the
    ``k`` largest less the next one.  An estimate is never above the true
    count and at most ``error * T`` below it, so terms with
    ``n_est >= (support - error) * T`` include every term with ``n >= support * T``.
    """
    k = math.ceil(1.0 / error - 1e-9)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local: pd.Series | None = None
        total = 0
        for pdf in batches:
            flat = pdf["tokens"].explode().dropna()
            total += len(flat)
            vc = flat.value_counts()
            local = vc if local is None else local.add(vc, fill_value=0)
            local = _misra_gries(local, k)
        if local is None:
            local = pd.Series(dtype="int64")
        out = pd.DataFrame({"term": local.index.astype(str), "c": local.values.astype("int64"),
                            "total": 0})
        yield pd.concat([out, pd.DataFrame({"term": [None], "c": [0], "total": [total]})])

    summaries = tokens.select("tokens").mapInPandas(summarise, "term string, c long, total long")
    summaries = summaries.cache()
    total = summaries.agg(F.sum("total")).first()[0] or 0
    merged = summaries.where(F.col("term").isNotNull()).groupBy("term").agg(F.sum("c").alias("c"))
    # The (k+1)-th largest merged counter, from a bounded top-k; counters
    # above it, less it, form the merged summary (at most k terms).
    top = merged.orderBy(F.col("c").desc()).limit(k + 1).agg(F.count(F.lit(1)).alias("m"), F.min("c").alias("c"))
    m, low = top.first()
    cut = low if m == k + 1 else 0
    threshold = (support - error) * total
    return (merged.where(F.col("c") > F.lit(cut))
            .select("term", (F.col("c") - F.lit(cut)).alias("n_est"))
            .where(F.col("n_est") >= F.lit(threshold)))
