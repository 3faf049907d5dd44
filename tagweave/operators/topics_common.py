"""Topic tables shared by the fitted model and the deterministic stand-in.

A topic table is ``topic, rank, term, weight``; a mixture table is
``doc_id, distribution array<double>`` with one weight per topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.operators.counts import exploded_terms
from tagweave.operators.util import broadcast_if_small

TOPIC_TERMS = 15
STANDIN_K = 50


def first_code_point(term: F.Column) -> F.Column:
    """The Unicode code point of the first character of ``term``."""
    return F.conv(F.hex(F.encode(F.substring(term, 1, 1), "UTF-32")), 16, 10).cast("long")


def standin_term_topics(vocab: DataFrame, k: int = STANDIN_K) -> DataFrame:
    """``term_id, term, n, topic``: a deterministic topic per vocabulary term (first code point mod k)."""
    return vocab.withColumn("topic", F.pmod(first_code_point(F.col("term")), F.lit(k)).cast("int"))


def standin_topics(term_topics: DataFrame, n: int = TOPIC_TERMS) -> DataFrame:
    """``topic, rank, term, weight``: a topic's heaviest ``n`` terms, weight = n over the topic's total."""
    w = Window.partitionBy("topic").orderBy(F.col("n").desc(), F.col("term").asc())
    total = F.sum("n").over(Window.partitionBy("topic"))
    ranked = term_topics.select("topic", "term", "n", F.row_number().over(w).cast("int").alias("rank"),
                                (F.col("n") / total).alias("weight"))
    return ranked.where(F.col("rank") <= n).select("topic", "rank", "term", "weight")


def standin_mixtures(tokens: DataFrame, term_topics: DataFrame, k: int = STANDIN_K) -> DataFrame:
    """``doc_id, distribution``: each document's share of in-vocabulary tokens per topic.

    Documents without in-vocabulary tokens get no row.
    """
    tt = broadcast_if_small(term_topics.select("term", "topic"))
    per_topic = (exploded_terms(tokens).join(tt, "term")
                 .groupBy("doc_id", "topic").agg(F.count(F.lit(1)).alias("c")))
    per_doc = per_topic.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("topic", "c"))).alias("m"),
        F.sum("c").alias("total"))
    dist = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda t: F.coalesce(F.element_at("m", t), F.lit(0)) / F.col("total"))
    return per_doc.select("doc_id", dist.alias("distribution"))


def dominant_topic(mixtures: DataFrame) -> DataFrame:
    """``doc_id, topic, rate``: the largest weight and its index; a tie goes to the highest index."""
    best = F.array_max(F.transform("distribution", lambda r, i: F.struct(r.alias("r"), i.alias("i"))))
    return mixtures.select("doc_id", best.alias("b")).select(
        "doc_id", F.col("b.i").cast("int").alias("topic"), F.col("b.r").alias("rate"))


def topic_labels(topics: DataFrame) -> DataFrame:
    """``topic, terms, label``: each topic's terms in rank order, and joined with ','."""
    grouped = topics.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("rt"))
    terms = F.transform("rt", lambda x: x["term"])
    return grouped.select("topic", terms.alias("terms"), F.array_join(terms, ",").alias("label"))
