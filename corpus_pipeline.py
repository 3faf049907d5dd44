"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and deal out.

Every stage is a function of (spark, docs, base_dir).  All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagweave.llm.decontaminate import contaminated
from tagweave.llm.mixing import mixed_documents
from tagweave.llm.quality import good_documents
from tagweave.llm.queries import LANGUAGE_WEIGHTS, language_labels
from tagweave.llm.sharding import sharded
from tagweave.llm.simhash import near_duplicates
from tagweave.llm.store import hinted, written
from tagweave.sources.tables import read_table

LISTED_COPIES = 500_000


def drop_bad(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each near-duplicate group, the document with the smallest id stays, once."""
    groups = near_duplicates(docs, shingle=4, max_bits=4)
    gone = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    twice = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    # Every task holds the copies' ids if they are few enough.  Otherwise they are hashed, and no text is sorted.
    few = gone.limit(LISTED_COPIES + 1).count() <= LISTED_COPIES
    kept = docs.join(gone.hint("broadcast" if few else "shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
    if twice.isEmpty():
        return kept
    repeated = kept.join(hinted(twice), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(hinted(twice), "doc_id", "left_anti").select(docs.columns).unionByName(repeated.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    leaks = written(contaminated(docs, read_table(spark, base_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(hinted(leaks), "doc_id", "left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents are repeated as often as the languages' target shares ask for; none is lost."""
    labelled = language_labels(docs, read_table(spark, base_dir, "labels"))
    return mixed_documents(docs, labelled, LANGUAGE_WEIGHTS, least=1.0, growth=1.25)


def deal_out(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharded(docs)


STAGES = [
    ("quality rules", drop_bad),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("language mix", mix_languages),
    ("shards", deal_out),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written before the next begins."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
