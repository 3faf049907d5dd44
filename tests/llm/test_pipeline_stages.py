"""Every stage of the corpus pipeline on small made-up rows: odd rows, empty tables and clashing column names."""

from __future__ import annotations

import collections
import random

import pytest

import corpus_pipeline
from tagweave.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, row string, tokens int, hash string, node int"
WORDS = {"en": "river stone garden window market", "de": "fluss stein garten fenster markt"}


def made_up(lang: str, seed: int, n: int = 40) -> str:
    """Words of one language, each with a random ending so that no two texts are alike."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice("abcdefghij") * rng.randint(0, 2) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, "r", 1, None, 2) for i, text, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a documents, a benchmark and a labels table."""
    base = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, made_up("en" if i % 3 else "de", i), "en" if i % 3 else "de", "a" if i % 2 else None) for i in range(60)]
    rows += [(60, rows[7][1], "en", "a"), (61, rows[7][1].upper(), None, "b"), (62, None, None, None), (63, "", "en", "a"),
             (64, "one two", "en", "a"), (5, rows[5][1], "en", "a"), (65, made_up("en", 99, 30000), "en", "a")]
    table(spark, rows).write.parquet(f"{base}/documents.parquet")
    item = " ".join(rows[11][1].split()[5:30])
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def ids(frame):
    return collections.Counter(r.doc_id for r in frame.select("doc_id").collect())


def test_pipeline_drops_bad_repeated_and_leaked_documents(spark, tables):
    got = corpus_pipeline.run(spark, tables)
    found = set(ids(got))
    assert found == set(range(60)) - {11} | {65}
    slots = collections.defaultdict(list)
    for r in got.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_no_rows_and_keep_the_columns(spark, tables, name, stage):
    docs = table(spark, [])
    got = stage(spark, docs, tables)
    assert got.count() == 0
    assert name == corpus_pipeline.STAGES[-1][0] or got.columns == docs.columns


def test_repeated_rows_follow_the_copies(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").dropDuplicates(["doc_id"])
    labelled = docs.selectExpr("doc_id", "lang AS domain").where("doc_id < 50")
    targets = {"en": 0.3, "de": 0.7}
    want = {r.doc_id: r.copies for r in mixing.mixed(docs, labelled, targets, 1.0, 1.25).collect()}
    got = mixing.mixed_documents(docs, labelled, targets, 1.0, 1.25)
    assert got.columns == docs.columns and ids(got) == want and max(want.values()) > 1
