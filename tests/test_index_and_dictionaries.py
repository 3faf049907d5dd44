"""Index comparison and synchronisation, dictionary files, binary Office text and topic coherence on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import struct

import pytest

from tagweave.operators import index, segment, topics
from tagweave.sources import lexicon

T = [dt.datetime(2020, 1, d) for d in range(1, 10)]
FIELDS = "document string, title string, keywords string, topic string, rate string, content string"


def record(document, title="t", rate="0.5"):
    return (document, title, "k", "1", rate, "c")


def test_index_diff_names_the_changed_fields(spark):
    stored = spark.createDataFrame([record("a"), record("b"), record("c"), record("d", None)], FIELDS)
    new = spark.createDataFrame([record("a", rate="5E-1"), record("b", "T", "0.6"), record("e"), record("e", "s"), record("d", None)], FIELDS)
    got = {r.document: (r.change, r.changed_fields) for r in index.index_diff(stored, new).collect()}
    assert got == {"a": ("keep", []), "b": ("change", ["title", "rate"]), "c": ("keep", []), "d": ("keep", []), "e": ("add", [])}
    written = index.upsert_index_records(stored, new)
    assert {r.change for r in index.index_diff(written, new).collect()} == {"keep"}


def test_sync_removes_retags_adds_and_keeps(spark):
    stored = spark.createDataFrame([(*record(d), t) for d, t in (("same", T[5]), ("changed", T[1]), ("gone", T[5]), ("emptied", T[1]))],
                                   FIELDS + ", indexed_at timestamp")
    corpus = spark.createDataFrame([("same", T[5]), ("changed", T[2]), ("emptied", T[2]), ("new", T[2]), ("blank", T[2])],
                                   "document string, updated_at timestamp")
    assert {r.document for r in index.outdated(stored, corpus).collect()} == {"changed", "emptied", "new", "blank"}
    new = spark.createDataFrame([record("changed", "n"), record("new", "n")], FIELDS)
    got = {r.document: (r.action, r.title) for r in index.sync_actions(stored, corpus, new).collect()}
    assert got == {"same": ("keep", "t"), "changed": ("retag", "n"), "gone": ("remove", None), "emptied": ("remove", None), "new": ("add", "n")}


def test_dictionary_files_are_numbered_however_they_are_divided(spark, tmp_path):
    lines = [f"词{i % 700} {'nav'[i % 3]}{i}" for i in range(2000)]
    (tmp_path / "pos.txt").write_bytes("﻿".encode() + "".join(x + ("\r\n", "\n", "\r")[i % 3] for i, x in enumerate(lines)).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = [(r.line_no, r.line.lstrip("﻿")) for r in lexicon.read_lines(spark, str(tmp_path / "pos.txt")).orderBy("line_no").collect()]
            assert got == list(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_one_pass_and_joined_segmentation_agree(spark):
    words = spark.createDataFrame([("ext", i, w) for i, w in enumerate(["甲乙", "甲乙丙丁", "丙丁戊", "乙丙"])] + [("stop", 1, "Old")],
                                  "list_name string, line_no long, line string")
    d = segment.Dictionaries.from_lines(None, words)
    docs = spark.createDataFrame([(1, "甲乙丙丁戊甲乙丙 OLD x9"), (2, ""), (3, None), (4, "甲" * 65_000 + "乙丙")], "doc_id long, content string")
    rows = lambda df: sorted(map(tuple, df.collect()))
    small = docs.where("doc_id < 4")
    assert rows(segment.segment_text(small, d)) == rows(segment.joined_segments(small, d))
    got = {r.doc_id: r.tokens for r in segment.tokenize_documents(docs, d, classes=None).collect()}
    assert got == {1: ["甲乙丙丁", "甲乙", "x9"], 2: [], 3: [], 4: ["甲乙"]}


def test_coherence_counts_shared_documents(spark):
    tokens = spark.createDataFrame([(1, ["x", "y", "x"]), (2, ["x"]), (3, ["x", "z"]), (4, ["x"]), (5, [])], "doc_id long, tokens array<string>")
    tops = spark.createDataFrame([(0, 1, "x"), (0, 2, "y"), (1, 1, "y"), (2, 1, "z"), (2, 2, "y"), (2, 3, "x")], "topic int, rank int, term string")
    got = {r.topic: (r.terms, r.coherence) for r in topics.topic_coherence(tops, tokens).collect()}
    assert got[0] == (["x", "y"], pytest.approx(math.log(2 / 4))) and got[1] == (["y"], 0.0)
    assert got[2][1] == pytest.approx(math.log(1 / 1) + math.log(2 / 1) + math.log(2 / 1))
