"""Replaying the index write log, merging records and bulk-load lines."""

from __future__ import annotations

import datetime as dt
import json

from tagweave.operators.index import bulk_index_lines, current_index_state, upsert_index_records

SCHEMA = ("document string, title string, keywords string, topic string, rate string, content string, "
          "indexed_at timestamp")


def test_replay_and_merge(spark):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    log = spark.createDataFrame([
        ("/d/1", "old", "a", "1", "0.1", "c", t0), ("/d/1", "new", "a,b", "2", "0.2", "c", t1),
        ("/d/1", "new", "a,b", "2", "0.2", "c", t1), ("/d/2", None, "", "", "0.5", "c", t0),
        ("/d/2", "x", "", "", "0.5", "c", t0), ("/d/3", "t", "k", "3", "0.3", "c", t0)], SCHEMA)
    state = {r.document: r for r in current_index_state(log).collect()}
    assert state["/d/1"].title == "new" and state["/d/2"].title == "x" and len(state) == 3
    new = spark.createDataFrame([("/d/1", "t1", "k1", "4", "0.4", "c1"), ("/d/9", "t9", "k9", "5", "0.5", "c9")],
                                "document string, title string, keywords string, topic string, rate string, content string")
    merged = {r.document: r for r in upsert_index_records(current_index_state(log), new).collect()}
    assert set(merged) == {"/d/1", "/d/2", "/d/3", "/d/9"}
    assert merged["/d/1"].title == "t1" and merged["/d/1"].from_run
    assert merged["/d/3"].title == "t" and not merged["/d/3"].from_run


def test_bulk_lines(spark):
    recs = spark.createDataFrame([("/d/1", None, "税务,发票", "3", "0.5", "正文 \"q\"")],
                                 "document string, title string, keywords string, topic string, rate string, content string")
    row = bulk_index_lines(recs, "docs/tag").first()
    assert json.loads(row.action) == {"index": {"_index": "docs", "_type": "tag", "_id": "/d/1"}}
    assert json.loads(row.source) == {"document": "/d/1", "title": None, "keywords": "税务,发票", "topic": "3",
                                      "rate": "0.5", "content": "正文 \"q\""}


def test_two_records_of_a_run_are_merged_the_same_way_in_any_order(spark):
    from tagweave.operators.index import INDEX_FIELDS, upsert_index_records
    schema = ", ".join(f"{c} string" for c in INDEX_FIELDS)
    record = lambda title: tuple("d" if c == "document" else title for c in INDEX_FIELDS)
    old = spark.createDataFrame([record("z")], schema)
    results = [[tuple(r) for r in upsert_index_records(old, spark.createDataFrame(new, schema).coalesce(1)).collect()]
               for new in ([record("a"), record("b")], [record("b"), record("a")])]
    assert results[0] == results[1] and "b" in results[0][0]
