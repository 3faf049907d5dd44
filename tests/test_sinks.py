"""Sinks and readers: exact round trips of records and files, and dense numbering."""

from __future__ import annotations

import os
import tempfile

from tagweave.operators.documents import assign_doc_ids
from tagweave.operators.records import write_records
from tagweave.sources.files import read_folder

RECORDS = "document string, title string, keywords array<string>, topic int, rate double, content string"


def test_records_round_trip(spark):
    rows = [("/d/1", "关于发票的通知", ["发票", "税率"], 3, 0.25, "正文"), ("/d/2", "", [], 0, 1.0, " ")]
    df = spark.createDataFrame(rows, RECORDS)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for fmt in ("parquet", "json"):
        write_records(df, f"{root}/{fmt}", fmt)
        back = spark.read.schema(RECORDS).format(fmt).load(f"{root}/{fmt}")
        assert sorted(map(tuple, back.collect())) == sorted((r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows)


def test_read_folder_gives_the_file_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/a/b")
    with open(f"{root}/a/b/x.txt", "wb") as f:
        f.write("税务".encode("utf-8"))
    df = read_folder(spark, root)
    assert df.columns == ["path", "modification_time", "length", "content"]
    row = df.first()
    assert row.path.endswith("/a/b/x.txt") and row.length == 6 and bytes(row.content) == "税务".encode("utf-8")


def test_dense_numbers_ignore_partitioning(spark):
    ids = [(i * 7919 % 1000,) for i in range(1000)]
    for parts in (1, 5):
        df = spark.createDataFrame(ids, "doc_id long").repartition(parts)
        got = sorted((r.doc_id, r.seq) for r in assign_doc_ids(df).collect())
        assert got == [(d, i) for i, d in enumerate(sorted(x[0] for x in ids))]
