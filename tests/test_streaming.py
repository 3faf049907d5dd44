"""Streaming jobs on small feeds landed by the test, against the batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from tagweave.operators.documents import latest_document_versions, prepare_documents
from tagweave.operators.index import current_index_state
from tagweave.sources.files import extraction_outcomes
from tagweave.streaming import ingest, latest

FEED = "doc_id long, path string, source string, text string, updated_at timestamp, ingested_at timestamp"
T = [dt.datetime(2020, 1, d) for d in range(1, 10)]
ROWS = [
    (1, "file:/c/1.txt", "s", "甲乙丙 old", T[1], T[1]),
    (2, "file:/c/2.txt", "s", "乙丙丁", T[1], T[2]),
    (1, "file:/c/1.txt", "s", "甲乙丙丁 new", T[3], T[3]),
    (2, "file:/c/2.txt", "s", "乙丙丁", T[1], T[2]),          # delivered twice
    (3, "file:/c/3.txt", None, None, T[2], T[4]),
    (1, "file:/c/1.txt", "s", "甲乙 late older", T[2], T[5]),  # arrives late with an older version
    (3, "file:/c/3.txt", None, "甲乙", T[5], T[6]),
]


def land(spark, rows, schema, per_file=2):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(0, len(rows), per_file):
        part = f"{folder}/staging-{i}"
        spark.createDataFrame(rows[i:i + per_file], schema).coalesce(1).write.parquet(part)
        src = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        target = f"{folder}/files/part-{i:04d}.parquet"
        os.makedirs(f"{folder}/files", exist_ok=True)
        with open(f"{part}/{src}", "rb") as a, open(target, "wb") as b:
            b.write(a.read())
        os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))
    return f"{folder}/files", spark.createDataFrame([], schema).schema


def stream_of(spark, landing, schema, per_trigger=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger).parquet(landing)


def test_latest_documents_stream_equals_batch_and_survives_restart(spark):
    landing, schema = land(spark, ROWS, FEED)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, ck = f"{work}/table", f"{work}/ck"
    # First run sees only some files, the restart the rest.
    q = latest.start_upsert(stream_of(spark, landing, schema), table, ck, latest.DOCUMENT_KEY, latest.DOCUMENT_ORDER,
                            available_now=False, processing_time="1 second", compact_every=1)
    ingest.stop_after_batches(q, 1)
    got = latest.stream_latest_documents(spark, stream_of(spark, landing, schema), table, ck)
    batch = latest_document_versions(spark.createDataFrame(ROWS, FEED))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
    assert {r.doc_id: r.text for r in got.collect()}[1] == "甲乙丙丁 new"


def test_index_stream_equals_replayed_log(spark):
    schema = "document string, title string, keywords string, topic string, rate string, content string, indexed_at timestamp"
    rows = [("/d/1", "b", "", "1", "0.1", "c", T[2]), ("/d/1", "a", "", "1", "0.1", "c", T[5]),
            ("/d/2", "x", "", "2", "0.2", "c", T[1]), ("/d/1", "z", "", "1", "0.1", "c", T[3]),
            ("/d/2", "y", "", "2", "0.2", "c", T[1]), ("/d/2", "y", "", "2", "0.2", "c", T[1])]
    landing, sch = land(spark, rows, schema)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = latest.stream_index_upsert(spark, stream_of(spark, landing, sch), f"{work}/t", f"{work}/ck")
    want = current_index_state(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_file_ingest_stream_restart_writes_each_file_once(spark):
    files = [(f"file:/in/{i}.txt", T[i % 9], 3, bytearray(f"文{i}".encode("utf-8"))) for i in range(9)]
    schema = "path string, modification_time timestamp, length long, content binary"
    landing, sch = land(spark, files, schema)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ck = f"{work}/out", f"{work}/ck"
    q = ingest.start_file_ingest(stream_of(spark, landing, sch), out, ck, processing_time="1 second")
    ingest.stop_after_batches(q, 2)
    got = ingest.stream_ingest(spark, stream_of(spark, landing, sch), out, ck)
    want = extraction_outcomes(spark.createDataFrame(files, schema)).select(*ingest.EXTRACTED_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.select("path").distinct().count() == got.count() == 9
    assert got.where(F.col("status") != "ok").count() == 0
