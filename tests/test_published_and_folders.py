"""Published sets of files, log compaction and the document-folder data source."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tagweave.operators import index
from tagweave.plans.files import ingest
from tagweave.sources import files, folder_source

FIELDS = "document string, title string, keywords string, topic string, rate string, content string"


def records(spark, names, title="t"):
    return spark.createDataFrame([(n, title, "a,b", "1", None, 'x "y"\n{"index":') for n in names], FIELDS)


def test_bulk_files_hold_each_action_line_before_its_source(spark, tmp_path):
    names = [f"/d/{i}" for i in range(50)]
    index.write_bulk_lines(index.bulk_index_lines(records(spark, names).repartition(3)), str(tmp_path / "bulk"))
    seen = []
    for part in (tmp_path / "bulk").glob("part-*"):
        lines = [json.loads(x) for x in part.read_text().splitlines()]
        for action, source in zip(lines[::2], lines[1::2], strict=True):
            assert action == {"index": {"_index": "docs", "_type": "tag", "_id": source["document"]}}
            assert source == {"document": source["document"], "title": "t", "keywords": "a,b", "topic": "1", "rate": None, "content": 'x "y"\n{"index":'}
            seen.append(source["document"])
    assert sorted(seen) == sorted(names)
    back = index.read_bulk_lines(spark, str(tmp_path / "bulk"))
    assert sorted(map(tuple, back.select(index.INDEX_FIELDS).collect())) == sorted(map(tuple, records(spark, names).collect()))


def test_a_failed_run_leaves_the_published_set(spark, tmp_path):
    root = str(tmp_path / "index")
    with pytest.raises(FileNotFoundError):
        index.read_published_lines(spark, root)
    published = lambda: {(r.document, r.title) for r in index.read_published_lines(spark, root).collect()}
    index.publish_bulk_lines(index.bulk_index_lines(records(spark, "abc")), root)
    new = index.bulk_index_lines(records(spark, "bcdefgh", "new")).repartition(4)
    # The last task fails after the others have written their lines.
    failing = new.withColumn("source", F.when(F.spark_partition_id() == 3, F.raise_error(F.lit("made to fail"))).otherwise(F.col("source")))
    with pytest.raises(Exception, match="made to fail"):
        index.publish_bulk_lines(failing, root)
    assert published() == {(n, "t") for n in "abc"}
    index.publish_bulk_lines(new, root)
    assert published() == {(n, "new") for n in "bcdefgh"}


def test_files_are_packed_by_size():
    sizes = [(f"f{i}", s << 20) for i, s in enumerate([1, 300, 50, 60, 2, 0])]
    packs = list(folder_source.packed(sizes))
    assert packs == [["f1"], ["f3", "f2", "f4", "f0", "f5"]] and list(folder_source.packed([])) == []


def folder(tmp_path):
    made = {"a/税 务.txt": "税务".encode(), "b/gbk.TXT": "税务".encode("gbk"), "b/bad.txt": b"\xff\xff\x01", "c.note": b"up", "d.pdf": b"x", "e.png": b"x",
            "f.docx": b"no archive", "_skipped.txt": b"x", ".hidden/g.txt": b"x", "empty.txt": b""}
    for name, data in made.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    return str(tmp_path)


def test_folder_source_gives_every_file_a_status(spark, tmp_path):
    root = folder(tmp_path)
    spark.dataSource.register(folder_source.document_folder({"note": lambda data: data.decode().upper()}))
    read = spark.read.format("document_folder").option("partitionBytes", 2 << 20).load(root)
    got = {r.path: (r.status, r.text, r.length) for r in read.collect()}
    assert got == {"/a/税%20务.txt": ("ok", "税务", 6), "/b/gbk.TXT": ("ok", "税务", 4), "/b/bad.txt": ("error", "", 3), "/c.note": ("ok", "UP", 2),
                   "/d.pdf": ("unsupported", "", 1), "/e.png": ("unsupported", "", 1), "/f.docx": ("error", "", 10), "/empty.txt": ("ok", "", 0)}
    assert spark.read.format("document_folder").option("pathGlobFilter", "*.pdf").load(root).count() == 1


def test_callers_functions_come_first(spark, tmp_path):
    listing = files.read_folder(spark, folder(tmp_path / "in"))
    own = {"note": lambda data: data.decode().upper(), "pdf": lambda data: "own " + data.decode(), "docx": lambda data: data.decode()}
    docs = ingest(spark, listing, str(tmp_path / "work"), own)
    assert sorted(r.content for r in docs.collect()) == ["UP", "no archive", "own x", "税务", "税务"]
    assert {(r.suffix, r.reason) for r in spark.read.parquet(str(tmp_path / "work/quarantine")).collect()} == {("png", "unsupported"), ("txt", "error")}
