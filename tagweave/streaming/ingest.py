"""Extracting files as they land, into an extracted-text table.

The per-file extraction is stateless, so each micro-batch is the batch job on
the files that arrived; the Parquet file sink records each committed batch in
its metadata log, so a restart from the checkpoint neither loses a file nor
writes one twice, and readers of the table see committed batches only.
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagweave.sources.files import extraction_outcomes

EXTRACTED_COLUMNS = ["path", "format", "status", "text"]


def start_file_ingest(files: DataFrame, out_path: str, checkpoint: str,
                      extractors: dict[str, Callable[[bytes], str]] | None = None,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start extracting a stream of file rows into ``out_path``.

    With ``processing_time`` the query keeps running on that trigger;
    otherwise it processes what is available and stops.
    """
    outcomes = extraction_outcomes(files, extractors).select(*EXTRACTED_COLUMNS)
    writer = (outcomes.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_extracted(spark: SparkSession, out_path: str) -> DataFrame:
    """The extracted table: rows of committed batches only."""
    return spark.read.parquet(out_path).select(*EXTRACTED_COLUMNS)


def stream_ingest(spark: SparkSession, files: DataFrame, out_path: str, checkpoint: str,
                  extractors: dict[str, Callable[[bytes], str]] | None = None) -> DataFrame:
    """Drain the available files into the extracted table and return the table."""
    start_file_ingest(files, out_path, checkpoint, extractors).awaitTermination()
    return read_extracted(spark, out_path)


def stop_after_batches(query: StreamingQuery, batches: int, timeout_s: float = 300.0) -> int:
    """Stop ``query`` once at least ``batches`` batches with input have committed; returns that count.

    Raises TimeoutError, with the query stopped, if that takes longer than ``timeout_s``.
    """
    deadline = time.time() + timeout_s
    while True:
        done = sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)
        if done >= batches or not query.isActive:
            break
        if time.time() > deadline:
            query.stop()
            raise TimeoutError(f"{done} of {batches} batches committed within {timeout_s:g} s")
        time.sleep(0.2)
    query.stop()
    return done
