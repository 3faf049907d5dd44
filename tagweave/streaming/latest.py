"""Keeping the latest row per key while rows stream in, in any order.

"Latest" is a ``max`` over an ordering struct, which gives the same row however the rows are
grouped.  So the stream needs no state: each micro-batch is reduced to one row per key and
appended to a keyed log, and the log's greatest row per key is the current one.  Texts
lie in the log only, never in a state store.  Late rows that are older never win; repeated rows change
nothing; batch sizes, arrival order, compactions and restarts from the checkpoint leave the table the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagweave.streaming.upsert import compact_log, greatest_rows, read_log, write_batch


def start_upsert(rows: DataFrame, table_path: str, checkpoint: str, keys: list[str], order_cols: list[str],
                 available_now: bool = True, processing_time: str | None = None, compact_every: int | None = None) -> StreamingQuery:
    """Upsert the streaming ``rows`` into the keyed table at ``table_path``.

    Of a key's rows the one with the greatest ``order_cols`` (nulls lowest) stays; these and ``keys`` are the
    table's columns.  After every ``compact_every`` batches the log is reduced to one row per key.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(greatest_rows(batch, keys, order_cols), table_path, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_log(batch.sparkSession, table_path, keys, order_cols)

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_table_state(spark: SparkSession, table_path: str, keys: list[str], order_cols: list[str]) -> DataFrame:
    """The keyed table as it stands: per key, the greatest row written so far."""
    return greatest_rows(read_log(spark, table_path), keys, order_cols)


DOCUMENT_KEY = ["doc_id"]
DOCUMENT_ORDER = ["updated_at", "ingested_at", "text", "path", "source"]

INDEX_KEY = ["document"]
INDEX_ORDER = ["indexed_at", "title", "keywords", "topic", "rate", "content"]


def stream_latest_documents(spark: SparkSession, feed: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Drain the document feed ``feed`` (a streaming DataFrame) into the current-version table.

    Returns ``doc_id, path, source, text, updated_at`` once the available
    input is processed; a later call with the same checkpoint resumes.
    """
    start_upsert(feed, table_path, checkpoint, DOCUMENT_KEY, DOCUMENT_ORDER).awaitTermination()
    state = read_table_state(spark, table_path, DOCUMENT_KEY, DOCUMENT_ORDER)
    return state.select("doc_id", "path", "source", "text", "updated_at")


def stream_index_upsert(spark: SparkSession, writes: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Drain a stream of index writes into the index table, latest write per document winning."""
    start_upsert(writes, table_path, checkpoint, INDEX_KEY, INDEX_ORDER).awaitTermination()
    state = read_table_state(spark, table_path, INDEX_KEY, INDEX_ORDER)
    return state.select("document", "title", "keywords", "topic", "rate", "content", "indexed_at")
