"""Small planning helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A side is hinted for broadcast only when its measured size is at most this;
# otherwise the join is left to the planner (sort-merge, or an adaptive
# broadcast once run-time statistics show the side is small).
BROADCAST_MAX_BYTES = 64 << 20


def data_bytes(df: DataFrame) -> int:
    """The size of a table's rows, written as JSON, in bytes."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, known_bytes: int | None = None) -> DataFrame:
    """Hint ``df`` for broadcast if its rows take at most ``max_bytes``.

    ``known_bytes`` is a size measured earlier; otherwise measuring is one
    extra job over a table that is small by nature (dictionaries,
    vocabularies, topic labels).  A table over the bound is returned
    unchanged, so the join falls back to a shuffle.
    """
    size = known_bytes if known_bytes is not None else data_bytes(df)
    return F.broadcast(df) if size <= max_bytes else df


def dense_sequence(df: DataFrame, order_cols: list, out_col: str = "seq",
                   num_partitions: int | None = None) -> DataFrame:
    """Number rows 0..n-1 in ``order_cols`` order, without a one-task sort.

    The rows are range-partitioned and sorted within partitions, then
    checkpointed so that partition boundaries are fixed.  Per-partition counts
    (one row per partition) give each partition's offset; a row's number is its
    offset plus its index inside the partition.  No row passes through the
    driver and no window spans the whole table.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    # One row per partition: bounded by the partition count.
    joined = ranged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return joined.withColumn(out_col, (F.col("_off") + local).cast("long")).drop("_pid", "_mid", "_off")
