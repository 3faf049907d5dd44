"""Intermediate tables of one run, in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.session import workspace

# A side is broadcast only after its row count shows that it is at most this long.
BROADCAST_ROWS = 100_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: if an executor is lost, later steps start from the table.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hinted(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if a count shows at most ``max_rows`` rows, else as it is.

    For narrow, written tables only: the count is an extra read, and the rows must be of a few
    fields, so that the bound on rows bounds the bytes.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
