"""Spark session set-up and the shared work folder.

Jobs that write intermediate tables (documents, tokens, vocabulary, index
logs) put them under the folder named by ``spark.checkpoint.dir``: on a
cluster that is shared storage every executor can reach, and reliable
checkpoints land there too.  A session that has no such setting gets one only
when the caller passes a fallback (tests and local runs do).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "tagweave",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    skew-join splitting handles hot keys, timestamps are UTC, and the web UI
    stays off.  The number of shuffle partitions is left to the cluster's
    settings unless the caller gives one.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # File extractors receive whole files per row, so Arrow batches are kept
        # short to bound a Python worker's memory.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only if none is set."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not fallback:
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage "
                "(or pass a fallback folder for a local run)")
        spark.conf.set(CHECKPOINT_CONF, fallback)
        current = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, below the checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
