"""Dealing documents into shards on a consistent-hash ring with bounded loads.

Documents and shards have places on a ring; each shard has many.  A document goes to the
next shard clockwise that still has room.  Without slack, shards hold equal numbers of
documents, at most one apart; with slack, fewer documents move when shards come or go.
The ring is cut into a fixed number of arcs.  Which share of an arc goes where follows from
the arcs' counts alone, so a document only needs its rank within its arc.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import written

ARC_BITS = 12
ARCS = 1 << ARC_BITS
PLACES = 64  # virtual nodes of each shard


def ring(shards: int, places: int = PLACES) -> list[list[int]]:
    """For each arc, the shards in the order in which one meets them clockwise."""
    nodes = sorted((zlib.crc32(f"{s}/{v}".encode()) * 2654435761 % 2**32 % ARCS, s) for s in range(shards) for v in range(places))
    orders: list[list[int]] = [[]] * ARCS
    seen: list[int] = []
    # Backwards, twice round: the shard met first moves to the front.
    for _ in range(2):
        i = len(nodes)
        for arc in range(ARCS - 1, -1, -1):
            while i and nodes[i - 1][0] >= arc:
                i -= 1
                seen = [nodes[i][1], *(s for s in seen if s != nodes[i][1])]
            orders[arc] = seen
    return orders


def allot(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Rows (arc, first rank, end rank, shard, first slot) that place all documents.

    First every arc fills its own shard; what a full shard cannot take goes on clockwise.
    """
    total = sum(counts.values())
    room = [max(total // shards + (s < total % shards), int((1 + slack) * total / shards)) for s in range(shards)]
    used, orders = [0] * shards, ring(shards)
    placed, over = [], []

    def put(arc: int, start: int, end: int, shard: int) -> int:
        n = min(end - start, room[shard] - used[shard])
        if n > 0:
            placed.append((arc, start, start + n, shard, used[shard]))
            used[shard] += n
        return start + max(n, 0)

    for arc, n in sorted(counts.items()):
        start = put(arc, 0, n, orders[arc][0])
        if start < n:
            over.append((arc, start, n))
    for arc, start, n in over:
        for shard in orders[arc][1:]:
            start = put(arc, start, n, shard)
    return placed


def sharded(docs: DataFrame, shards: int = 8, slack: float = 0.0) -> DataFrame:
    """Every document's ``shard`` and its ``slot`` there (from 0, without gaps).

    Also ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, the ``law`` that the shards
    keep (``rows``: numbers at most one apart) and ``grown_shard``, null under this law.
    Null texts count as empty.  Repeated ids share a place on the ring and get slots of their own.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                               F.xxhash64("doc_id").alias("place")), "ring-places")
    rows = rows.withColumn("arc", F.shiftrightunsigned("place", 64 - ARC_BITS).cast("int"))
    counts = {r["arc"]: r["count"] for r in rows.groupBy("arc").count().collect()}  # at most ARCS rows
    parts = spark.createDataFrame(allot(counts, shards, slack), "arc int, start long, stop long, shard int, slot long")
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("place", "doc_id", "text_crc32", "size")) - 1
    r = rows.withColumn("rank", rank).alias("r")
    p = F.broadcast(parts).alias("p")  # at most ARCS * shards rows
    return (r.join(p, (F.col("r.arc") == F.col("p.arc")) & (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("stop")))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (F.col("slot") + F.col("rank") - F.col("start")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
