"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for edges ``a``, ``b`` of longs.

    Each round sends every node to the smallest of itself and its neighbours and then
    draws the edges between the nodes that are left.  The number of rounds grows
    with the logarithm of the longest path; no step gathers a component in one place.
    """
    spark = edges.sparkSession
    edges = written(edges.select("a", "b").where("a <> b").distinct(), "edges")
    steps = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = written(both.groupBy("a").agg(F.min("b").alias("b"))
                     .select(F.col("a").alias("node"), F.least("a", "b").alias("to")), "parents")
        steps.append(to)
        edges = written(
            edges.join(to.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(to.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if not steps:
        return spark.createDataFrame([], "node long, component long")
    # Follow the rounds backwards: where the last one ended is where all before it end.
    found = steps[-1].withColumnRenamed("to", "component")
    for to in reversed(steps[:-1]):
        found = (to.join(found.withColumnRenamed("node", "to"), "to", "left")
                 .select("node", F.coalesce("component", "to").alias("component")))
        found = written(found, "labels")
    return found
