"""A manifest of a dataset as Merkle trees, with a proof for every row.

Each part of the data (a language, say) is a binary tree over its rows, and the parts' roots are
the leaves of one more tree, whose root stands for the whole dataset.  A row's proof is the
list of siblings on its way to that root.

Proofs are made by pointer jumping.  Every node starts with the way to its parent: one sibling.
Joining the nodes with themselves then puts together the way to an ancestor and that ancestor's own
way, which doubles the distance, so a tree of a billion rows takes five rounds.  Nodes that no longer
serve as a stop on the way leave the table, which halves it at least in each round.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.operators.util import dense_sequence

from .store import hinted, written

BLOCK_LEVELS = 10  # levels of a tree that one task builds at once, from up to 2 ** 10 neighbours


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns as text, each with its length in bytes; ``-`` stands for null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def folded(leaf: Column, index: Column, siblings: Column) -> Column:
    """The root that a leaf (hex text) at ``index`` leads to with its siblings (null: it has none there)."""
    def up(node: Column, sibling: Column) -> Column:
        own, other = node["digest"], hex_text(sibling)
        both = F.when(sibling.isNull(), own).when(node["index"] % 2 == 1, F.concat(other, own)).otherwise(F.concat(own, other))
        return F.struct(F.sha2(both, 256).alias("digest"), F.shiftright(node["index"], 1).alias("index"))
    return F.aggregate(siblings, F.struct(leaf.alias("digest"), index.cast("long").alias("index")), up, lambda node: node["digest"])


def block_builder(base: int):
    """A function from up to 2 ** BLOCK_LEVELS neighbours of level ``base`` to the levels above them."""
    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        tree, height, at = (block[c][0].as_py() for c in ("tree", "height", "index"))
        nodes = block["digest"].to_pylist()
        level, found = base, []
        while level < min(base + BLOCK_LEVELS, height):
            found += [(level, at + i, nodes[i ^ 1] if i ^ 1 < len(nodes) else None, None) for i in range(len(nodes))]
            nodes = [sha256("".join(n.hex() for n in nodes[i:i + 2]).encode()).digest() for i in range(0, len(nodes), 2)]
            level, at = level + 1, at >> 1
        found.append((level, at, None, nodes[0]))
        levels, places, siblings, tops = zip(*found)
        return pa.table({"tree": pa.array([tree] * len(found), pa.int64()), "height": pa.array([height] * len(found), pa.int32()),
                         "level": pa.array(levels, pa.int32()), "index": pa.array(places, pa.int64()),
                         "sibling": pa.array(siblings, pa.binary()), "digest": pa.array(tops, pa.binary())})
    return build


def tree_levels(leaves: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots with the way to their parents, and each tree's root.

    ``leaves`` have ``tree``, its ``height`` (levels above the leaves), ``index`` from 0 and ``digest``.
    """
    below, nodes, tops = leaves.select("tree", "height", "index", "digest"), None, None
    for base in range(0, max(height, 1), BLOCK_LEVELS):
        built = written(below.groupBy("tree", F.shiftright("index", BLOCK_LEVELS).alias("block")).applyInArrow(
            block_builder(base), "tree long, height int, level int, index long, sibling binary, digest binary"), "tree-levels")
        above = built.where("digest IS NOT NULL")
        step = built.where("digest IS NULL").select("tree", "level", "index", F.array("sibling").alias("siblings"))
        top = above.where("level = height").select("tree", F.col("digest").alias("top"))
        nodes, tops = (step, top) if nodes is None else (nodes.unionByName(step), tops.unionByName(top))
        below = above.where("level < height").select("tree", "height", "index", "digest")
    return nodes, tops


def proofs(leaves: DataFrame, nodes: DataFrame, height: int) -> DataFrame:
    """Add ``siblings``, the way from each leaf to its tree's root, none of which is higher than ``height``."""
    none = F.array().cast("array<binary>")
    found = (leaves.join(nodes.where("level = 0").select("tree", "index", "siblings"), ["tree", "index"], "left")
             .withColumn("siblings", F.coalesce("siblings", none)))
    nodes, distance = nodes.where("level > 0"), 1
    while distance < height:
        # All ways reach ``distance`` levels up; they meet the nodes there and take over theirs.
        ahead = hinted(written(nodes.where(F.col("level") % (2 * distance) == distance), "tree-ways").select(
            "tree", F.col("level").alias("stop"), F.col("index").alias("place"), F.col("siblings").alias("more")))

        def jump(df: DataFrame, level: Column) -> DataFrame:
            return (df.withColumns({"stop": level + distance, "place": F.shiftright("index", distance)})
                    .join(ahead, ["tree", "stop", "place"], "left")
                    .withColumn("siblings", F.concat("siblings", F.coalesce("more", none))).drop("stop", "place", "more"))
        found = jump(found, F.lit(0))
        nodes = jump(nodes.where(F.col("level") % (2 * distance) == 0), F.col("level"))
        distance *= 2
    return found


def height_of(size: Column) -> Column:
    """Levels above ``size`` leaves."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).cast("int")


def manifest(rows: DataFrame, part: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add each row's proof to ``rows``, whose ``leaf`` has its digest as hex text.

    The rows of each value of ``part`` make a tree, by ascending ``order``; equal places are settled by
    the digest, so the roots don't depend on how the rows are stored.  New columns: ``index`` and
    ``siblings`` lead from the leaf to ``subroot``, ``part_index`` and ``part_siblings`` from there to
    ``root``.  Nulls come first in either order, and a null part is a part.  Without rows, there is no root.
    """
    leaves = written(rows.select(F.struct("*").alias("row"), F.col(part).alias("part"), F.col(order).alias("order"), F.unhex(leaf).alias("digest")), "leaves")
    leaves = written(dense_sequence(leaves, ["part", "order", "digest"], "at").drop("order"), "ordered-leaves")
    parts = dense_sequence(leaves.groupBy("part").agg(F.min("at").alias("start"), F.count("*").alias("size")), ["start"], "tree")
    parts = written(parts.withColumnRenamed("part", "of"), "parts")
    leaves = leaves.join(hinted(parts), F.col("part").eqNullSafe(F.col("of")))
    leaves = written(leaves.select("row", "tree", height_of(F.col("size")).alias("height"), (F.col("at") - F.col("start")).alias("index"), "digest"), "numbered-leaves")
    height = leaves.agg(F.max("height")).first()[0] or 0
    nodes, tops = tree_levels(leaves, height)

    n = parts.count()
    subroots = written(tops.select(F.lit(0).cast("long").alias("tree"), height_of(F.lit(n)).alias("height"),
                                   F.col("tree").alias("index"), F.col("top").alias("digest")), "subroots")
    upper = max(n - 1, 0).bit_length()
    part_nodes, root = tree_levels(subroots, upper)
    subroots = proofs(subroots, part_nodes, upper).join(hinted(root), "tree").select(
        F.col("index").alias("tree"), F.col("index").alias("part_index"), F.col("siblings").alias("part_siblings"),
        hex_text(F.col("digest")).alias("subroot"), hex_text(F.col("top")).alias("root"))
    return (proofs(leaves, nodes, height).join(hinted(written(subroots, "part-proofs")), "tree")
            .select("row.*", "index", "siblings", "subroot", "part_index", "part_siblings", "root"))
