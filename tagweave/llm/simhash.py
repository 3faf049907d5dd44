"""Near-duplicates by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most four bits differ in at most one bit
of some third.  Each fingerprint is therefore indexed under its thirds with one bit
blotted out (64 keys in all): those that may link share a key, and the whole
fingerprints decide.  Equal fingerprints are one node, so exact copies cost nothing.

A third has some 20 bits, which unrelated fingerprints share once there are millions.  Then the
fingerprints are cut into five, of which some two together differ in at most one bit, and indexed under
pairs: more keys, but far fewer chance meetings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import text_slices
from .components import connected_components
from .store import written

BITS = 64
MANY_FINGERPRINTS = 2 << 20  # beyond so many, keys are made of pairs of segments
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 if it has no word."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1).tolist()
    ends = ends.tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        part = hashes[a:a + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fp``, the text's fingerprint (null and empty texts: 0)."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            fps = [fingerprint(t, shingle) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(fps, pa.int64())], ["id", "fp"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fp long").withColumnRenamed("id", id_col)


def signed(bits: int) -> int:
    """64 bits as a signed long."""
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def key_masks(segments: int, together: int) -> list[int]:
    """Bit masks of all choices of ``together`` among so many segments of a fingerprint."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    return [sum(part) for part in combinations([(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])], together)]


def linked_fingerprints(nodes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a``, ``b`` of ``node`` whose ``fp`` differ in at most ``max_bits`` (up to 5) bits.

    ``nodes`` has each fingerprint once.  A pair that shares several keys is
    made at one of them only.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("three segments find differences of up to five bits")
    masks = key_masks(max_bits + 1, 2) if max_bits > 1 and nodes.count() > MANY_FINGERPRINTS else key_masks(3, 1)
    # A key is numbered by its mask and by the bit that is blotted out.
    variants = F.array(*(F.struct(F.lit(64 * i + b).alias("key"), F.lit(signed(m & ~(1 << b))).alias("mask"))
                         for i, m in enumerate(masks) for b in range(BITS) if m >> b & 1))
    keys = nodes.select("node", "fp", F.explode(variants).alias("v")).select("node", "fp", "v.key", F.col("fp").bitwiseAND(F.col("v.mask")).alias("rest"))
    # Spark guesses the keys' size from the fingerprints', of which each has many keys, and would send them to every task.
    x, y = keys.alias("x").hint("merge"), keys.alias("y")
    differ = F.col("x.fp").bitwiseXOR(F.col("y.fp"))
    # The first mask with at most one differing bit: that bit, or the mask's lowest if none differs.
    # The highest bit alone is the least long, from which nothing can be subtracted.
    place = lambda bit: F.coalesce(F.bit_count(F.try_subtract(bit, F.lit(1))), F.lit(BITS - 1))
    within = lambda m: differ.bitwiseAND(F.lit(signed(m)))
    first = F.coalesce(*(F.when(F.bit_count(within(m)) <= 1, 64 * i + F.when(within(m) == 0, (m & -m).bit_length() - 1).otherwise(place(within(m))))
                         for i, m in enumerate(masks)))
    return x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.rest") == F.col("y.rest"))
                  & (F.col("x.node") < F.col("y.node")) & (F.bit_count(differ) <= max_bits) & (first == F.col("x.key"))
                  ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    The component is named by the smallest ``doc_id`` (a long) that links lead to.  Documents
    without a word share fingerprint 0.  Repeated rows stay repeated, in one component.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    nodes = written(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    found = connected_components(linked_fingerprints(nodes, max_bits))
    nodes = nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(nodes, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
