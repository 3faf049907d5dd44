"""Finding benchmark items inside longer documents.

An item counts as contained if a document has at least four fifths of its shingles of
five words.  Items are divided by size.  Each size class keeps, of every item, as many
of the smallest shingle hashes (a bottom-k MinHash sketch) as a contained item
cannot lose entirely, so a document that shares none of them needs no look, and no
contained item is missed.  Candidates are then counted shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import hinted, written

SHINGLE = 5
CONTAINED = 0.8


def plain_words(text: Column) -> Column:
    """A text's words in lower case, without punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def shingles(words: str, make: Callable[[Column], Column], length: int = SHINGLE) -> Column:
    """``make`` applied to each run of ``length`` neighbouring words of an array; null for fewer words."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(1), F.size(words) - (length - 1)), lambda i: make(F.slice(words, i, length))))


def spelled(words: Column) -> Column:
    """The words with single spaces."""
    return F.array_join(words, " ")


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = CONTAINED) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item that a document contains.

    Null texts contain nothing, and items without a word are in no document.  An item of fewer than five
    words is one shingle of its own length.  Rows that share an id count as one document or item.
    """
    items = items.select("item_id", plain_words(F.col("text")).alias("words")).withColumn("length", F.least(F.size("words"), F.lit(SHINGLE)))
    lengths = [r.length for r in items.where("length > 0").select("length").distinct().orderBy("length").collect()]
    found = [contained(docs, items.where(F.col("length") == n), threshold, n) for n in lengths or [SHINGLE]]
    return reduce(DataFrame.unionByName, found)


def contained(docs: DataFrame, items: DataFrame, threshold: float, length: int) -> DataFrame:
    """The documents that contain items (``item_id``, ``words``), by shingles of ``length`` words."""
    items = items.select("item_id", F.explode(shingles("words", spelled, length)).alias("shingle")).distinct()
    items = written(items.withColumn("hash", F.xxhash64(F.split("shingle", " "))), "item-shingles")
    sizes = items.groupBy("item_id").agg(F.count("*").alias("size"), F.sort_array(F.collect_list("hash")).alias("hashes"))
    # Classes by powers of two: an item can lose (1 - threshold) of its class's largest size.
    largest = F.pow(F.lit(2), F.ceil(F.log2("size")))
    sketch = written(sizes.select("item_id", F.explode(F.slice(
        "hashes", F.lit(1), (F.floor(largest * F.lit(1 - threshold) + 1e-9) + 1).cast("int"))).alias("hash")), "item-sketches")

    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    hashes = words.select("doc_id", F.explode(shingles("words", F.xxhash64, length)).alias("hash"))
    found = written(hashes.join(hinted(sketch), "hash").select("doc_id", "item_id").distinct(), "candidates")

    suspects = hinted(found.select("doc_id").distinct())
    texts = words.join(suspects, "doc_id", "left_semi").select("doc_id", F.explode(F.array_distinct(shingles("words", spelled, length))).alias("shingle"))
    shared = texts.join(hinted(items.select("item_id", "shingle")), "shingle").join(found, ["doc_id", "item_id"], "left_semi")
    return (shared.groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("shared"))
            .join(hinted(written(sizes.select("item_id", "size"), "item-sizes")), "item_id")
            .select("doc_id", "item_id", (F.col("shared") / F.col("size")).alias("containment"))
            .where(F.col("containment") >= threshold))
