"""Ranked search for many items at once, through a pipeline of term owners.

An index holds, for each block of documents, every searched term's documents and counts.  Terms
are dealt to a few owners by how frequent they are.  Bundles of items travel from owner to owner, one
bundle for each block; they carry the scores so far of the documents found, and each owner adds
its terms' contributions.  The rarest terms come first, so bundles are light while they travel.  The
last owner has the most frequent terms, which touch almost every document, and picks the best
documents of the block at once.  Scores are whole numbers: their order of addition doesn't matter.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .license_scan import TO_WORDS
from .store import hinted, written

# A block of the index is full at so many documents or bytes of text, whichever comes first.
BLOCK_DOCS, BLOCK_BYTES = 8192, 64 << 20
BUNDLE_ITEMS = 256  # items of a bundle, on average
LISTED_TERMS = 200_000  # more searched terms are not held by every task; all terms are then indexed
# The owner of a term by the share of documents that hold it: up to 1/256, 1/64, 1/16, and all others.
OWNER_SHARES = (256, 64, 16)


def build_index(docs: DataFrame, terms: frozenset[str] | None = None) -> DataFrame:
    """The index of ``id`` and ``text``: ``block``, ``term``, ``docs`` and ``counts``.

    Documents are numbered within their block by ascending id.  A row without a term lists the block's
    documents: their ``ids`` and, as counts, their words.  ``terms`` limits the index to these terms.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if terms is None else {t.encode() for t in terms}
        block = TaskContext.get().partitionId() << 32
        held, rows, size = [], 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                held.append(part)
                rows, size = rows + part.num_rows, size + part.nbytes
                if rows >= BLOCK_DOCS or size >= BLOCK_BYTES:
                    yield entries(pa.Table.from_batches(held), block, wanted)
                    held, rows, size, block = [], 0, 0, block + 1
        if held:
            yield entries(pa.Table.from_batches(held), block, wanted)

    def entries(part: pa.Table, block: int, wanted: set[bytes] | None) -> pa.RecordBatch:
        part = part.sort_by("id")
        lengths, found = [], defaultdict(lambda: ([], []))
        for i, text in enumerate(part["text"]):
            words = text.as_py().translate(TO_WORDS).split()
            lengths.append(len(words))
            for term, count in Counter(words if wanted is None else filter(wanted.__contains__, words)).items():
                places, counts = found[term]
                places.append(i)
                counts.append(count)
        ids = pa.concat_arrays(part["id"].chunks)
        return pa.RecordBatch.from_arrays([
            pa.array([block] * (len(found) + 1), pa.int64()),
            pa.array([None, *(t.decode() for t in found)], pa.string()),
            pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * (len(found) + 1), pa.int32()), ids),
            pa.array([None, *(p for p, _ in found.values())], pa.list_(pa.int32())),
            pa.array([lengths, *(c for _, c in found.values())], pa.list_(pa.int32()))], ["block", "term", "ids", "docs", "counts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(index, f"block long, term string, ids array<{kind}>, docs array<int>, counts array<int>")


def item_terms(items: DataFrame) -> DataFrame:
    """``item``, ``term`` and how many ``times`` the item has it."""
    rows = items.select(F.col("item_id").alias("item"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [[w.decode() for w in t.as_py().translate(TO_WORDS).split()] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(words, pa.list_(pa.string()))], ["item", "words"])

    kind = rows.schema["item"].dataType.simpleString()
    return (rows.mapInArrow(cut, f"item {kind}, words array<string>").select("item", F.explode("words").alias("term"))
            .groupBy("item", "term").agg(F.count("*").alias("times")))


def lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of a column of numbers; null is an empty list."""
    if not len(column):
        return []
    whole = pa.concat_arrays(column.chunks)
    return np.split(whole.flatten().to_numpy(zero_copy_only=False), np.cumsum(pc.fill_null(pc.list_value_length(whole), 0))[:-1])


def owner_step(n_docs: int, n_words: int, best: int | None = None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an owner does with a bundle: add its terms' contributions.

    The last one (``best`` is given) then returns the ``best`` documents of each item.  A bundle
    has one row for each item with its documents and scores, and one without ``docs`` that lists the
    block's documents with their words.
    """
    def add(bundle: pa.Table, terms: pa.Table) -> pa.Table:
        docs, scores = lists(bundle["docs"]), lists(bundle["scores"])
        head = bundle["docs"].is_null().to_pylist().index(True)
        ids = pa.concat_arrays(bundle["ids"].chunks).flatten()
        norms = 75 + 25 * scores[head] * n_docs // max(n_words, 1)
        total = defaultdict(lambda: np.zeros(len(norms), np.int64))
        for i, item in enumerate(bundle["item"].to_pylist()):
            if i != head:
                total[item][docs[i]] = scores[i]
        for at, tf, weight, items in zip(lists(terms["docs"]), lists(terms["counts"]), terms["weight"].to_pylist(), terms["items"].to_pylist()):
            gain = weight * (1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 12 * norms[at]))
            for x in items:
                total[x["item"]][at] += x["times"] * gain
        rows = []
        for item, score in total.items():
            at = np.flatnonzero(score)
            if best is not None:
                # Documents are numbered by ascending id, so a stable sort settles equal scores.
                at = at[np.argsort(-score[at], kind="stable")[:best]]
            rows.append((item, None if best is None else ids.take(pa.array(at)).to_pylist(), at.astype(np.int32), score[at]))
        if best is None:
            rows.append((None, ids.to_pylist(), None, scores[head]))
        names = ("item", "ids", "docs", "scores")
        keys = {c: [bundle[c][0].as_py()] * len(rows) for c in ("block", "bundle")}
        return pa.Table.from_pydict(keys | {n: [r[i] for r in rows] for i, n in enumerate(names)}, schema=bundle.schema)
    return add


def search(docs: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``best`` documents.

    Scores weigh a term by its rarity and dampen repeats and long documents.  Only scores above 0
    are returned; equal ones stand by ascending ``doc_id``, null last.  Rows of ``docs`` are ranked
    one by one, repeated ones too.  Different texts with one ``item_id`` make one item; equal ones count
    once.  Null and empty texts have no terms.  Extra columns are not read.
    """
    asked = written(item_terms(items), "item-terms")
    terms = asked.select("term").distinct().limit(LISTED_TERMS + 1).collect()
    listed = frozenset(t.term for t in terms) if len(terms) <= LISTED_TERMS else None
    rows = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    index = written(build_index(rows, listed), "term-index")

    heads, postings = index.where("term IS NULL"), index.where("term IS NOT NULL").drop("ids")
    n_docs, n_words = heads.agg(
        F.sum(F.size(F.filter("counts", lambda n: n > 0))), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    n_docs, n_words = n_docs or 0, n_words or 0
    # How rare a term is gives its weight and its owner.
    df = F.col("df")
    weights = postings.groupBy("term").agg(F.sum(F.size("docs")).alias("df")).select(
        "term", F.floor(1000 * F.log((2 * n_docs + 2) / (2 * df + 1))).alias("weight"),
        sum((df * share > n_docs).cast("int") for share in OWNER_SHARES).alias("owner"))
    bundles = asked.select("item").distinct().count() // BUNDLE_ITEMS + 1
    bundle = F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int").alias("bundle")
    owned = written(asked.groupBy("term", bundle).agg(F.collect_list(F.struct("item", "times")).alias("items")).join(weights, "term"), "owned-terms")

    # New names for the index's columns, since both sides of a cogroup come from it.
    carried = heads.select(F.col("block").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"),
                           F.lit(None).cast(asked.schema["item"].dataType).alias("item"), "ids", F.col("docs").alias("docs"), F.col("counts").cast("array<long>").alias("scores"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in carried.schema)
    for owner in range(len(OWNER_SHARES) + 1):
        own = postings.join(hinted(owned.where(F.col("owner") == owner).drop("owner")), "term").select("block", "bundle", "docs", "counts", "weight", "items")
        step = owner_step(n_docs, n_words, best if owner == len(OWNER_SHARES) else None)
        carried = carried.groupBy("block", "bundle").cogroup(own.groupBy("block", "bundle")).applyInArrow(step, kinds)

    found = carried.select("item", F.explode(F.arrays_zip("ids", "scores")).alias("x")).select(
        F.col("item").alias("item_id"), F.col("x.ids").alias("doc_id"), F.col("x.scores").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
