"""Removing long passages that occur more than once in a corpus, byte for byte.

The corpus is cut so that all places of a repeated string meet in one task: each
window of ``length`` bytes is filed under the smallest hash among its short
substrings, which equal windows share.  Neighbouring windows with the same key make
one piece.  Equal pieces are counted by their hashes.  The different pieces of a key
go into a run-length index: the runs of the Burrows-Wheeler transform, with the text
positions at both ends of each run.  Matches are compared at run ends only;
streaming over the text carries them on, one byte shorter at each step, and gives the
longest match of every position with any other.

A notice that stands in very many different surroundings leaves as many different pieces
under one key.  Such a key gets no index: the hashes of its windows are counted instead,
which any number of tasks can share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import text_slices
from .store import written

GRAM = 32  # bytes of the substrings whose hashes choose a window's key
INDEX_BYTES = 1 << 20  # pieces of several keys share an index up to about this size
KEY_BYTES = 1 << 20  # a key with more bytes of different pieces gets no index
PACK = 7  # characters (9 bits each) compared at once


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


class Cutter:
    """Cuts texts into pieces of windows with the same key."""

    def __init__(self, length: int):
        if length < 2 * GRAM:
            raise ValueError(f"length must be at least {2 * GRAM} bytes")
        rng = np.random.default_rng(11)
        self.length = length
        self.codes = rng.integers(1, 2**63, 256, np.uint64)
        self.steps = rng.integers(1, 2**63, 8, np.uint64) | np.uint64(1)
        self.base = int(rng.integers(1, 2**63)) | 1
        self.powers = self.inverse = np.ones(1, np.uint64)

    def pieces(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Text number, start, size, key, hash and whether the piece may repeat within itself."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        data = np.frombuffer(b"".join(texts), np.uint8)
        n = len(data)
        if len(self.powers) <= n:
            room = 1 << (n + 1).bit_length()
            make = lambda b: np.cumprod(np.append(np.uint64(1), np.full(room - 1, b, np.uint64)), dtype=np.uint64)
            self.powers, self.inverse = make(self.base), make(pow(self.base, -1, 2**64))
        codes = self.codes[data]
        gram, size = codes, 1
        while size < GRAM:
            gram = gram[:-size] * self.steps[size.bit_length()] + gram[size:]
            size *= 2
        gram ^= gram >> np.uint64(32)
        gram *= self.steps[0]
        gram ^= gram >> np.uint64(29)
        width = self.length - GRAM + 1
        low = sliding(gram, width, np.minimum)
        # Windows that lie in one text; a piece ends where the key or the text changes.
        ends = np.cumsum(sizes)
        text_of = np.repeat(np.arange(len(texts)), sizes)[:len(low)]
        inside = np.arange(len(low)) + self.length <= ends[text_of]
        new = np.ones(len(low), bool)
        new[1:] = (low[1:] != low[:-1]) | (text_of[1:] != text_of[:-1])
        first = np.flatnonzero(new & inside)
        last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
        key = low[first]
        # Substrings that are smallest in some window; where such a value stands twice, a window may too.
        top = sliding(np.concatenate([np.zeros(width - 1, np.uint64), low, np.zeros(width - 1, np.uint64)]), width, np.maximum)
        values, times = np.unique(gram[gram == top], return_counts=True)
        again = np.isin(key, values[times > 1])
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * self.powers[:n], out=total[1:])
        stop = last + self.length
        content = (total[stop] - total[first]) * self.inverse[first] + (stop - first).astype(np.uint64)
        owner = text_of[first]
        return owner, first - (ends - sizes)[owner], stop - first, key.view(np.int64), content.view(np.int64), again


def suffix_order(packed: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, each of which ends with its piece.

    ``packed`` has the next PACK characters of each position, ``left`` the characters
    before its piece's end.  Equal suffixes of two pieces stand in text order.
    """
    n = len(packed)
    order = np.argsort(packed, kind="stable")
    head = np.ones(n, bool)
    head[1:] = (packed[order[1:]] != packed[order[:-1]]) | (left[order[1:]] < PACK)
    slots = np.arange(n)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, slots, 0))
    step = PACK
    while True:
        # Only groups that are still tied are sorted on, by what follows their common start.
        tied = ~head
        tied[:-1] |= ~head[1:]
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order
        at = order[slots]
        key = rank[at] * (n + 1) + rank[np.minimum(at + step, n - 1)]
        by = np.argsort(key, kind="stable")
        order[slots], key = at[by], key[by]
        head[slots] = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = np.maximum.accumulate(np.where(head[slots], slots, 0))
        step *= 2


def longest_matches(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each position of the pieces, laid out with one end mark after each, the length of the
    longest string that starts there and also somewhere else; and where the pieces start."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    n = len(text)
    ends = starts + sizes
    text[ends] = 0
    left = np.repeat(ends, sizes + 1) - np.arange(n)
    packed = np.zeros(n, np.int64)
    for i in range(PACK):
        packed |= np.where(left >= i, np.append(text[i:], np.zeros(i, np.int64)), 0) << 9 * (PACK - 1 - i)
    order = suffix_order(packed, left)
    # The transform's runs; a piece's first character has no character before it, so it is a run alone.
    before = np.where(order > 0, text[order - 1], 0)
    head = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
    a, b = order[head - 1], order[head]  # the text positions at the two sides of each border between runs
    match = np.zeros(len(head), np.int64)
    live = np.arange(len(head))
    while len(live):
        x, y = a[live] + match[live], b[live] + match[live]
        same = packed[x] == packed[y]
        whole = same & (left[x] >= PACK) & (left[y] >= PACK)
        rest = live[~whole]
        p, q, room = packed[x[~whole]], packed[y[~whole]], np.minimum(left[x[~whole]], left[y[~whole]])
        equal = sum(((p >> 9 * (PACK - i)) == (q >> 9 * (PACK - i))).astype(np.int64) for i in range(1, PACK + 1))
        match[rest] += np.minimum(equal, room)
        live = live[whole]
        match[live] += PACK
    reach = np.zeros(n, np.int64)
    np.maximum.at(reach, a, a + match)
    np.maximum.at(reach, b, b + match)
    return np.maximum.accumulate(reach) - np.arange(n), starts


def covered_runs(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs that windows starting at the sorted places ``at`` cover."""
    if not len(at):
        return at, at
    gap = np.diff(at) > length
    return at[np.append(True, gap)], at[np.append(gap, True)] + length


def counted_windows(texts: DataFrame, length: int) -> DataFrame:
    """``key``, ``content``, ``a``, ``b``: the runs of each piece's windows that occur more than once in ``texts``."""
    windows = (texts.select("key", "content", "text", F.explode(F.sequence(F.lit(0), F.length("text") - length)).alias("at"))
               .select("key", "content", "at", F.xxhash64(F.expr(f"substring(text, at + 1, {length})")).alias("window")))
    # Written, so that the join's two sides are plain shuffles and a very common window can be split over tasks.
    repeated = written(windows.groupBy("key", "window").count().where("count > 1").select("key", "window"), "repeated-windows")
    found = windows.join(repeated, ["key", "window"]).groupBy("key", "content").agg(F.sort_array(F.collect_list("at")).alias("at"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [covered_runs(at.values.to_numpy(), length) for at in batch.column("at")]
            if runs:
                owner = pa.array(np.repeat(np.arange(len(runs)), [len(a) for a, _ in runs]))
                a, b = (np.concatenate(side).astype(np.int64) for side in zip(*runs))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(owner), batch.column("content").take(owner), pa.array(a), pa.array(b)], ["key", "content", "a", "b"])

    return found.mapInArrow(merge, "key long, content long, a long, b long")


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``id``, ``text_hash``, ``start``, ``stop``: bytes of repeated strings of ``length`` bytes.

    Needs columns ``id``, ``text_hash`` and ``text`` (binary).  Spans may overlap.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter(length)
        for part in text_slices(batches):
            owner, start, size, key, content, again = cutter.pieces(part.column("text").to_pylist())
            take = lambda name: part.column(name).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [take("id"), take("text_hash"), *map(pa.array, (start, size.astype(np.int32), key, content, again))],
                ["id", "text_hash", "start", "size", "key", "content", "again"])

    pieces = written(docs.where(F.length("text") >= length).mapInArrow(
        cut, f"id {kind}, text_hash long, start long, size int, key long, content long, again boolean"), "pieces")
    kinds = written(pieces.groupBy("key", "content").agg(
        F.count("*").alias("places"), F.min(F.struct("id", "text_hash", "start", "size")).alias("one"), F.max("again").alias("again")), "piece-kinds")
    # A key with a single kind of piece needs no search, unless the piece may repeat within itself.
    searched = written(kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.max("again").alias("again"), F.sum("one.size").alias("bytes"))
                       .where("kinds > 1 OR again").select("key", (F.col("bytes") > KEY_BYTES).alias("large")), "searched-keys")
    wanted = (kinds.join(searched, "key").select("one.*", "key", "content", "large")
              .groupBy("id", "text_hash").agg(F.collect_list(F.struct("key", "content", "large", "start", "size")).alias("pieces")))
    texts = written(docs.join(wanted, ["id", "text_hash"]).select("text", F.explode("pieces").alias("p"))
                    .select("p.key", "p.content", "p.large", F.expr("substring(text, cast(p.start + 1 AS int), p.size)").alias("text")), "piece-texts")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, contents, group in whole_keys(batches):
            match, starts = longest_matches(group)
            a, b = covered_runs(np.flatnonzero(match >= length), length)
            which = np.searchsorted(starts, a, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[which]), pa.array(contents[which]), pa.array(a - starts[which]), pa.array(b - starts[which])],
                ["key", "content", "a", "b"])

    found = texts.where("NOT large").select("key", "content", "text").repartition("key").sortWithinPartitions("key").mapInArrow(search, "key long, content long, a long, b long")
    copied = kinds.where("places > 1").select("key", "content", F.lit(0).cast("long").alias("a"), F.col("one.size").cast("long").alias("b"))
    marks = found.unionByName(copied)
    if not searched.where("large").isEmpty():
        marks = marks.unionByName(counted_windows(texts.where("large"), length))
    marks = written(marks, "marks")
    return pieces.join(marks, ["key", "content"]).select(
        "id", "text_hash", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b")).alias("stop"))


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Groups of pieces, sorted by key, of about INDEX_BYTES; no key is in two groups."""
    keys: list[int] = []
    contents: list[int] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        for key, content, text in zip(*(batch.column(c).to_pylist() for c in ("key", "content", "text"))):
            if size >= INDEX_BYTES and key != keys[-1]:
                yield np.array(keys), np.array(contents), texts
                keys, contents, texts, size = [], [], [], 0
            keys.append(key)
            contents.append(content)
            texts.append(text)
            size += len(text)
    if texts:
        yield np.array(keys), np.array(contents), texts


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that start more than once.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the
    remaining bytes) and ``kept_sha256``.  Null texts count as empty; texts shorter than ``length``
    stay whole.  Repeated rows are copies of each other, so they lose all their bytes if long enough.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # Inside a struct, a missing id is a value like any other, so its row is not lost in joins.
    rows = docs.select(F.struct(F.col(id_col).alias("value")).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    spans = (repeated_spans(rows, length).groupBy("id", "text_hash")
             .agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    kind = rows.schema["id"].dataType.simpleString()

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            out = []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                runs: list[list[int]] = []
                for a, b in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if runs and a <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], b)
                    else:
                        runs.append([a, b])
                edges = [0, *(x for r in runs for x in r), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(text), len(text) - len(kept), len(runs), kept, hashlib.sha256(kept).hexdigest()))
            columns = zip(*out)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return (rows.join(spans, ["id", "text_hash"], "left")
            .mapInArrow(cut_out, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
            .select(F.col("id.value").alias(id_col), "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"))
