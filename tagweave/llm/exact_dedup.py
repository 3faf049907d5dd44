"""Exact duplicates, found by exchanging short compressed fingerprints instead of texts.

A text's fingerprint is the first bits of its SHA-256 digest: just enough that few different
texts agree by chance.  Each task sorts the fingerprints of its rows, cuts them by owner and sends
every owner the Golomb-Rice coded gaps between them, a few bits each.  The owner answers
with one bit per fingerprint: has anyone else sent it too?  Only the texts behind set bits
are then shuffled and compared byte for byte.

A text that a task holds many times is sent once, so a text that makes up a third of all
rows costs an owner no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import hinted, written

RUN_ROWS = 1 << 20  # rows whose fingerprints a task sorts and sends at once
OWNER_ROWS = 4 << 20  # fingerprints that one owner compares, on average
SPARE_BITS = 8  # one in 2 ** SPARE_BITS unique texts is suspected by chance
LISTED_ROWS = 500_000  # ids or digests that every task may hold


def plain_spaces(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    # Single spaces stay as they are, so they need no match.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def rice_code(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of the gaps between ascending values: shift, unary part, low bits."""
    gaps = np.diff(values).astype(np.int64)
    shift = int(math.log2(max(gaps.mean(), 1))) if len(gaps) else 0
    marks = np.cumsum((gaps >> shift) + 1) - 1
    unary = np.zeros(marks[-1] + 1 if len(gaps) else 0, np.uint8)
    unary[marks] = 1
    low = (gaps[:, None] >> np.arange(shift) & 1).astype(np.uint8)
    return shift, np.packbits(unary).tobytes(), np.packbits(low).tobytes()


def rice_decode(first: int, shift: int, unary: bytes, low: bytes) -> np.ndarray:
    """The values whose gaps were coded, beginning with ``first``."""
    marks = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))
    gaps = (np.diff(marks, prepend=-1) - 1) << shift
    if shift:
        bits = np.unpackbits(np.frombuffer(low, np.uint8))[:len(gaps) * shift].reshape(-1, shift)
        gaps += bits @ (1 << np.arange(shift))
    return np.cumsum(np.append(first, gaps))


def outgoing(digests: DataFrame, bits: int, owners: int) -> DataFrame:
    """The messages of each task to each owner, with the texts they stand for in the same order."""
    id_type = digests.schema["id"].dataType.simpleString()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId() << 32
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= RUN_ROWS:
                yield message(pa.Table.from_batches(held), sender)
                held, rows, sender = [], 0, sender + 1
        if rows:
            yield message(pa.Table.from_batches(held), sender)

    def message(run: pa.Table, sender: int) -> pa.RecordBatch:
        run = run.take(pc.sort_indices(run, [("digest", "ascending"), ("id", "ascending")])).combine_chunks()
        words = np.frombuffer(b"".join(run["digest"].to_pylist()), ">u8").reshape(-1, 4).astype(np.uint64)
        starts = np.flatnonzero(np.append(True, (words[1:] != words[:-1]).any(1)))
        prints = (words[starts, 0] >> np.uint64(64 - bits)).astype(np.int64)
        owner = prints * owners >> bits
        cuts = np.append(np.flatnonzero(np.append(True, owner[1:] != owner[:-1])), len(owner))
        coded = [rice_code(prints[a:b]) for a, b in zip(cuts, cuts[1:])]
        # The column may still be chunked after sorting; its only chunk holds all rows.
        column = lambda name: pa.concat_arrays(run[name].chunks)
        ids = pa.ListArray.from_arrays(pa.array(np.append(starts, run.num_rows), pa.int32()), column("id"))
        texts = pa.StructArray.from_arrays([column("digest").take(pa.array(starts)), ids], ["digest", "ids"])
        return pa.RecordBatch.from_pydict({
            "sender": pa.array([sender] * len(coded), pa.int64()),
            "owner": pa.array(owner[cuts[:-1]], pa.int64()),
            "first": pa.array(prints[cuts[:-1]], pa.int64()),
            "shift": pa.array([c[0] for c in coded], pa.int32()),
            "unary": pa.array([c[1] for c in coded], pa.binary()),
            "low": pa.array([c[2] for c in coded], pa.binary()),
            "texts": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), texts)})

    return digests.mapInArrow(send, "sender long, owner long, first long, shift int, unary binary, low binary, "
                                    f"texts array<struct<digest: binary, ids: array<{id_type}>>>")


def answers(messages: DataFrame) -> DataFrame:
    """``sender``, ``owner`` and ``shared``: a bit for each fingerprint sent, set if it came more than once."""
    def compare(sent: pa.Table) -> pa.Table:
        parts = [rice_decode(*m) for m in zip(*(sent[c].to_pylist() for c in ("first", "shift", "unary", "low")))]
        _, which, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        flags = np.split(times[which] > 1, np.cumsum([len(p) for p in parts])[:-1])
        words = [np.packbits(np.pad(f, (0, -len(f) % 64)), bitorder="little").view("<i8") for f in flags]
        return pa.table({"sender": sent["sender"], "owner": sent["owner"], "shared": pa.array(words, pa.list_(pa.int64()))})

    return (messages.select("sender", "owner", "first", "shift", "unary", "low").groupBy("owner")
            .applyInArrow(compare, "sender long, owner long, shared array<long>"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Texts are equal if they agree in every byte once white space is made plain.  Of equal
    texts the row with the smallest id stays (a row without an id only if none has one), and of
    repeated rows exactly one.  Null texts are empty texts.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), plain_spaces(F.col(text_col)).alias("text"))
    digests = written(rows.select("id", F.unhex(F.sha2("text", 256)).alias("digest")), "text-digests")
    n = digests.count()
    sent = written(outgoing(digests, n.bit_length() + SPARE_BITS, n // OWNER_ROWS + 1), "fingerprint-messages")
    back = written(answers(sent), "fingerprint-answers")

    place = F.col("place")
    texts = (sent.select("sender", "owner", "texts").join(back, ["sender", "owner"])
             .select("sender", "shared", F.posexplode("texts").alias("place", "text"))
             .select("sender", "text.*", ((F.size("text.ids") > 1) | (F.getbit(F.get("shared", F.floor(place / 64).cast("int")), place % 64) == 1)).alias("suspect")))
    texts = written(texts, "texts-by-task")

    suspects = texts.where("suspect")
    ids = hinted(suspects.select(F.explode("ids").alias("suspect_id")), LISTED_ROWS)
    same = (rows.join(ids, F.col("id").eqNullSafe(F.col("suspect_id")), "left_semi")
            .groupBy("text").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
            .where("group_size > 1").select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    # Several tasks may hold the smallest id, if rows are repeated; one of them keeps its row.
    first = F.get("ids", F.lit(0))
    keeper = suspects.groupBy("digest").agg(F.min(F.struct(first.isNull(), first, "sender"))["sender"].alias("keeper"))
    groups = hinted(written(same.join(keeper, "digest"), "equal-texts"), LISTED_ROWS)

    return (texts.join(groups, "digest", "left")
            .select("*", F.posexplode("ids").alias("place", id_col))
            .select(id_col, F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    ((place == 0) & F.coalesce(F.col("keeper") == F.col("sender"), F.lit(True))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
