"""Counting a byte-level BPE tokenizer's tokens with array operations.

The texts of a slice are cut into pre-tokens by comparing character classes of
neighbouring characters.  Each distinct pre-token is merged once: all of them lie
in one ragged array of symbols, and every round applies to each sequence the pair
of lowest rank that it still holds.  What is left when no pair can be merged is
the number of tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import text_slices

# Distinct pre-tokens whose counts a task remembers from slice to slice before it starts anew.
KNOWN_PIECES = 2_000_000
NO_RANK = np.int32(2**31 - 1)
LETTER, NUMBER, SPACE, OTHER, BORDER = range(5)
BORDER_CHAR = 0x110000  # one past the last code point: stands between texts
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@dataclass(frozen=True)
class Merges:
    """A tokenizer's merge table: pair keys in ascending order, with rank and merged id."""

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    special: tuple[str, ...]


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others get the code points from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def load_merges(path: str) -> Merges:
    """Read a byte-level BPE tokenizer's JSON file; raises ValueError for another kind."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = spec["model"]["vocab"]
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    letters = byte_letters()
    return Merges(keys[order], order.astype(np.int32), np.array([vocab[a + b] for a, b in pairs], np.int32)[order],
                  np.array([vocab[letters[b]] for b in range(256)], np.int32),
                  tuple(t["content"] for t in spec.get("added_tokens", [])))


def character_classes() -> np.ndarray:
    """The class of every code point, and BORDER for the mark between texts."""
    classes = np.full(BORDER_CHAR + 1, OTHER, np.uint8)
    for c in range(0x33480):  # no letters or numbers are assigned above
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            classes[c] = LETTER if kind == "L" else NUMBER
    classes[WHITE_SPACE] = SPACE
    classes[BORDER_CHAR] = BORDER
    return classes


def piece_starts(chars: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Where pre-tokens start, for texts that each end in BORDER_CHAR.

    Letters, numbers and other signs make runs, which take one space before them.
    White space before a text's end stays whole; otherwise its last character
    stands apart or joins the next run.  'll, 've, 're, 's, 't, 'm and 'd are
    pieces of their own where the apostrophe starts a piece.
    """
    n = len(chars)
    before = np.empty(n, np.uint8)
    before[0], before[1:] = BORDER, kind[:-1]
    start = kind != before
    space = kind == SPACE
    # The last character of white space that something follows begins a piece.
    followed = np.zeros(n, bool)
    followed[:-1] = space[:-1] & (kind[1:] < BORDER) & ~space[1:]
    start |= followed
    # A run that has a plain space before it starts at that space.
    joined = np.zeros(n, bool)
    joined[1:] = (followed & (chars == 32))[:-1]
    start &= ~joined
    start |= kind == BORDER
    for i in np.flatnonzero((chars == 39) & start & (np.append(kind[1:], BORDER) == LETTER)).tolist():
        tail = chars[i + 1:i + 3].tolist()
        two = "".join(map(chr, (c for c in tail if c < BORDER_CHAR)))
        size = 2 if two in ("re", "ve", "ll") else 1 if two[:1] in ("s", "t", "m", "d") else 0
        if size:
            start[i + 1] = False
            if kind[i + 1 + size] == LETTER:
                start[i + 1 + size] = True
    return np.flatnonzero(start)


def count_symbols(chars: np.ndarray, sizes: np.ndarray, m: Merges) -> np.ndarray:
    """Tokens of each sequence; ``chars`` holds their code points one after another."""
    counts = np.zeros(len(sizes), np.int64)
    data = np.frombuffer(chars.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
    width = 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
    seq = np.repeat(np.repeat(np.arange(len(sizes)), sizes), width)
    sym = m.byte_ids[data]

    def look_up(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(m.keys, key), len(m.keys) - 1)
        return np.where(m.keys[at] == key, at, -1).astype(np.int32)

    slot = np.full(len(sym), -1, np.int32)  # the pair that a symbol makes with the next one
    pair = np.flatnonzero(seq[:-1] == seq[1:])
    slot[pair] = look_up(sym[pair], sym[pair + 1])
    while len(sym):
        rank = np.where(slot >= 0, m.ranks[slot], NO_RANK)
        first = np.flatnonzero(np.diff(seq, prepend=-1))
        length = np.diff(first, append=len(seq))
        lowest = np.minimum.reduceat(rank, first)
        done = lowest == NO_RANK
        counts[seq[first[done]]] = length[done]
        low = np.repeat(lowest, length)
        keep = low < NO_RANK
        sym, seq, slot, rank, low = sym[keep], seq[keep], slot[keep], rank[keep], low[keep]
        if not len(sym):
            break
        hit = rank == low
        at = np.flatnonzero(hit)
        # Of hits that overlap (a a a), every second one counts, from the left.
        run = np.diff(at, prepend=-2) != 1
        index = np.arange(len(at))
        at = at[(index - np.maximum.accumulate(np.where(run, index, 0))) % 2 == 0]
        sym[at] = m.merged[slot[at]]
        stays = np.ones(len(sym), bool)
        stays[at + 1] = False
        changed = np.zeros(len(sym), bool)
        changed[at] = True
        sym, seq, slot, changed = sym[stays], seq[stays], slot[stays], changed[stays]
        changed[:-1] |= changed[1:]
        redo = np.flatnonzero(changed)
        slot[redo] = -1
        redo = redo[redo + 1 < len(sym)]
        redo = redo[seq[redo] == seq[redo + 1]]
        slot[redo] = look_up(sym[redo], sym[redo + 1])
    return counts


class TokenCounter:
    """Counts the tokens of lists of texts."""

    def __init__(self, merges: Merges):
        self.merges, self.classes = merges, character_classes()
        rng = np.random.default_rng(7)
        self.codes = rng.integers(1, 2**63, BORDER_CHAR + 1, np.uint64)
        self.base = int(rng.integers(1, 2**63)) | 1
        self.powers = self.inverse = np.ones(1, np.uint64)
        self.known, self.known_counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = 1 << n.bit_length()
            make = lambda b: np.cumprod(np.append(np.uint64(1), np.full(size - 1, b, np.uint64)), dtype=np.uint64)
            self.powers, self.inverse = make(self.base), make(pow(self.base, -1, 2**64))

    def count(self, texts: list[str]) -> np.ndarray:
        special = np.zeros(len(texts), np.int64)
        parts, owner = list(texts), None
        if any(s in t for s in self.merges.special for t in texts):
            # An added token in a text is one token and parts the text around it.
            parts, owner = [], []
            for i, t in enumerate(texts):
                pieces = [t]
                for s in self.merges.special:
                    pieces = [x for p in pieces for x in p.split(s)]
                special[i] = len(pieces) - 1
                parts += pieces
                owner += [i] * len(pieces)
        data = "".join(parts).encode("utf-32-le", "surrogatepass")
        plain = np.frombuffer(data, "<u4")
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(lengths + 1) - 1
        chars = np.full(len(plain) + len(parts), BORDER_CHAR, np.uint32)
        inside = np.ones(len(chars), bool)
        inside[ends] = False
        chars[inside] = plain
        kind = self.classes[chars]
        starts = piece_starts(chars, kind)
        sizes = np.diff(starts, append=len(chars))
        text_of = np.searchsorted(ends, starts)
        real = kind[starts] != BORDER
        starts, sizes, text_of = starts[real], sizes[real], text_of[real]
        # Equal pre-tokens are merged once; a polynomial hash of 64 bits and the length tell them apart.
        self._grow(len(chars) + 1)
        total = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(self.codes[chars] * self.powers[:len(chars)], out=total[1:])
        key = (total[starts + sizes] - total[starts]) * self.inverse[starts] + sizes.astype(np.uint64)
        keys, one, which = np.unique(key, return_index=True, return_inverse=True)
        slot = np.searchsorted(self.known, keys)
        new = np.append(self.known, np.uint64(0))[slot] != keys
        size = sizes[one[new]]
        offset = np.cumsum(size) - size
        at = np.arange(int(size.sum())) + np.repeat(starts[one[new]] - offset, size)
        counts = np.append(self.known_counts, 0)[slot]
        counts[new] = count_symbols(chars[at], size, self.merges)
        if len(self.known) > KNOWN_PIECES:
            self.known, self.known_counts = keys, counts
        else:
            self.known = np.insert(self.known, slot[new], keys[new])
            self.known_counts = np.insert(self.known_counts, slot[new], counts[new])
        tokens = counts[which]
        sums = np.bincount(text_of, tokens, len(parts)).astype(np.int64)
        return special + (sums if owner is None else np.bincount(owner, sums, len(texts)).astype(np.int64))


def count_tokens(docs: DataFrame, merges: Merges, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens and UTF-8 bytes of every text: ``id_col``, ``n_bytes``, ``n_tokens``.

    A null or empty text has none of either.  Rows are counted one by one, so repeated
    ids stay repeated, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(merges)
        for part in text_slices(batches):
            texts = part.column("text")
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("id"), n_bytes, pa.array(counter.count(texts.to_pylist()))],
                                             ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
