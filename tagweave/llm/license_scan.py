"""Finding short licence notices, exact or with a few typing errors.

A notice that may hold k errors is cut into k + 1 pieces: k errors cannot touch all
of them, so one piece stands unchanged in every acceptable match.  A fast exact
search for the pieces gives the candidates; the ``regex`` library then matches the
whole notice around each candidate with at most k edits and gives its span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import text_slices


@dataclass(frozen=True)
class Notice:
    """Words of a notice in lower case, its label, and how many characters may differ."""

    words: str
    label: str
    max_edits: int = 0


# Names that must stand word for word.
NAMES = (
    Notice("gnu general public license", "gpl"),
    Notice("apache license", "apache"),
    Notice("cc by", "cc-by"),
    Notice("mit license", "mit"),
)
# Usual wordings, found with small errors too.
NOTICES = (
    Notice("licensed under the apache license version 2 0", "apache", 3),
    Notice("licensed under the gnu general public license", "gpl", 3),
    Notice("this program is free software you can redistribute it and or modify it", "gpl", 5),
    Notice("released under the mit license", "mit", 2),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 5),
    Notice("licensed under cc by nc", "cc-by-nc", 1),
    Notice("licensed under a creative commons attribution", "cc-by", 3),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd", 5),
    Notice("subject to the terms of the mozilla public license", "mpl", 3),
)
# Word characters are digits, letters and everything beyond ASCII; A-Z count as a-z.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

MATCHES = "array<struct<label: string, exact: boolean, first_word: long, n_words: long, edits: int, score: double, span: string>>"
MATCH_TYPE = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()),
                                 ("n_words", pa.int64()), ("edits", pa.int32()), ("score", pa.float64()),
                                 ("span", pa.string())]))


class WordPlace:
    """Numbers the words at rising positions of a text, reading it once."""

    def __init__(self, text: bytes):
        self.text, self.at, self.spaces = text, 0, 0

    def number(self, start: int) -> int:
        self.spaces += self.text.count(b" ", self.at, start)
        self.at = start
        return self.spaces - 1


class NoticeSearch:
    """Searches texts, given as words with single spaces, for a list of notices."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.exact = [(n, f" {n.words} ".encode()) for n in notices if not n.max_edits]
        self.fuzzy = []
        for n in notices:
            if n.max_edits:
                cuts = [len(n.words) * i // (n.max_edits + 1) for i in range(n.max_edits + 2)]
                pieces = [(a, n.words[a:b].encode()) for a, b in zip(cuts, cuts[1:])]
                pattern = regex.compile(rb"(?b)(?:%s){e<=%d}" % (regex.escape(n.words).encode(), n.max_edits))
                self.fuzzy.append((n, pieces, pattern))

    def matches(self, text: bytes) -> Iterator[dict]:
        for n, phrase in self.exact:
            at, place = text.find(phrase), WordPlace(text)
            while at >= 0:
                yield self._found(n, text, at + 1, at + len(phrase) - 1, 0, place)
                at = text.find(phrase, at + 1)
        for n, pieces, pattern in self.fuzzy:
            starts = set()
            for offset, piece in pieces:
                at = text.find(piece)
                while at >= 0:
                    starts.add(at - offset)
                    at = text.find(piece, at + 1)
            done, place = 0, WordPlace(text)
            for start in sorted(starts):
                low = max(done, start - n.max_edits, 0)
                m = pattern.search(text, low, start + len(n.words) + 2 * n.max_edits)
                if m and m.end() > m.start():
                    yield self._found(n, text, m.start(), m.end(), sum(m.fuzzy_counts), place)
                    done = m.end()

    @staticmethod
    def _found(n: Notice, text: bytes, start: int, end: int, edits: int, place: WordPlace) -> dict:
        span = text[start:end]
        start += len(span) - len(span.lstrip())
        span = span.strip()
        return {"label": n.label, "exact": not n.max_edits, "first_word": place.number(start),
                "n_words": span.count(b" ") + 1, "edits": edits, "score": 1 - edits / len(n.words),
                "span": span.decode("utf-8", "replace")}


def scan_notices(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + NOTICES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every notice found in every text: ``id_col``, ``n_words`` and ``matches``.

    A match has the notice's label, whether the notice had to be exact, the number of its
    first word (from 0), its length in words, the edits, a score (1 without edits) and the words
    matched.  Null and empty texts have no words and no matches; rows are judged one by one, so
    repeated ids stay repeated, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(notices)
        for part in text_slices(batches):
            counts, found = [], []
            for text in part.column("text").to_pylist():
                words = text.translate(TO_WORDS).split()
                counts.append(len(words))
                found.append(list(search.matches(b" " + b" ".join(words) + b" ")))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64()), pa.array(found, MATCH_TYPE)],
                                             ["id", "n_words", "matches"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words long, matches {MATCHES}").withColumnRenamed("id", id_col)


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its words, the places of exact licence names, and all labels."""
    found = scan_notices(docs)
    names = F.filter("matches", lambda m: m["exact"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(names, lambda m: m["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"), "matches")
