"""Words and phrases that a corpus suggests itself: new dictionary words, key phrases, keywords by graph rank."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.operators.segment import (CONTENT_CLASSES, MIN_TERM_LENGTH, STRETCH_PATTERN, Dictionaries, filtered_tokens,
                                        fits_in_tasks, segmented_documents, words_of_classes)
from tagweave.operators.util import BROADCAST_MAX_BYTES, broadcast_if_small, data_bytes

NEW_WORD_LENGTH = 4
EDGE = ""  # stands for the neighbour of a word at the edge of a run
HELD_COUNTS = 250_000  # a task hands its counts on once it holds so many


def han_runs(docs: DataFrame) -> DataFrame:
    """``runs``: the runs of Han characters of each document."""
    return docs.select(F.regexp_extract_all(F.col("content"), F.lit(r"\p{IsHan}+"), F.lit(0)).alias("runs"))


def counted(batches: Iterator[pa.RecordBatch], count: Callable[[Counter, str], None]) -> Iterator[Counter]:
    """What ``count`` adds up over the ``runs`` of the batches, in parts of bounded size."""
    found = Counter()
    for batch in batches:
        for row in batch.column("runs"):
            for run in row.as_py() or ():
                count(found, run)
                if len(found) >= HELD_COUNTS:
                    yield found
                    found = Counter()
    yield found


def string_counts(runs: DataFrame, longest: int = NEW_WORD_LENGTH) -> DataFrame:
    """``term, n``: the places of every string of up to ``longest`` characters, overlaps included.

    Each task adds up many documents before its counts are shuffled.
    """
    def strings(found: Counter, run: str) -> None:
        for length in range(1, longest + 1):
            found.update(run[i:i + length] for i in range(len(run) - length + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in counted(batches, strings):
            yield pa.RecordBatch.from_pydict({"term": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    return runs.mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def neighbour_counts(runs: DataFrame, terms: DataFrame, longest: int = NEW_WORD_LENGTH) -> DataFrame:
    """``term, side, neighbour, n``: the characters directly before and after the places of ``terms``."""
    small = data_bytes(terms) <= BROADCAST_MAX_BYTES
    wanted = frozenset(r.term for r in terms.select("term").collect()) if small else None

    def neighbours(found: Counter, run: str) -> None:
        for length in range(2, longest + 1):
            for i in range(len(run) - length + 1):
                term = run[i:i + length]
                if wanted is None or term in wanted:
                    found[term, "before", run[i - 1] if i else EDGE] += 1
                    found[term, "after", run[i + length:i + length + 1]] += 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in counted(batches, neighbours):
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns), pa.array(found.values(), pa.int64())],
                                             ["term", "side", "neighbour", "n"])

    counts = (runs.mapInArrow(count, "term string, side string, neighbour string, n long")
              .groupBy("term", "side", "neighbour").agg(F.sum("n").alias("n")))
    return counts if small else counts.join(terms.select("term"), "term", "left_semi")


def new_words(docs: DataFrame, dictionary: Dictionaries, min_count: int = 5, min_cohesion: float = 30.0,
              min_freedom: float = 1.0) -> DataFrame:
    """``term, n, cohesion, freedom``: strings of two to four Han characters that behave like words.

    They stand in the text ``min_count`` times or more and are not in the dictionary.  ``cohesion``
    tells how much more often the string occurs than its two parts would meet by chance, for the
    weakest place to cut it.  ``freedom`` is the entropy of the characters beside it, on the side where
    they vary less: part of a longer word has the same neighbour almost everywhere.
    """
    runs = han_runs(docs)
    # A string is at most as frequent as its parts, so rare ones are not needed again.
    counts = string_counts(runs)
    counts = counts.where((F.col("n") >= min_count) | (F.length("term") == 1)).checkpoint()
    total = float(counts.where(F.length("term") == 1).agg(F.sum("n")).first()[0] or 0)
    known = broadcast_if_small(dictionary.segmentation, known_bytes=dictionary.sizes["segmentation"])
    strings = counts.where((F.length("term") > 1) & (F.col("n") >= min_count)).join(known, "term", "left_anti")
    part = lambda name: counts.select(F.col("term").alias(name), F.col("n").alias(f"n_{name}"))
    cut = F.explode(F.sequence(F.lit(1), F.length("term") - 1)).alias("cut")
    cohesive = (strings.select("term", "n", cut)
                .select("term", "n", F.expr("substring(term, 1, cut)").alias("left"), F.expr("substring(term, cut + 1)").alias("right"))
                .join(part("left"), "left").join(part("right"), "right")
                .groupBy("term", "n").agg(F.min(total * F.col("n") / (F.col("n_left").cast("double") * F.col("n_right"))).alias("cohesion"))
                .where(F.col("cohesion") >= min_cohesion).checkpoint())
    n = F.col("n").cast("double")
    free = (neighbour_counts(runs, cohesive).groupBy("term", "side").agg((F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)).alias("entropy"))
            .groupBy("term").agg(F.min("entropy").alias("freedom")).where(F.col("freedom") >= min_freedom))
    return cohesive.join(free, "term").select("term", "n", "cohesion", "freedom")


def touching_terms(docs: DataFrame, dictionary: Dictionaries, min_len: int = MIN_TERM_LENGTH,
                   classes: tuple[str, ...] | None = CONTENT_CLASSES) -> DataFrame:
    """``first, second, n``: how often two content words stand side by side, with nothing in between."""
    if fits_in_tasks(dictionary):
        found = segmented_documents(docs, dictionary, words_of_classes(dictionary, classes), dictionary.stop, min_len, gaps=True)
        following = F.slice("tokens", F.lit(2), F.greatest(F.size("tokens") - 1, F.lit(0)))
        pairs = found.select(F.explode(F.arrays_zip(F.col("tokens").alias("first"), following.alias("second"))).alias("p")).select("p.first", "p.second")
    else:
        # Each stretch of touching tokens is cut as a text of its own, so only positions need comparing.
        stretches = docs.select("doc_id", F.posexplode(F.regexp_extract_all(F.col("content"), F.lit(STRETCH_PATTERN), F.lit(0))).alias("place", "content"))
        terms = filtered_tokens(stretches.select(F.struct("doc_id", "place").alias("doc_id"), "content"), dictionary, min_len, classes)
        follow = F.lead(F.struct("pos", "term")).over(Window.partitionBy("doc_id").orderBy("pos"))
        pairs = terms.select("pos", F.col("term").alias("first"), follow.alias("f")).where("f.pos = pos + 1").select("first", F.col("f.term").alias("second"))
    return pairs.where("first IS NOT NULL AND second IS NOT NULL").groupBy("first", "second").agg(F.count("*").alias("n"))


def key_phrases(pairs: DataFrame, min_count: int = 5) -> DataFrame:
    """``first, second, n, score``: pairs that occur together more often than chance.

    ``pairs`` has ``first, second, n``, each pair once.  The score is the log-likelihood ratio of the
    pair's counts against independent words; higher is stronger.
    """
    total = float(pairs.agg(F.sum("n")).first()[0] or 0)
    firsts = pairs.groupBy("first").agg(F.sum("n").cast("double").alias("a"))
    seconds = pairs.groupBy("second").agg(F.sum("n").cast("double").alias("b"))
    n, a, b, whole = F.col("n").cast("double"), F.col("a"), F.col("b"), F.lit(total)
    cell = lambda seen, row, column: F.when(seen > 0, seen * F.log(seen * whole / (row * column))).otherwise(0.0)
    score = 2 * (cell(n, a, b) + cell(a - n, a, whole - b) + cell(b - n, whole - a, b) + cell(whole - a - b + n, whole - a, whole - b))
    return (pairs.where(F.col("n") >= min_count).join(firsts, "first").join(seconds, "second").where(n * whole > a * b)
            .select("first", "second", "n", F.round(score, 4).alias("score")))


def graph_rank(tokens: DataFrame, top: int = 4, damping: float = 0.85, digits: int = 6) -> DataFrame:
    """``doc_id, rank, term, score``: each document's terms ranked by the terms beside them.

    Neighbouring different tokens are linked, once for each place.  A term hands its score on to its
    neighbours in proportion to these links and keeps a base of its own, so terms that many
    others lead to come first.  Nothing outside the document matters.  Ties stand in the terms' order.
    """
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("tokens")
            lengths = np.fromiter((len(t) if t.is_valid else 0 for t in column), np.int64, len(column))
            words = column.flatten().dictionary_encode()
            names = words.dictionary.to_pylist()
            # All documents of the batch form one graph whose parts do not touch.
            doc = np.repeat(np.arange(len(column)), lengths)
            nodes, place = np.unique(doc * max(len(names), 1) + words.indices.to_numpy(), return_inverse=True)
            a, b = place[:-1], place[1:]
            linked = (doc[:-1] == doc[1:]) & (a != b)
            source, target = np.concatenate([a[linked], b[linked]]), np.concatenate([b[linked], a[linked]])
            share = damping / np.maximum(np.bincount(source, minlength=len(nodes)), 1)
            score, change = np.ones(len(nodes)), 1.0
            while change > 10.0 ** -(digits + 4):
                new = 1 - damping + np.bincount(target, (share * score)[source], len(nodes))
                score, change = new, np.abs(new - score).max(initial=0)
            score = np.round(score, digits)
            owner, term = np.divmod(nodes, max(len(names), 1))
            order = np.empty(len(names), np.int64)
            order[sorted(range(len(names)), key=names.__getitem__)] = np.arange(len(names))
            best = np.lexsort((order[term], -score, owner))
            first = np.searchsorted(owner[best], owner[best])
            place = np.arange(len(best)) - first
            best, place = best[place < top], place[place < top]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(owner[best])), pa.array(place + 1, pa.int32()),
                pa.array([names[t] for t in term[best]], pa.string()), pa.array(score[best])], ["doc_id", "rank", "term", "score"])

    return tokens.select("doc_id", "tokens").mapInArrow(
        rank, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, rank int, term string, score double")
