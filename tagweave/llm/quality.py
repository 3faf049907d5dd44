"""Quality rules for documents, made stricter where a whole host is bad.

Every document is measured by rules on words, symbols, lines and repetition.  The share
of failing documents of each host is shrunk towards the corpus by a beta prior that is
fitted to the hosts themselves, so a host of three pages is not condemned by two.
A document stays if it passes the rules; one from a host with a bad record must also
pass them with narrow margins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import hinted, written

SPACES = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = "[^#*$%&|<>]+"
WINDOW = 5  # words


@dataclass(frozen=True)
class Limits:
    """What a document may have: symbols per word, share of words in repeated lines, mean word length."""

    symbols: float
    repeated_lines: float
    shortest_mean: float
    longest_mean: float


USUAL = Limits(0.3, 0.3, 2.0, 15.0)
STRICT = Limits(0.05, 0.1, 2.5, 12.0)
MAX_HOST_RATE = 0.5  # hosts with a larger (shrunk) share of failing documents are bad


def measured(docs: DataFrame, text_col: str = "text", host_col: str = "source", keep: str = "*") -> DataFrame:
    """The columns ``row`` (the document's column ``keep``, or all, as a struct), ``host`` and the measures of its text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct(keep).alias("row"), F.col(host_col).alias("host"), F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    # One hash for each window of words; where all differ, nothing repeats.
    rows = rows.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "windows": F.when(F.size("words") >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW))))})
    rows = rows.withColumn("ranked", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda e, i: ((i > 0) & (F.get("ranked", i - 1)["h"] == e["h"])) | F.coalesce(F.get("ranked", i + 1)["h"] == e["h"], F.lit(False))
    rows = rows.withColumn("starts", F.sort_array(F.transform(F.filter("ranked", same), lambda e: e["i"])))
    # Each repeated window covers its words up to the next repeated window.
    covered = F.aggregate(F.transform("starts", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - p, F.lit(WINDOW)))),
                          F.lit(0), lambda a, x: a + x)
    measures = F.struct("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    # As a generator's output, the measures are made once per row; a filter on them would otherwise repeat their expressions.
    return rows.select("row", "host", F.inline(F.array(measures)))


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fails(limits: Limits) -> Column:
    """Whether a measured document breaks one of the limits."""
    mean = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return ((F.col("n_symbols") > limits.symbols * F.col("n_words"))
            | (F.col("n_dup_lines") > limits.repeated_lines * F.col("n_lines"))
            | (mean < limits.shortest_mean) | (mean > limits.longest_mean))


def host_verdicts(hosts: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``host``, ``rate`` and ``bad`` for rows of ``host``, ``n`` documents and ``failed`` ones.

    The prior's mean is the corpus rate; its weight follows from how far the hosts' rates
    spread beyond chance (method of moments).
    """
    mean = F.sum("failed") / F.sum("n")
    prior = hosts.agg(mean.alias("m"), F.coalesce(F.var_pop(F.col("failed") / F.col("n")), F.lit(0.0)).alias("v"), F.avg(1 / F.col("n")).alias("chance"))
    noise = F.col("m") * (1 - F.col("m"))
    prior = prior.select("m", F.greatest(F.lit(1.0), noise / F.greatest(F.col("v") - noise * F.col("chance"), F.lit(1e-6)) - 1).alias("weight"))
    rate = (F.col("failed") + F.col("m") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select("host", rate.alias("rate"), (rate > max_rate).alias("bad"))


def judged(docs: DataFrame, text_col: str = "text", host_col: str = "source", keep: str = "*") -> DataFrame:
    """The measures of every document with ``base_failed``, ``host_rate`` and ``kept``.

    Texts are measured once: the hosts' record and the verdicts both read the written measures.
    ``row`` holds the document's own columns (or only ``keep``), so their names cannot clash.  Null texts count as
    empty and fail; documents without a host share one.  Equal rows get equal verdicts.
    """
    rows = written(measured(docs, text_col, host_col, keep), "measures")
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), F.sum((base_failed() | fails(USUAL)).cast("long")).alias("failed"))
    verdicts = hinted(written(host_verdicts(written(hosts, "hosts")), "host-verdicts"))
    joined = rows.alias("d").join(verdicts.alias("h"), F.col("d.host").eqNullSafe(F.col("h.host")), "left")
    return joined.select("d.*", F.col("h.rate").alias("host_rate"), base_failed().alias("base_failed"),
                         (~base_failed() & ~fails(USUAL) & ~(F.col("h.bad") & fails(STRICT))).alias("kept"))


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document."""
    return judged(docs, keep="doc_id").select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they were."""
    return judged(docs).where("kept").select("row.*")
