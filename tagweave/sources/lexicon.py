"""Dictionaries: the part-of-speech lexicon and the word lists.

Both arrive as raw lines (``line_no, line``).  A lexicon line is
``word<spaces or tabs>tag[<spaces>more fields]``; a word-list line is one word.
Line 1 may start with a byte-order mark and lines may end in ``\\r``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.text import clean_line
from tagweave.operators.util import dense_sequence

FIELD_SEPARATOR = "[ \t]+"


def parse_lexicon_lines(lines: DataFrame) -> DataFrame:
    """Every lexicon line split into fields: ``line_no, line, term, tag, well_formed``."""
    cleaned = clean_line(F.col("line"))
    fields = F.split(cleaned, FIELD_SEPARATOR)
    well_formed = (F.length(cleaned) > 0) & (F.size(fields) >= 2)
    return lines.select(
        "line_no", "line",
        F.when(well_formed, F.get(fields, 0)).alias("term"),
        F.when(well_formed, F.get(fields, 1)).alias("tag"),
        well_formed.alias("well_formed"),
    )


def load_pos_lexicon(lines: DataFrame) -> DataFrame:
    """One tag per term, from its well-formed line with the greatest line number.

    Returns ``term, tag, line_no``.  Terms compare exactly (no case folding).
    """
    parsed = parse_lexicon_lines(lines).where("well_formed")
    best = F.max(F.struct("line_no", "tag")).alias("w")
    return parsed.groupBy("term").agg(best).select("term", "w.tag", "w.line_no")


def malformed_lexicon_lines(lines: DataFrame) -> DataFrame:
    """Lines that are skipped: blank, or a word without a tag.

    Returns ``line_no, line, reason`` so a caller can report or store them.
    """
    parsed = parse_lexicon_lines(lines).where(~F.col("well_formed"))
    reason = F.when(F.length(clean_line(F.col("line"))) == 0, F.lit("blank")).otherwise(F.lit("no tag"))
    return parsed.select("line_no", "line", reason.alias("reason"))


def lexicon_conflicts(lines: DataFrame) -> DataFrame:
    """Terms listed with two or more distinct tags, and the tag that wins.

    Returns ``term, n_lines, tags, winner``; ``tags`` is sorted by code point.
    """
    parsed = parse_lexicon_lines(lines).where("well_formed")
    grouped = parsed.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_set("tag")).alias("tags"),
        F.max(F.struct("line_no", "tag")).alias("w"),
    )
    return (grouped.where(F.size("tags") >= 2)
            .select("term", "n_lines", "tags", F.col("w.tag").alias("winner")))


def load_word_lists(lines: DataFrame) -> DataFrame:
    """Distinct ``list_name, term`` pairs; entries are literal words, case kept."""
    term = clean_line(F.col("line"))
    return (lines.select("list_name", term.alias("term"))
            .where(F.length("term") > 0)
            .distinct())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a UTF-8 text file, numbered from 1 by place in the file.

    Lines end at CR LF, LF or CR.  A line's place follows from where its part of the file
    starts, so the numbers do not depend on how the file is divided for reading.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"))
    return dense_sequence(lines, ["file", "start", "place"]).select((F.col("seq") + 1).alias("line_no"), "line")


def read_word_lists(spark: SparkSession, stop_path: str, user_path: str) -> DataFrame:
    """``list_name, line_no, line`` of a stop-word file (``stop``) and a user dictionary (``ext``)."""
    named = lambda name, path: read_lines(spark, path).select(F.lit(name).alias("list_name"), "line_no", "line")
    return named("stop", stop_path).unionByName(named("ext", user_path))


def load_dictionaries(pos_lines: DataFrame, word_lines: DataFrame) -> DataFrame:
    """``dictionary, term, tag``: the lexicon (``pos``) and both word lists (``stop``, ``ext``) in one table."""
    pos = load_pos_lexicon(pos_lines).select(F.lit("pos").alias("dictionary"), "term", "tag")
    words = load_word_lists(word_lines).select(F.col("list_name").alias("dictionary"), "term", F.lit(None).cast("string").alias("tag"))
    return pos.unionByName(words)
