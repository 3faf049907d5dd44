"""Column functions for cleaning document text and dictionary lines.

Every function maps Columns to a Column and stays inside Spark's generated
code; the regular expressions are Java patterns, so ``\\s`` is exactly
space, tab, ``\\n``, ``\\x0B``, ``\\f`` and ``\\r`` (U+3000 is not white space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading blank lines: the longest prefix that is white space ending in "\n".
LEADING_BLANK_LINES = r"^\s*\n"
# White space up to a line end: trailing spaces and the blank lines after it.
# It starts only where no white space stands before, so a long blank run is read once.
BLANK_RUN_TO_NEWLINE = r"(?<!\s)\s*\n"


def normalize_whitespace(text: Column) -> Column:
    """Drop blank lines and trailing white space, keeping indentation.

    Null counts as ''.  The leading match of ``^\\s*\\n`` goes first, then each
    maximal ``\\s*\\n`` becomes one ``\\n``.  Applying it twice equals once.
    """
    t = F.coalesce(text, F.lit(""))
    t = F.regexp_replace(t, LEADING_BLANK_LINES, "")
    return F.regexp_replace(t, BLANK_RUN_TO_NEWLINE, "\n")


def first_line(text: Column) -> Column:
    """Text before the first ``\\n``; '' when there is no ``\\n`` at all."""
    return F.when(F.instr(text, "\n") > 0, F.substring_index(text, "\n", 1)).otherwise(F.lit(""))


def flatten_content(text: Column) -> Column:
    """One line of text: each ``\\n`` and each ``\\r`` becomes one space."""
    return F.translate(text, "\n\r", "  ")


def strip_scheme(path: Column) -> Column:
    """Remove one leading ``file:`` from a path."""
    return F.regexp_replace(path, "^file:", "")


def clean_line(line: Column) -> Column:
    """A dictionary line without its byte-order mark and surrounding white space.

    Removes a leading U+FEFF, then spaces, tabs and carriage returns at both ends.
    """
    no_bom = F.regexp_replace(line, r"^\uFEFF", "")
    return F.regexp_replace(no_bom, "^[ \t\r]+|[ \t\r]+$", "")
