"""Reading a folder of mixed files into text, with a status for every file.

A file table has ``path, modification_time, length, content`` (Spark's
``binaryFile`` listing).  Each file is routed by its suffix, then extracted:
plain text is validated as UTF-8 inside the JVM and only files that fail go to
a Python decoder; Office and PDF files go to per-file extractors in an Arrow
(pandas) UDF that receives the bytes of its own format only.  A file that
cannot be read becomes a status row and the job goes on.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.sources.extractors import OFFICE_EXTRACTORS, decode_bytes

TEXT_SUFFIXES = ("txt",)
OFFICE_SUFFIXES = ("doc", "docx", "xls", "xlsx", "ppt", "pptx")
PDF_SUFFIXES = ("pdf",)

OUTCOME = T.StructType([
    T.StructField("encoding", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, "[^/]*$", 0)


def file_suffix(path: Column) -> Column:
    """Lower-cased text after the name's last '.'; null when the name has no '.'."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0, F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)))


def file_format(suffix: Column) -> Column:
    return (F.when(suffix.isin(*TEXT_SUFFIXES), "text")
            .when(suffix.isin(*OFFICE_SUFFIXES), "office")
            .when(suffix.isin(*PDF_SUFFIXES), "pdf")
            .otherwise("unsupported"))


def route_by_suffix(files: DataFrame) -> DataFrame:
    """Adds ``suffix`` and ``format`` (text, office, pdf or unsupported); content is not read."""
    suffix = file_suffix(F.col("path"))
    return files.withColumn("suffix", suffix).withColumn("format", file_format(F.col("suffix")))


def scan_corpus(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``path, length, modification_time`` of every readable file below ``root``.

    Lists recursively with Spark's binary-file source (optionally filtered by
    a file-name ``glob``) without reading contents.  ``path`` is relative to
    ``root`` with each space written as ``%20``; empty files and names
    starting with '_' or '.' are left out.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(root).select("path", "length", "modificationTime")
    rel = relative_path(spark, root)
    name = file_name(F.col("path"))
    return (listing.where((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith("."))
            .select(rel.alias("path"), F.col("length").cast("long"),
                    F.date_trunc("second", "modificationTime").alias("modification_time")))


def relative_path(spark: SparkSession, root: str) -> Column:
    """A listing's ``path`` below ``root``, with each space written as ``%20``."""
    root_uri = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/")
    return F.replace(F.regexp_replace("path", r"^[a-z]+:(//[^/]*)?" + _regex_quote(root_uri), ""),
                     F.lit(" "), F.lit("%20"))


def read_folder(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """The file table of a folder: ``path, modification_time, length, content``, read recursively."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", F.col("modificationTime").alias("modification_time"),
                                    "length", "content")


def _regex_quote(s: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c not in "/_-" else c for c in s)


def _decoder_udf(encodings: tuple[str, ...]):
    @F.pandas_udf(OUTCOME)
    def decode(content: pd.Series) -> pd.DataFrame:
        rows = []
        for data in content:
            if data is None:
                rows.append((None, None, None, None))
                continue
            enc, text, err = decode_bytes(bytes(data), encodings)
            rows.append((enc, "ok" if enc else "error", text, err))
        return pd.DataFrame(rows, columns=["encoding", "status", "text", "error"])
    return decode


def decode_text(files: DataFrame, encodings: tuple[str, ...] = ("utf-8", "gbk")) -> DataFrame:
    """``path, encoding, status, text, error`` for files of format text.

    With UTF-8 first (the default), validity is checked in the JVM and only
    invalid files are sent to Python for the next encodings; any other order
    decodes every file in Python.  A file no encoding reads gets status
    'error', text '' and the decoder's message.
    """
    text_files = route_by_suffix(files).where(F.col("format") == "text")
    if encodings and encodings[0].lower().replace("_", "-") in ("utf-8", "utf8"):
        valid = F.is_valid_utf8(F.col("content").cast("string"))
        rest = _decoder_udf(tuple(encodings[1:]))(F.when(~valid, F.col("content")))
        o = text_files.select("path", valid.alias("valid"), F.col("content").cast("string").alias("utf8"),
                              rest.alias("o"))
        return o.select(
            "path",
            F.when(F.col("valid"), F.lit("utf-8")).otherwise(F.col("o.encoding")).alias("encoding"),
            F.when(F.col("valid"), F.lit("ok")).otherwise(F.col("o.status")).alias("status"),
            F.when(F.col("valid"), F.col("utf8")).otherwise(F.col("o.text")).alias("text"),
            F.when(F.col("valid"), F.lit(None).cast("string")).otherwise(F.col("o.error")).alias("error"))
    o = text_files.select("path", _decoder_udf(tuple(encodings))(F.col("content")).alias("o"))
    return o.select("path", "o.encoding", "o.status", "o.text", "o.error")


def _extractor_udf(extractors: dict[str, Callable[[bytes], str]]):
    @F.pandas_udf(OUTCOME)
    def extract(suffix: pd.Series, content: pd.Series) -> pd.DataFrame:
        rows = []
        for sfx, data in zip(suffix, content):
            if data is None:
                rows.append((None, None, None, None))
                continue
            fn = extractors.get(sfx)
            if fn is None:
                rows.append((None, "unsupported", "", None))
                continue
            try:
                rows.append((None, "ok", fn(bytes(data)), None))
            except Exception as e:  # a corrupt file is a status, not a failure of the job
                rows.append((None, "error", "", f"{type(e).__name__}: {e}"))
        return pd.DataFrame(rows, columns=["encoding", "status", "text", "error"])
    return extract


def extract_files(files: DataFrame, fmt: str, extractors: dict[str, Callable[[bytes], str]]) -> DataFrame:
    """``path, status, text, error`` for files of format ``fmt`` through ``{suffix: fn}``.

    A suffix without a function gives 'unsupported'; a function that raises
    gives 'error' and ''.  Only this format's bytes reach Python.
    """
    routed = route_by_suffix(files).where(F.col("format") == fmt)
    o = routed.select("path", _extractor_udf(dict(extractors))(F.col("suffix"), F.col("content")).alias("o"))
    return o.select("path", "o.status", "o.text", "o.error")


def extract_office(files: DataFrame, extra: dict[str, Callable[[bytes], str]] | None = None) -> DataFrame:
    """Office files: docx, xlsx and pptx are read; others need an extractor in ``extra``."""
    return extract_files(files, "office", {**OFFICE_EXTRACTORS, **(extra or {})})


def extract_custom(files: DataFrame, extractors: dict[str, Callable[[bytes], str]] | None,
                   fmt: str = "pdf") -> DataFrame:
    """Files of ``fmt`` through caller-supplied functions; the output is always kept."""
    return extract_files(files, fmt, extractors or {})


def extraction_outcomes(files: DataFrame, extractors: dict[str, Callable[[bytes], str]] | None = None,
                        encodings: tuple[str, ...] = ("utf-8", "gbk")) -> DataFrame:
    """Every file once: ``path, suffix, format, length, status, text, error``.

    ``extractors`` maps suffixes to functions from a file's bytes to its text.  They come before
    the built-in ones, and may add suffixes that are otherwise unsupported.  Text files without such a
    function are decoded.  Other bytes are passed to no function.
    """
    own = dict(extractors or {})
    functions = {**OFFICE_EXTRACTORS, **own}
    content, decoded = F.col("content"), (F.col("format") == "text") & ~F.coalesce(F.col("suffix").isin(*own), F.lit(False))
    read = F.col("suffix").isin(*functions)
    utf8_first = bool(encodings) and encodings[0].lower().replace("_", "-") in ("utf-8", "utf8")
    text = F.when(decoded, content)
    utf8 = F.when(F.is_valid_utf8(text.cast("string")), text.cast("string")) if utf8_first else F.lit(None).cast("string")
    rest = _decoder_udf(tuple(encodings[1:] if utf8_first else encodings))(F.when(utf8.isNull(), text))
    o = route_by_suffix(files).select("path", "suffix", "format", "length", decoded.alias("decoded"), utf8.alias("utf8"), rest.alias("d"),
                                      _extractor_udf(functions)(F.col("suffix"), F.when(~decoded & read, content)).alias("x"))
    valid = F.col("utf8").isNotNull()
    pick = lambda field: F.when(F.col("decoded"), F.col(f"d.{field}")).otherwise(F.col(f"x.{field}"))
    return o.select(
        "path", "suffix", "format", "length",
        F.when(valid, "ok").otherwise(F.coalesce(pick("status"), F.lit("unsupported"))).alias("status"),
        F.coalesce("utf8", pick("text"), F.lit("")).alias("text"), F.when(~valid, pick("error")).alias("error"))


def extraction_status(outcomes: DataFrame) -> DataFrame:
    """``format, status, n``: files per format and outcome."""
    return outcomes.groupBy("format", "status").agg(F.count(F.lit(1)).alias("n"))


def quarantine(outcomes: DataFrame) -> DataFrame:
    """``path, suffix, reason, length`` of files whose status is 'error' or 'unsupported'."""
    return (outcomes.where(F.col("status").isin("error", "unsupported"))
            .select("path", "suffix", F.col("status").alias("reason"), "length"))
