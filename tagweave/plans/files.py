"""Batch jobs over a folder of mixed files, each a function of ``(spark, base_dir)``.

The folder arrives as a binary file listing (table ``doc_files``); in
production the same jobs run on ``spark.read.format('binaryFile')`` output
(see ``tagweave.sources.files.read_folder``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.text import first_line, flatten_content, normalize_whitespace, strip_scheme
from tagweave.operators.util import dense_sequence
from tagweave.session import workspace
from tagweave.sources import files as fs
from tagweave.sources.extractors import single_piece_doc_text, single_stream_pdf_text, text_cells_xls_text
from tagweave.sources.tables import read_table

# The PDF reader used for these folders: one Flate stream of UTF-8 text.
PDF_EXTRACTORS = {"pdf": single_stream_pdf_text}
# Readers of the binary Office files in these folders.
LEGACY_EXTRACTORS = {"doc": single_piece_doc_text, "xls": text_cells_xls_text}


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "doc_files")


def documents_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """``doc_id, path, first_line, content`` from extracted files with status 'ok'.

    Text is normalised and emptied files dropped; ``doc_id`` numbers the kept
    files from 0 by path in code-point order.
    """
    ok = outcomes.where(F.col("status") == "ok").select(
        strip_scheme(F.col("path")).alias("path"), normalize_whitespace(F.col("text")).alias("text"))
    kept = ok.where(F.length("text") > 0)
    numbered = dense_sequence(kept, ["path"], out_col="doc_id")
    return numbered.select("doc_id", "path", first_line(F.col("text")).alias("first_line"),
                           flatten_content(F.col("text")).alias("content"))


def ingest(spark: SparkSession, files: DataFrame, work_dir: str, extractors: dict[str, Callable[[bytes], str]] | None = None) -> DataFrame:
    """Extract every file, write the extracted table, the quarantine and the documents table.

    ``extractors`` are the caller's functions by suffix, used before the built-in ones.
    Returns the documents table read back.  The extracted table is written
    once and the later steps read it, so no file is extracted twice.
    """
    outcomes = fs.extraction_outcomes(files, {**PDF_EXTRACTORS, **(extractors or {})})
    outcomes.write.parquet(f"{work_dir}/extracted")
    extracted = spark.read.parquet(f"{work_dir}/extracted")
    fs.quarantine(extracted).write.parquet(f"{work_dir}/quarantine")
    documents_from_outcomes(extracted).write.parquet(f"{work_dir}/documents")
    return spark.read.parquet(f"{work_dir}/documents")


def route_by_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's suffix and the extractor family it goes to."""
    return fs.route_by_suffix(_files(spark, base_dir)).select("path", "suffix", "format")


def decode_text_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain-text files decoded as UTF-8, else GBK, else marked as errors."""
    return fs.decode_text(_files(spark, base_dir))


def decode_text_gbk_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain-text files decoded GBK first, UTF-8 second."""
    return fs.decode_text(_files(spark, base_dir), ("gbk", "utf-8")).select("path", "encoding", "status", "text")


def extract_office_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of docx, xlsx and pptx files; corrupt and legacy files as status rows."""
    return fs.extract_office(_files(spark, base_dir)).select("path", "status", "text")


def extract_custom_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """PDF text through the single-stream extractor, its output kept."""
    return fs.extract_custom(_files(spark, base_dir), PDF_EXTRACTORS).select("path", "status", "text")


def extract_legacy_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of binary Word and Excel files; damaged and other files as status rows."""
    files = read_table(spark, base_dir, "legacy_files")
    return fs.extract_files(files, "office", LEGACY_EXTRACTORS).select("path", "status", "text")


def extraction_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every file once with its suffix, format, size, status, text and error message."""
    return fs.extraction_outcomes(_files(spark, base_dir), PDF_EXTRACTORS)


def extraction_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files counted by format and extraction outcome."""
    outcomes = fs.extraction_outcomes(_files(spark, base_dir), PDF_EXTRACTORS)
    return fs.extraction_status(outcomes)


def quarantine_bad_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose text could not be extracted, written aside with the reason."""
    work = workspace(spark, "quarantine")
    outcomes = fs.extraction_outcomes(_files(spark, base_dir), PDF_EXTRACTORS)
    fs.quarantine(outcomes).write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


def ingest_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table of a folder of files."""
    return ingest(spark, _files(spark, base_dir), workspace(spark, "ingest"))
