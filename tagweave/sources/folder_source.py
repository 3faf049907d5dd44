"""A folder of mixed documents as a Spark data source: texts with a status for every file.

    spark.dataSource.register(DocumentFolder)
    spark.read.format("document_folder").load("/data/inbox")

Files are packed into partitions by size, so thousands of small ones share a task and a
large one has its own.  A task opens one file at a time.  The folder is read through Arrow's file
systems (local and mounted folders, S3, HDFS).  For other stores, read the folder with Spark's own
``binaryFile`` source and extract with ``tagweave.sources.files``.
"""

from __future__ import annotations

import fnmatch
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timezone

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tagweave.sources.extractors import OFFICE_EXTRACTORS, decode_bytes
from tagweave.sources.files import TEXT_SUFFIXES

PARTITION_BYTES = 128 << 20
OPEN_BYTES = 1 << 20  # what opening a file costs, in bytes read meanwhile


@dataclass
class FilePack(InputPartition):
    """The files that one task reads."""

    paths: list[str]


def packed(sizes: list[tuple[str, int]], limit: int = PARTITION_BYTES) -> Iterator[list[str]]:
    """Files, the largest first, in packs of up to ``limit`` bytes with the cost of opening each."""
    pack, filled = [], 0
    for path, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        if pack and filled + size + OPEN_BYTES > limit:
            yield pack
            pack, filled = [], 0
        pack.append(path)
        filled += size + OPEN_BYTES
    if pack:
        yield pack


class FolderReader(DataSourceReader):
    def __init__(self, options: dict[str, str], extractors: dict[str, Callable[[bytes], str]]):
        self.root, self.extractors = options["path"], extractors
        self.pattern = options.get("pathglobfilter", "*")
        self.limit = int(options.get("partitionbytes", PARTITION_BYTES))

    def store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.root if "://" in self.root or self.root.startswith("file:") else os.path.abspath(self.root))

    def partitions(self) -> list[FilePack]:
        store, root = self.store()
        files = [(f.path, f.size or 0) for f in store.get_file_info(fs.FileSelector(root, recursive=True))
                 if f.is_file and fnmatch.fnmatchcase(f.base_name, self.pattern)
                 and not any(part.startswith(("_", ".")) for part in f.path[len(root):].split("/"))]
        return [FilePack(pack) for pack in packed(files, self.limit)] or [FilePack([])]

    def read(self, partition: FilePack) -> Iterator[tuple]:
        store, root = self.store()
        for path in partition.paths:
            info = store.get_file_info(path)
            time = info.mtime and info.mtime.astimezone(timezone.utc)
            shown = path[len(root.rstrip("/")):].replace(" ", "%20")
            name = path.rsplit("/", 1)[-1]
            suffix = name.rsplit(".", 1)[1].lower() if "." in name else None
            yield (shown, time, info.size, *self.text_of(store, path, suffix))

    def text_of(self, store: fs.FileSystem, path: str, suffix: str | None) -> tuple[str, str, str | None]:
        """Status, text and error of a file; a bad file does not stop the job."""
        function = self.extractors.get(suffix)
        if function is None and suffix not in TEXT_SUFFIXES:
            return "unsupported", "", None
        try:
            with store.open_input_stream(path) as file:
                data = file.read()
            if function:
                return "ok", function(data), None
            encoding, text, error = decode_bytes(data, ("utf-8", "gbk"))
            return ("ok" if encoding else "error"), text or "", error
        except Exception as e:
            return "error", "", f"{type(e).__name__}: {e}"


class DocumentFolder(DataSource):
    """``path`` below the folder, ``modification_time``, ``length``, ``status``, ``text`` and ``error``.

    The status is ok, error or unsupported.  Names that start with '_' or '.' are left out.
    Options: ``pathGlobFilter`` for file names, and ``partitionBytes`` for the size of a task.
    """

    extractors: dict[str, Callable[[bytes], str]] = OFFICE_EXTRACTORS

    @classmethod
    def name(cls) -> str:
        return "document_folder"

    def schema(self) -> str:
        return "path string, modification_time timestamp, length long, status string, text string, error string"

    def reader(self, schema) -> FolderReader:
        return FolderReader({k.lower(): v for k, v in self.options.items()}, self.extractors)


def document_folder(extractors: dict[str, Callable[[bytes], str]]) -> type[DocumentFolder]:
    """The data source with the caller's functions from bytes to text, by suffix, beside the built-in ones."""
    return type("DocumentFolder", (DocumentFolder,), {"extractors": {**OFFICE_EXTRACTORS, **extractors}})
