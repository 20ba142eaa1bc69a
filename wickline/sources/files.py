"""Raw file sets, backed by either a directory tree or an archive table.

Vendors send many small files, which are slow to list and open, so they are often packed into
Parquet, one file per row. Jobs accept either form and select files by a predicate on ``file_path``.
"""

from __future__ import annotations

import copy
import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode_outer,
    lit,
    octet_length,
    sequence,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wickline.cluster import (
    broadcast_if_small,
    repartition_by_keys,
    materialize,
    pickle_module_by_value,
)
from wickline.functions.paths import file_extension
from wickline.schema import FILE_PATH
from wickline.sources.folders import Folder
from wickline.sources.price_csv import ParsedFiles, parse_texts, make_chunks_parseable
from wickline.sources.stores import (
    CODECS,
    LISTING_SCHEMA,
    iter_decompressed_chunks,
    list_entries,
    read_lines_in_range,
    resolve_filesystem,
)

pickle_module_by_value(__name__)

# CSV files larger than this are read in chunks of this size.
PART_BYTES = 8 << 20

# Directory levels listed one at a time, so the remaining recursive listing is spread across tasks.
_SPREAD_LEVELS = 2
_BATCH_BYTES = 8 << 20
_PARTS_SCHEMA = pa.schema(
    [(FILE_PATH, pa.string()), ("part", pa.int64()), ("file_bytes", pa.binary())]
)
_DIGESTS_SCHEMA = pa.schema([(FILE_PATH, pa.string()), ("sha256", pa.string())])


class FileSet(Protocol):
    """Interface for listing and reading a set of raw files."""

    def listing(self) -> DataFrame:
        """Return the ``file_path``, ``size_bytes`` and ``modified_at`` of every file."""

    def only(self, paths: DataFrame) -> FileSet:
        """Return the subset of files whose ``file_path`` is in the stored table ``paths``."""

    def contents(self, predicate: Column) -> DataFrame:
        """Return the ``file_path`` and ``file_bytes`` of matching files."""

    def digests(self, predicate: Column) -> DataFrame:
        """Return the ``file_path`` and ``sha256`` of matching files."""

    def parse_csv(self, predicate: Column) -> ParsedFiles:
        """Parse matching files as vendor CSV, inferring compression from the file extension."""


class FileArchive:
    """Files packed into a table of ``file_path`` and either ``file_bytes`` or ``file_text``.

    If ``root`` is given, only files under that top-level directory are included.
    """

    def __init__(self, table: DataFrame, root: str | None = None):
        self._table = (
            table.where(col(FILE_PATH).startswith(f"{root}/")) if root else table
        )
        self._holds_bytes = "file_bytes" in table.columns
        self._content = col("file_bytes" if self._holds_bytes else "file_text")

    def listing(self) -> DataFrame:
        size = octet_length(self._content).cast("long").alias("size_bytes")
        modified_at = (
            col("modified_at") if "modified_at" in self._table.columns else lit(None)
        )
        return self._table.select(
            FILE_PATH, size, modified_at.cast("timestamp").alias("modified_at")
        )

    def only(self, paths: DataFrame) -> FileArchive:
        return FileArchive(_filter_by_paths(self._table, paths))

    def contents(self, predicate: Column) -> DataFrame:
        content = self._content.cast("binary")
        return self._table.where(predicate).select(
            FILE_PATH, content.alias("file_bytes")
        )

    def digests(self, predicate: Column) -> DataFrame:
        return self.contents(predicate).select(
            FILE_PATH, sha2("file_bytes", 256).alias("sha256")
        )

    def parse_csv(self, predicate: Column) -> ParsedFiles:
        is_compressed = _is_compressed() & lit(self._holds_bytes)
        text = self._content.cast("string").alias("file_text")
        parsed = parse_texts(
            self._table.where(predicate & ~is_compressed).select(FILE_PATH, text)
        )
        compressed_files = self.contents(predicate & is_compressed)
        if not self._holds_bytes or compressed_files.isEmpty():
            return parsed

        def decompress(row: dict) -> Iterator[dict]:
            return _read_parts(row, pa.BufferReader(row["file_bytes"]), PART_BYTES)

        chunks = _flat_map_files(
            compressed_files.withColumn("start", lit(None).cast("long")),
            decompress,
            _PARTS_SCHEMA,
        )
        return parsed.union(parse_texts(make_chunks_parseable(_as_text(chunks))))


class FileTree:
    """Files listed recursively under a root directory, with paths starting at the root's name.

    The tree is listed once, on the executors. The listing includes empty files and names starting
    with ``_`` or ``.``, and excludes only Spark's marker and checksum files. Files that do not
    match the predicate are never opened.
    """

    def __init__(self, spark: SparkSession, root: str, part_bytes: int = PART_BYTES):
        self._part_bytes = part_bytes
        self._base, _, root_name = Folder(spark, root).full_path.rpartition("/")
        base_uri = f"{self._base}/"

        def expand_entry(entry: dict, recursive: bool) -> Iterable[dict]:
            if not entry["is_folder"]:
                return [entry]
            return list_entries(*resolve_filesystem(base_uri), entry["path"], recursive)

        root_cols = lit(root_name).alias("path"), lit(True).alias("is_folder")
        entries = spark.range(1, numPartitions=1).select(*root_cols)
        for level in range(_SPREAD_LEVELS + 1):
            expand_fn = partial(expand_entry, recursive=level == _SPREAD_LEVELS)
            entries = repartition_by_keys(
                _flat_map_files(entries, expand_fn, LISTING_SCHEMA), "path"
            )
        self._files = materialize(
            entries.drop("is_folder").withColumnRenamed("path", FILE_PATH)
        )

    def listing(self) -> DataFrame:
        return self._files

    def only(self, paths: DataFrame) -> FileTree:
        subset = copy.copy(self)
        subset._files = _filter_by_paths(self._files, paths)
        return subset

    def contents(self, predicate: Column) -> DataFrame:
        def read_bytes(row: dict, file: pa.NativeFile) -> list[dict]:
            return [{**row, "file_bytes": file.read()}]

        return self._read(self._files.where(predicate), read_bytes, _PARTS_SCHEMA).drop(
            "part"
        )

    def digests(self, predicate: Column) -> DataFrame:
        def compute_digest(row: dict, file: pa.NativeFile) -> list[dict]:
            return [{**row, "sha256": hashlib.file_digest(file, "sha256").hexdigest()}]

        return self._read(self._files.where(predicate), compute_digest, _DIGESTS_SCHEMA)

    def texts(self, predicate: Column) -> DataFrame:
        """Read matching CSV files as ``file_path`` and ``file_text``, chunking large ones.

        Each chunk is one row. See :func:`wickline.sources.price_csv.make_chunks_parseable` for
        details on chunks and their ``rows_before`` column.
        """
        size = col("size_bytes")
        chunk_size = self._part_bytes
        needs_chunking = _is_compressed() | (size > chunk_size)
        whole_files = _as_text(self.contents(predicate & ~needs_chunking))
        if self._files.where(predicate & needs_chunking).isEmpty():
            return whole_files
        offsets = when(~_is_compressed(), sequence(lit(0), size - 1, lit(chunk_size)))
        ranges = self._files.where(predicate & needs_chunking).withColumn(
            "start", explode_outer(offsets)
        )
        chunks = self._read(
            repartition_by_keys(ranges, FILE_PATH, "start"),
            partial(_read_parts, size=chunk_size),
            _PARTS_SCHEMA,
        )
        return whole_files.unionByName(
            make_chunks_parseable(_as_text(chunks)), allowMissingColumns=True
        )

    def parse_csv(self, predicate: Column) -> ParsedFiles:
        return parse_texts(self.texts(predicate), spread=False)

    def _read(
        self,
        files: DataFrame,
        read_fn: Callable[[dict, pa.NativeFile], Iterable[dict]],
        schema: pa.Schema,
    ) -> DataFrame:
        filesystem, base_path = resolve_filesystem(f"{self._base}/")

        def read_file(row: dict) -> Iterator[dict]:
            with filesystem.open_input_file(base_path + row[FILE_PATH]) as file:
                yield from read_fn(row, file)

        return _flat_map_files(files, read_file, schema)


def open_files(spark: SparkSession, location: str | FileSet) -> FileSet:
    """Open a directory tree as a file set, or an archive table if the path ends in ``.parquet``."""
    if not isinstance(location, str):
        return location
    if location.rstrip("/").endswith(".parquet"):
        return FileArchive(spark.read.parquet(location))
    return FileTree(spark, location)


def _filter_by_paths(files: DataFrame, paths: DataFrame) -> DataFrame:
    return files.join(
        broadcast_if_small(paths.select(FILE_PATH)), FILE_PATH, "left_semi"
    )


def _is_compressed() -> Column:
    return file_extension(FILE_PATH).isin(*CODECS) & col(FILE_PATH).rlike(r"\.\w+\z")


def _as_text(files: DataFrame) -> DataFrame:
    return files.withColumn("file_text", col("file_bytes").cast("string")).drop(
        "file_bytes"
    )


def _read_parts(row: dict, file: pa.NativeFile, size: int) -> Iterator[dict]:
    """Read a plain file's chunk at ``start`` or, if it is null, all chunks of a compressed file."""
    if (start := row["start"]) is None:
        chunks = enumerate(iter_decompressed_chunks(file, row[FILE_PATH], size))
    else:
        chunks = [(start, read_lines_in_range(file, start, start + size))]
    return (
        dict(zip(_PARTS_SCHEMA.names, (row[FILE_PATH], *chunk))) for chunk in chunks
    )


def _flat_map_files(
    files: DataFrame, map_fn: Callable[[dict], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Flat-map each file or directory entry to rows, emitted in size-bounded Arrow batches."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for row in chain.from_iterable(map(map_fn, entries)):
            rows.append(row)
            size += len(row.get("file_bytes", b"")) + 500
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(map_batches, from_arrow_schema(schema))
