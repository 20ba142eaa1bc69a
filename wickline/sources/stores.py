"""List and read files on executors through Arrow, including empty and hidden files.

Spark's file sources skip empty files and names that start with ``_`` or ``.``. Arrow supports
shared mounts, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

from wickline.cluster import pickle_module_by_value

pickle_module_by_value(__name__)

# Maps compressed file extensions to Arrow codec names.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

LISTING_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("is_folder", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)

# Artifacts Spark writes alongside data files: markers, staging and metadata folders, and checksums.
_SPARK_ARTIFACT = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..+\.crc"
)
_LINE_BREAK = re.compile(rb"[\r\n]")
_INVALID_UTF8 = b"\xff"
_PEEK_BYTES = 1 << 16


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop path (not percent-encoded)."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, relative_path = rest.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{relative_path}"


def list_entries(
    filesystem: fs.FileSystem, base_path: str, folder: str, recursive: bool
) -> Iterator[dict]:
    """Yield a folder's direct children or, if ``recursive``, its files at any depth.

    Records follow :data:`LISTING_SCHEMA`, with paths relative to ``base_path``.
    """
    folder_path = f"{base_path.rstrip('/')}/{folder}"
    for info in filesystem.get_file_info(
        fs.FileSelector(folder_path, recursive=recursive)
    ):
        relative_path = info.path.removeprefix(folder_path)
        is_folder = info.type == fs.FileType.Directory
        should_list = info.is_file or (is_folder and not recursive)
        if should_list and not any(
            map(_SPARK_ARTIFACT.fullmatch, relative_path.split("/"))
        ):
            yield dict(
                zip(
                    LISTING_SCHEMA.names,
                    (folder + relative_path, is_folder, info.size, info.mtime),
                )
            )


def read_lines_in_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the complete lines that start within a byte range."""
    aligned_start, aligned_end = (
        _find_next_line_start(file, offset) for offset in (start, end)
    )
    return file.read_at(aligned_end - aligned_start, aligned_start)


def iter_decompressed_chunks(
    file: pa.NativeFile, file_name: str, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield decompressed chunks split at line breaks. A corrupt file ends in an invalid UTF-8 chunk."""
    buffer = b""
    try:
        stream = pa.CompressedInputStream(file, CODECS[file_name.rpartition(".")[2]])
        while data := stream.read(chunk_bytes):
            split_at = max(buffer.rfind(b"\n"), buffer.rfind(b"\r")) + 1
            if split_at:
                yield buffer[:split_at]
            buffer = buffer[split_at:] + data
    except OSError as error:
        if not re.search("compress|inflate", str(error)):
            raise
        buffer = _INVALID_UTF8
    yield buffer


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    size = file.size()
    while 0 < offset < size:
        if match := _LINE_BREAK.search(file.read_at(_PEEK_BYTES, offset - 1)):
            return offset + match.start()
        offset += _PEEK_BYTES
    return min(offset, size)
