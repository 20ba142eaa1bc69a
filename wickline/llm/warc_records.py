"""Executor-side helpers to encode WARC records as gzip members and read them from any offset."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
# Maximum data size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record and its byte range in the file. Empty headers indicate a corrupt range."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def head(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize WARC or HTTP headers, omitting null values and percent-encoding line breaks."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "\r\n".join([start_line, *escaped_lines]).encode() + _BLANK_LINE


def parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    lines, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in lines.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a WARC record as a standalone gzip member."""
    record = (
        head("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_WBITS)


class WarcReader:
    """Reader for a compressed WARC file, with a bounded read buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in a byte range, even if they extend past its end.

        Corrupt bytes are reported by the range in which the preceding record starts.
        """
        expected_offset = 0 if start == 0 else None
        for record in self._walk(self._foothold(start, end), end):
            if record.start >= start:
                if expected_offset is not None and expected_offset < record.start:
                    yield WarcRecord(expected_offset, record.start, {}, b"")
                yield record
                expected_offset = record.end
        if expected_offset is not None and expected_offset < self._size:
            next_record = next(self._walk(expected_offset, self._size), None)
            resume_offset = next_record.start if next_record else self._size
            if expected_offset < resume_offset:
                yield WarcRecord(expected_offset, resume_offset, {}, b"")

    def _foothold(self, start: int, end: int) -> int:
        """Find an offset at or before ``start`` from which a scan first hits a top-level record.

        A nested archive may be stored uncompressed, so its members look like top-level records.
        They are detected because they stop being contiguous within one stored deflate block.
        """
        step = _STORED_BLOCK_BYTES
        while start > 0 and not self._runs_unbroken(start, end):
            start, step = max(start - step, 0), 2 * step
        return start

    def _runs_unbroken(self, start: int, end: int) -> bool:
        first = record = next(self._walk(start, end), None)
        while record and record.end < min(
            self._size, first.start + _STORED_BLOCK_BYTES + 1
        ):
            record = self._decode(record.end)
        return first is None or record is not None

    def _walk(self, offset: int, end: int) -> Iterator[WarcRecord]:
        """Scan for gzip magic numbers before ``end``; yield each valid record and skip past it."""
        while offset < end:
            window = self._read(offset, 2 * _INFLATE_BYTES)
            magic_pos = window.find(_GZIP_MAGIC)
            if magic_pos:
                offset += (
                    magic_pos
                    if magic_pos > 0
                    else max(len(window) - len(_GZIP_MAGIC) + 1, 1)
                )
            elif record := self._decode(offset):
                yield record
                offset = record.end
            else:
                offset += 1

    def _decode(self, start: int) -> WarcRecord | None:
        """Decode the record at ``start``; return None on an invalid version, length or checksum."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            compressed = self._read(offset, _INFLATE_BYTES)
            offset += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
        headers, body = parse_headers(bytes(content))
        block = body.removesuffix(_BLANK_LINE)
        if "warc-type" not in headers or headers.get("content-length") != str(
            len(block)
        ):
            return None
        return WarcRecord(start, offset - len(decompressor.unused_data), headers, block)

    def _read(self, offset: int, num_bytes: int) -> bytes:
        end = min(offset + num_bytes, self._size)
        if offset < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_start : end - self._buffer_start]
