"""Tests for writing and reading WARC archives. All pages and corrupt data are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import edge_case_rows, random_words, read_sample_rows, table
from wickline.llm import queries
from wickline.llm.warc import read_warc, write_warc
from wickline.llm.warc_records import WarcReader, compress_record


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(content: bytes, split_bytes: int) -> list[bytes | None]:
    ranges = [
        (start, min(start + split_bytes, len(content)))
        for start in range(0, len(content), split_bytes)
    ]
    records = [
        record
        for span in ranges
        for record in WarcReader(pa.BufferReader(content)).records(*span)
    ]
    assert [record.start for record in records] == [
        0,
        *(record.end for record in records[:-1]),
    ]
    return [record.block if record.headers else None for record in records]


@pytest.mark.parametrize("split", [1, 2, 37, 10_000])
def test_each_record_is_read_by_exactly_one_split(split):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"WARC/1.1\r\n"),
        random_words(1, 40).encode(),
    ]
    content = b"".join(
        make_gzip_member(block, level) for level in (0, 9) for block in blocks
    )
    assert read_in_ranges(content, split) == blocks * 2


@pytest.mark.parametrize("split", [9_001, 70_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(split):
    nested_archive = b"".join(
        make_gzip_member(random.Random(seed).randbytes(900)) for seed in range(220)
    )
    blocks = [b"first", nested_archive, b"between", nested_archive[:5_000], b"last"]
    assert (
        read_in_ranges(b"".join(make_gzip_member(block, 0) for block in blocks), split)
        == blocks
    )


@pytest.mark.parametrize("split", [11, 10_000])
def test_corruption_is_reported_once_and_reading_continues(split):
    first = make_gzip_member(b"one")
    second = make_gzip_member(b"two")
    bad_checksum = second[:-6] + b"??" + second[-4:]
    content = b"junk" * 9 + first + bad_checksum + first + second + first[:-9]
    assert read_in_ranges(content, split) == [None, b"one", None, b"one", b"two", None]


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in edge_case_rows()
    ]
    rows.append(
        (1, "http://a.test/\r\nWARC-Type: forged", "<p>\r\n\r\nWARC/1.1\r\n\r\n")
    )
    rows.append((2, None, "no address"))
    output_dir = str(tmp_path / "my 100% archives")
    assert write_warc(pages(spark, rows), output_dir) == len(rows)
    records = read_warc(spark, output_dir, split_bytes=20_000).collect()
    payloads = {
        record.record_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    actual = [
        (record.page_id, payloads[record.refers_to_record or record.record_id])
        for record in records
    ]
    assert_same_rows(
        actual, [(page_id, (html or "").encode()) for page_id, _, html in rows]
    )
    revisits = [
        (record.page_id, record.refers_to_page)
        for record in records
        if record.payload is None
    ]
    assert_same_rows(revisits, [(902, 901), (None, 901), (907, 907)])
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(rows)


def test_small_payloads_are_not_deduplicated_and_output_is_not_overwritten(
    spark, tmp_path
):
    duplicates_df = pages(
        spark, [(4, "", "abcd"), (3, "", "abcd"), (2, "", "abc"), (1, "", "abc")]
    )
    write_warc(duplicates_df, str(tmp_path), min_revisit_bytes=4)
    revisits_df = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert as_tuples(
        revisits_df.select("page_id", "refers_to_page", "payload_bytes")
    ) == [(4, 3, 4)]
    with pytest.raises(FileExistsError):
        write_warc(duplicates_df, str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_report_lists_every_page(spark, typical):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(read_sample_rows(typical, "pages", "page_id", "html")):
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(html.encode()), digest(html), *type_and_ref))
    assert_same_rows(queries.archived_pages(spark, typical), expected)
