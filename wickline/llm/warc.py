"""Write pages as WARC archives, and read archives of any size in parallel byte ranges.

Tasks open the files through Arrow, so the folder must be on a filesystem it supports: a shared
mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, octet_length, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from wickline.cluster import repartition_by_keys
from wickline.llm.columns import null_to_empty
from wickline.llm.exact_dedup import mark_copies
from wickline.llm.warc_records import (
    WarcReader,
    WarcRecord,
    compress_record,
    head,
    payload_digest,
    parse_headers,
)
from wickline.llm.words import split_batches
from wickline.sources.folders import Folder
from wickline.sources.stores import resolve_filesystem

RECORDS_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("stored_bytes", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("page_id", pa.int64()),
        ("refers_to_record", pa.string()),
        ("refers_to_page", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)

# The profile that the WARC 1.1 standard defines for a revisit with an unchanged payload.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder; return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` becomes
    the response and the rest become revisit records. Only potential duplicates are shuffled. Each
    task writes a hidden temporary file and then renames it, so retries do not duplicate records.

    Null HTML becomes an empty payload. A null id or URL is omitted from the record, and a null id
    is the response only if no duplicate has an id. Among identical rows, one is the response. Other
    columns are ignored. Empty input produces a folder without archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    output_path = target.full_path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_batches(batches)
        if (first := next(sub_batches, None)) is None:
            return
        filesystem, path = resolve_filesystem(output_path)
        temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
        count = 0
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            for rows in (batch.to_pylist() for batch in chain([first], sub_batches)):
                file.write(
                    b"".join(
                        _page_to_record(row, date, compression_level) for row in rows
                    )
                )
                count += len(rows)
        filesystem.move(
            temp_path, f"{path}/part-{TaskContext.get().partitionId():06}.warc.gz"
        )
        yield pa.record_batch({"records": [count]})

    texts = pages.select(
        col("page_id").cast("long"), "url", null_to_empty("html").alias("text")
    )
    flagged_df = mark_copies(texts, identifier="page_id", keep_largest=False)
    is_revisit = ~col("kept") & (octet_length("text") >= min_revisit_bytes)
    records_df = flagged_df.select(
        "page_id", "url", "text", "keep_id", is_revisit.alias("revisit")
    )
    target.mark("_STARTED")
    num_written = (
        records_df.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    target.mark("_SUCCESS")
    return num_written or 0


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read all ``*.warc.gz`` files under a folder into a DataFrame with :data:`RECORDS_SCHEMA`.

    Files are split into ranges of ``split_bytes``. A task scans its range for the gzip magic
    number, validates each candidate by decoding it, and emits the records that start in the range.

    Payload size and digest are computed from the bytes read. A revisit has no ``payload``, so both
    come from its headers. Corrupt bytes produce a row of type ``damaged``, and reading resumes
    after them. A folder without archives yields no rows.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive.")
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).where(col("length") > 0)
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = repartition_by_keys(
        files.select("path", starts.alias("start")), "path", "start"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = resolve_filesystem(split["path"])
            rows, buffered_bytes = [], 0
            with filesystem.open_input_file(path) as file:
                end = min(split["start"] + split_bytes, file.size())
                for record in WarcReader(file).records(split["start"], end):
                    rows.append(_record_to_row(record, split["path"]))
                    buffered_bytes += len(record.block) + 1000
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)

    return splits.mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))


def _record_id(page_id: int | None, digest: str, record_type: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type}/{page_id}/{digest}')}>"


def _page_to_record(page: dict, date: str, compression_level: int) -> bytes:
    payload = page["text"].encode()
    digest = payload_digest(payload)
    record_type = "revisit" if page["revisit"] else "response"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page["page_id"], digest, record_type),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = head("HTTP/1.1 200 OK", http_headers)
    if page["revisit"]:
        headers["WARC-Profile"] = _REVISIT_PROFILE_URI
        headers["WARC-Refers-To"] = _record_id(page["keep_id"], digest, "response")
        headers["Refers-To-Page-ID"] = page["keep_id"]
    else:
        block += payload
    return compress_record(headers, block, compression_level)


def _record_to_row(record: WarcRecord, archive: str) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_headers(record.block) if is_http else ({}, record.block)
    )
    row = {
        "archive": archive,
        "offset": record.start,
        "stored_bytes": record.end - record.start,
        "record_type": headers.get("warc-type", "damaged"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int64(headers.get("page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "refers_to_page": _parse_int64(headers.get("refers-to-page-id")),
    }
    if row["record_type"] == "revisit":
        row["payload_bytes"] = _parse_int64(http_headers.get("content-length"))
        row["payload_digest"] = (
            headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    elif headers:
        row.update(payload=payload, payload_bytes=len(payload))
        row["payload_digest"] = payload_digest(payload)
    return row


def _parse_int64(text: str | None) -> int | None:
    try:
        number = int(text or "")
    except ValueError:
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None
