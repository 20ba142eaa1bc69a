"""Compact small staged files into gzipped CSV by pair and month, and rebuild the cleaned table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    format_string,
    lit,
    pmod,
    regexp_replace,
    replace,
    substring,
    when,
    xxhash64,
)

from wickline.cluster import (
    broadcast_if_small,
    repartition_by_keys,
    materialize,
    pickle_module_by_value,
)
from wickline.functions.numbers import finite_or_null
from wickline.functions.paths import parent_folder
from wickline.functions.times import parse_time, utc_date
from wickline.plans import ingest
from wickline.schema import FILE_PATH, HEADER, HIGH, LOW, PAIR, TEXT_COLUMNS, TIME
from wickline.sources import tables
from wickline.sources.files import FileSet, FileTree, open_files
from wickline.sources.folders import Folder
from wickline.sources.stores import resolve_filesystem

pickle_module_by_value(__name__)

ARCHIVE, LEFT_OUT = "archive", "unarchived_files"
NO_PAIR_FOLDER = "no_pair_folder"
UNDATED = "undated"
MONTH = "archive_month"

# A (pair, month) partition with more rows than this is split across multiple files.
ROWS_PER_FILE = 500_000


def archive(
    spark: SparkSession, pair_folders: str | FileSet, root: str
) -> ingest.IngestResult:
    """Write ``archive/<pair>/<month>-<n>.csv.gz``, rebuild ``cleaned`` from it and catalogue it.

    The six fields of every data row are archived unchanged. The catalogue has one row per pair and
    UTC month with its ``source_files`` and, from the rebuilt table, its ``row_count`` and its time
    and price ranges. Files with an unexpected header or no pair folder are reported as rejected.
    """
    files = open_files(spark, pair_folders)
    in_folder = col(FILE_PATH).contains("/")
    parsed = files.parse_csv(in_folder)
    top_level_files = (
        files.listing().filter(~in_folder).select(FILE_PATH, lit(NO_PAIR_FOLDER))
    )
    rejected_files = tables.write_report(
        ingest.get_rejected_files(parsed.files).union(top_level_files), root, LEFT_OUT
    )

    partition_keys = {
        PAIR: parent_folder(FILE_PATH),
        MONTH: _month(parse_time(TEXT_COLUMNS[0])),
    }
    rows = parsed.rows.withColumns(partition_keys)
    count_exprs = count_distinct(FILE_PATH).alias("source_files"), count("*").alias(
        "_rows"
    )
    monthly_counts = materialize(rows.groupBy(PAIR, MONTH).agg(*count_exprs))
    _write(rows, monthly_counts, root)

    catalogue = (
        rebuild_cleaned_table(spark, root)
        .groupBy(PAIR, _month(col(TIME)).alias(MONTH))
        .agg(
            count("*").alias("row_count"),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
            F.min(finite_or_null(LOW)).alias(LOW),
            F.max(finite_or_null(HIGH)).alias(HIGH),
        )
    )
    return ingest.IngestResult(
        monthly_counts.drop("_rows").join(catalogue, [PAIR, MONTH]), rejected_files
    )


def rebuild_cleaned_table(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite the cleaned table with the rows of all archive files, compressed or not."""
    pair = regexp_replace(parent_folder(FILE_PATH), r"\A%", "")
    return ingest.clean(spark, FileTree(spark, f"{root}/{ARCHIVE}"), root, pair).rows


def _month(time: Column) -> Column:
    return coalesce(
        substring(utc_date(time).cast("string"), 1, len("yyyy-MM")), lit(UNDATED)
    )


def _escape_csv_field(name: str) -> Column:
    text = coalesce(name, lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.contains('"') | text.contains(","), quoted).otherwise(text)


def _write(rows: DataFrame, monthly_counts: DataFrame, root: str) -> None:
    # Escape pairs that are invalid or unsafe as folder names with a leading percent sign.
    folder = concat(when(col(PAIR).rlike(r"\A([%._]|\z)"), "%").otherwise(""), PAIR)
    large_partitions = monthly_counts.filter(col("_rows") > ROWS_PER_FILE).select(
        PAIR, MONTH, ceil(col("_rows") / ROWS_PER_FILE).alias("_files")
    )
    file_index = pmod(xxhash64(FILE_PATH, *TEXT_COLUMNS), coalesce("_files", lit(1)))
    lines = rows.join(
        broadcast_if_small(large_partitions), [PAIR, MONTH], "left"
    ).select(
        format_string("%s/%s-%d.csv.gz", folder, MONTH, file_index).alias("file"),
        concat_ws(",", *map(_escape_csv_field, TEXT_COLUMNS)).alias("line"),
    )
    location = Folder(
        rows.sparkSession, tables.reset_table(rows.sparkSession, root, ARCHIVE)
    ).full_path
    sorted_lines = repartition_by_keys(lines, "file").sortWithinPartitions(
        "file", "line"
    )
    sorted_lines.mapInArrow(
        partial(_write_files, location=location), "file string"
    ).count()


def _write_files(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and move it into place, so retries are idempotent."""
    filesystem, base_path = resolve_filesystem(location)
    for name, chunks in groupby(_iter_lines_by_file(batches), key=itemgetter(0)):
        temp_path = f"{base_path}/_temporary/{uuid.uuid4().hex}"
        final_path = f"{base_path}/{name}"
        for path in (temp_path, final_path):
            filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(temp_path, compression="gzip") as file:
            file.write(f"{','.join(HEADER)}\n".encode())
            for _, lines in chunks:
                file.write("\n".join([*lines, ""]).encode())
        filesystem.move(temp_path, final_path)
        yield pa.record_batch({"file": [name]})


def _iter_lines_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[str]]]:
    for batch in batches:
        file_runs = pc.run_end_encode(batch["file"])
        bounds = pairwise([0, *file_runs.run_ends.to_pylist()])
        for name, (start, end) in zip(file_runs.values.to_pylist(), bounds):
            yield name, batch["line"][start:end].to_pylist()
