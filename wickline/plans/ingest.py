"""Ingest raw downloads as typed bars: inventory the files, stage them by pair and clean them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wickline.cluster import run_concurrently
from wickline.functions import paths
from wickline.schema import CLEANED_SCHEMA, FILE_PATH, MAJOR_PAIRS, PAIR
from wickline.sources import tables
from wickline.sources.files import FileSet, open_files
from wickline.sources.price_csv import ACCEPTED, typed_columns
from wickline.sources.workbooks import Workbooks

CSV = "csv"
XLSX = "xlsx"
SKIPPED = "skipped"
REJECTED = "rejected"
UNKNOWN_EXTENSION = "unknown_extension"

# Report tables listing the files rejected by each job.
STAGING_REJECTS = "rejected_downloads"
CLEANING_REJECTS = "rejected_staged_files"
WORKBOOK_REJECTS = "unreadable_workbooks"


class UnknownExtensionError(ValueError):
    """Raised when a file matches a requested pair but is neither ``.csv`` nor ``.xlsx``."""


class IngestResult(NamedTuple):
    """A job's ingested rows, and the ``file_path`` and ``reason`` of each rejected file."""

    rows: DataFrame
    rejected: DataFrame


def inventory(files: FileSet, pairs: Sequence[str] = MAJOR_PAIRS) -> DataFrame:
    """List every landing file with its name components, size, pair and routing outcome."""
    return files.listing().select(
        FILE_PATH,
        paths.file_name(FILE_PATH).alias("file_name"),
        paths.file_stem(FILE_PATH).alias("stem"),
        paths.file_extension(FILE_PATH).alias("extension"),
        "size_bytes",
        paths.currency_pair_from_path(FILE_PATH, pairs).alias(PAIR),
        _routing_outcome(pairs).alias("outcome"),
    )


def route(
    files: FileSet, pairs: Sequence[str] = MAJOR_PAIRS, strict: bool = False
) -> IngestResult:
    """Read landing CSV files and workbooks as string columns, tagging each row with its pair.

    A file is assigned the first of ``pairs`` found in its name and is skipped if none match. Files
    that are unreadable or have an unexpected extension or header are rejected. With ``strict``, an
    unexpected extension raises :class:`UnknownExtensionError` instead.
    """
    outcome = _routing_outcome(pairs)
    unsupported_files = files.listing().filter(outcome == REJECTED).select(FILE_PATH)
    if strict and (
        unsupported_path := unsupported_files.agg(F.min(FILE_PATH)).first()[0]
    ):
        raise UnknownExtensionError(
            f"{unsupported_path} is neither a .csv nor an .xlsx file."
        )
    workbooks = Workbooks(files.contents(outcome == XLSX))
    parsed = files.parse_csv(outcome == CSV).union(workbooks.as_text())
    return IngestResult(
        parsed.rows.withColumn(PAIR, paths.currency_pair_from_path(FILE_PATH, pairs)),
        get_rejected_files(parsed.files).union(
            unsupported_files.select("*", lit(UNKNOWN_EXTENSION))
        ),
    )


def stage(
    spark: SparkSession,
    landing: str | FileSet,
    staging: str,
    pairs: Sequence[str] = MAJOR_PAIRS,
    strict: bool = False,
) -> IngestResult:
    """Write :func:`route` output as CSV with headers, one folder per pair, plus a rejects report.

    In strict mode, nothing is written if a file has an unknown extension.
    """
    routed = route(open_files(spark, landing), pairs, strict)
    _, report = run_concurrently(
        spark,
        lambda: tables.write_staged(routed.rows, staging),
        lambda: tables.write_report(routed.rejected, staging, STAGING_REJECTS),
    )
    return IngestResult(tables.read_staged(spark, staging), report)


def clean(
    spark: SparkSession,
    pair_folders: str | FileSet,
    root: str,
    pair: Column | None = None,
) -> IngestResult:
    """Parse CSV files in per-pair folders into typed columns and write the cleaned table.

    All rows of files with a valid header are kept; unparseable values become null. Files may be
    compressed. ``pair`` derives the pair from ``file_path`` and defaults to the parent folder name.
    """
    parsed = open_files(spark, pair_folders).parse_csv(lit(True))
    rows = parsed.rows.withColumn(
        PAIR, paths.parent_folder(FILE_PATH) if pair is None else pair
    )
    bars, report = run_concurrently(
        spark,
        lambda: _store_cleaned(rows, root),
        lambda: tables.write_report(
            get_rejected_files(parsed.files), root, CLEANING_REJECTS
        ),
    )
    return IngestResult(bars, report)


def clean_staging(spark: SparkSession, staging: str, root: str) -> DataFrame:
    """Cast the output of :func:`stage` and write the cleaned table. No header checks are needed."""
    return _store_cleaned(tables.read_staged(spark, staging), root)


def read_workbooks(
    spark: SparkSession, landing: str | FileSet, reports: str
) -> IngestResult:
    """Read all workbooks directly into typed bars, and report unreadable ones under ``reports``."""
    files = open_files(spark, landing)
    workbooks = Workbooks(files.contents(col(FILE_PATH).endswith(f".{XLSX}")))
    unreadable_files = workbooks.unreadable().withColumnRenamed("problem", "reason")
    return IngestResult(
        workbooks.as_bars(),
        tables.write_report(unreadable_files, reports, WORKBOOK_REJECTS),
    )


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with ``header_state`` as the ``reason``."""
    header_state = col("header_state")
    return files.filter(header_state != ACCEPTED).select(
        FILE_PATH, header_state.alias("reason")
    )


def _routing_outcome(pairs: Sequence[str]) -> Column:
    extension = paths.file_extension(FILE_PATH)
    return (
        when(paths.currency_pair_from_path(FILE_PATH, pairs).isNull(), SKIPPED)
        .when(extension.isin(CSV, XLSX), extension)
        .otherwise(REJECTED)
    )


def _store_cleaned(rows: DataFrame, root: str) -> DataFrame:
    tables.write_bars(rows.select(PAIR, *typed_columns()), root, tables.CLEANED_TABLE)
    return tables.read_bars(
        rows.sparkSession, root, tables.CLEANED_TABLE, CLEANED_SCHEMA
    )
