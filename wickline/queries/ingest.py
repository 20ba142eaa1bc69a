"""Queries that ingest and audit raw downloads and staged files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickline.cluster import new_scratch_path
from wickline.operators import deliveries
from wickline.plans import features, ingest
from wickline.plans.archive import archive
from wickline.plans.downloads import IncrementalDownloadLoader
from wickline.schema import CUTOFF
from wickline.sources.files import FileArchive
from wickline.sources.price_csv import ParsedFiles
from wickline.sources.tables import load

# The top-level directory of the landing archive that holds current downloads.
LANDING_ROOT = "BRONZE"


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each download's file name parts, pair and routing outcome before any conversion."""
    return ingest.inventory(_load_landing_files(spark, data_dir))


def stage_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the major pairs' CSV and workbook downloads, and return the staged rows as text."""
    return ingest.stage(
        spark, _load_landing_files(spark, data_dir), new_scratch_path(spark, "staging")
    ).rows


def rejected_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List major-pair downloads rejected by staging, and why, to re-request from the vendor."""
    return ingest.route(_load_landing_files(spark, data_dir)).rejected


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bars and their source from every workbook, regardless of directory or pair."""
    all_files = FileArchive(load(spark, data_dir, "landing_files"))
    return ingest.read_workbooks(
        spark, all_files, new_scratch_path(spark, "reports")
    ).rows


def clean_staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged CSV files into typed rows, then write and return the cleaned table."""
    staged_files = FileArchive(load(spark, data_dir, "staged_files"))
    return ingest.clean(spark, staged_files, new_scratch_path(spark, "tables")).rows


def landing_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and clean the downloads, resample to hourly bars, and build the feature table."""
    work_dir = new_scratch_path(spark, "chain")
    landing_files = _load_landing_files(spark, data_dir)
    return features.features_from_landing(
        spark, landing_files, f"{work_dir}/staging", f"{work_dir}/tables"
    )


def load_new_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load downloads incrementally (up to 2021, then the rest) and report each file's status."""
    loader = IncrementalDownloadLoader(spark, new_scratch_path(spark, "downloads"))
    loader.load(_load_landing_files(spark, data_dir), through=CUTOFF)
    loader.load(_load_landing_files(spark, data_dir))
    return loader.account()


def archive_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress staged files by pair and month, clean from that archive, and return its manifest."""
    staged_files = FileArchive(load(spark, data_dir, "staged_files"))
    return archive(spark, staged_files, new_scratch_path(spark, "tables")).rows


def staged_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and the number of unparseable fields for each staged file."""
    return deliveries.audit_files(_parse_staged_files(spark, data_dir))


def staged_file_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files that overlap on pair and minute and would produce duplicate rows."""
    return deliveries.find_file_overlaps(_parse_staged_files(spark, data_dir).rows)


def staged_file_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minutes in each staged file that another file already covers."""
    return deliveries.compute_file_redundancy(_parse_staged_files(spark, data_dir).rows)


def _load_landing_files(spark: SparkSession, data_dir: str) -> FileArchive:
    return FileArchive(load(spark, data_dir, "landing_files"), LANDING_ROOT)


def _parse_staged_files(spark: SparkSession, data_dir: str) -> ParsedFiles:
    return FileArchive(load(spark, data_dir, "staged_files")).parse_csv(lit(True))
