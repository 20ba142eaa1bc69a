"""Tests for incremental download loading and the compressed archive, using synthetic files."""

from __future__ import annotations

import gzip
import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from tests import models
from tests.comparing import assert_same_rows
from tests.samples import HEADER, MINUTE, at, make_vendor_csv, write_files
from tests.test_ingest import parse_file_rows, parse_typed_row
from wickline.plans import archive, ingest
from wickline.plans.downloads import IncrementalDownloadLoader
from wickline.queries import ingest as reports
from wickline.schema import CUTOFF, MAJOR_PAIRS
from wickline.sources.folders import Folder
from wickline.sources.tables import table_path


def test_ledger_records_status_of_every_download(spark, folder):
    expected, seen = [], set()
    files = models.table(folder, "landing_files")
    for file in sorted(files, key=lambda f: (f["modified_at"], f["file_path"])):
        path, content = file["file_path"], file["file_bytes"]
        pair = next(
            (p for p in MAJOR_PAIRS if p.lower() in path.split("/")[-1].lower()), None
        )
        header, *rows = parse_file_rows(path, content) or [[]]
        header_ok = [str(cell).lower() for cell in header[:6]] == HEADER.lower().split(
            ","
        )
        if not path.startswith("BRONZE/"):
            continue
        if pair and header_ok and (pair, content) not in seen:
            seen.add((pair, content))
            times = [bar[0] for row in rows if (bar := parse_typed_row(row[0]))]
            outcome = (
                "loaded",
                len(rows),
                min(times, default=None),
                max(times, default=None),
            )
        else:
            outcome = (
                "skipped" if not pair else "duplicate" if header_ok else "rejected",
                0,
                None,
                None,
            )
        expected.append((path, 1 + (file["modified_at"] > CUTOFF), pair, *outcome))
    assert_same_rows(reports.load_new_downloads(spark, folder), expected)


def test_incremental_load_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise ConnectionError

    short_csv = make_vendor_csv("2021-01-04", 2)
    long_csv = make_vendor_csv("2021-01-04", 3)
    first_batch = {
        "_old/eurusd.csv": short_csv,
        "b eurusd.csv": short_csv,
        "eurusd empty.csv": "",
    }
    landing = write_files(tmp_path / "in", first_batch)
    loader = IncrementalDownloadLoader(spark, str(tmp_path))
    os.utime(f"{landing}/b eurusd.csv", (1, 1))
    loader.load(landing)
    second_batch = {
        "a eurusd.csv": short_csv,
        "_usdjpy.csv": short_csv,
        "b eurusd.csv": long_csv,
        "notes": "x",
    }
    write_files(tmp_path / "in", second_batch)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "mark", fail_commit)
        loader.load(landing)
    assert loader.bars().count() == 2
    loader.load(landing)
    loader.load(landing)
    loaded_stats = (2, at("2021-01-04"), at("2021-01-04") + MINUTE)
    empty_stats = (0, None, None)
    expected = [
        ("in/b eurusd.csv", 1, "EURUSD", "loaded", *loaded_stats),
        ("in/_old/eurusd.csv", 1, "EURUSD", "duplicate", *empty_stats),
        ("in/eurusd empty.csv", 1, "EURUSD", "rejected", *empty_stats),
        ("in/a eurusd.csv", 2, "EURUSD", "duplicate", *empty_stats),
        ("in/_usdjpy.csv", 2, "USDJPY", "loaded", *loaded_stats),
        ("in/notes", 2, None, "skipped", *empty_stats),
    ]
    assert_same_rows(loader.account(), expected)


def test_archive_matches_direct_cleaning_and_is_overwritten_on_rerun(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "ROWS_PER_FILE", 2_000)
    staged = table_path(awkward, "staged_files")
    root = tmp_path / "tables"
    direct_result = ingest.clean(spark, staged, str(tmp_path / "direct"))
    rejected_df = archive.archive(spark, staged, str(root)).rejected
    assert_same_rows(
        rejected_df,
        [*direct_result.rejected.collect(), ("homeless.csv", "no_pair_folder")],
    )
    expected_df = direct_result.rows.filter(col("currency_pair").isNotNull())
    assert_same_rows(archive.rebuild_cleaned_table(spark, str(root)), expected_df)
    december_files = list(root.glob("archive/007/2020-12-*.csv.gz"))
    assert len(december_files) == 3
    for header, *lines in (
        gzip.decompress(file.read_bytes()).splitlines() for file in december_files
    ):
        assert header == HEADER.encode() and all(
            line.startswith(b"2020.12.") for line in lines
        )

    rerun_input = write_files(
        tmp_path / "SILVER", {"NZDUSD/a.csv": make_vendor_csv("2021-01-04", 3)}
    )
    assert [
        row.row_count
        for row in archive.archive(spark, rerun_input, str(root)).rows.collect()
    ] == [3]
    assert [file.name for file in root.rglob("*.csv.gz")] == ["2021-01-0.csv.gz"]


def test_file_tasks_unpickle_without_package_installed(spark, tmp_path, monkeypatch):
    def spy_map_in_arrow(df, task, schema):
        tasks.append(task)
        return map_in_arrow(df, task, schema)

    dataframe_cls = type(spark.range(0))
    tasks, map_in_arrow = [], dataframe_cls.mapInArrow
    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    staged = write_files(
        tmp_path / "SILVER", {"NZDUSD/a.csv": make_vendor_csv("2021-01-04", 3)}
    )
    archive.archive(spark, staged, str(tmp_path / "tables"))
    script = "import pickle, sys; sys.modules['wickline'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(tasks)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
