"""Tests for streaming jobs with out-of-order data, small micro-batches and worst-case failures."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unix_seconds

from tests.comparing import as_tuples, assert_same_rows
from tests.samples import DAY, MINUTE, at, make_vendor_csv, write_files, write_tables
from wickline.cluster import get_shared_dir
from wickline.queries import load_sql_definition
from wickline.sources.tables import load, table_path
from wickline.streaming.candles import LiveCandles
from wickline.streaming.chain import BARS, REVISIONS, LiveFeatures
from wickline.streaming.cleaning import CleanStaged
from wickline.streaming.job import await_queries
from wickline.streaming.monitors import LiveLevels, LiveTopSwings

NUM_INPUT_FILES = 4


def write_stream_input(
    folder: str,
    name: str,
    input_dir: Path,
    sort_by: str | list | None = None,
    parts: int = NUM_INPUT_FILES,
) -> str:
    """Split a table into files. Without ``sort_by``, rows stay shuffled, so most arrive late."""
    table = pq.read_table(table_path(folder, name))
    table = table.sort_by(sort_by) if sort_by else table
    rows_per_file = -(-table.num_rows // parts)
    input_dir.mkdir(parents=True)
    for part in range(parts):
        pq.write_table(
            table.slice(part * rows_per_file, rows_per_file),
            input_dir / f"{part}.parquet",
        )
        os.utime(input_dir / f"{part}.parquet", (part + 1, part + 1))
    return str(input_dir)


def test_live_features_scans_each_batch_only_twice(spark, tmp_path):
    times = [at("2021-01-04") + step * MINUTE for step in range(200)]
    bars = [(n, "EURUSD", time, *[1.0] * 5, time) for n, time in enumerate(times)]
    folder = write_tables(tmp_path, {"minute_bars": bars})
    write_stream_input(folder, "minute_bars", tmp_path / "in" / BARS, parts=1)
    write_stream_input(folder, "bar_revisions", tmp_path / "in" / REVISIONS, parts=1)
    job = LiveFeatures(spark, str(tmp_path))
    (query,) = job.start(job.read(str(tmp_path / "in")))
    await_queries([query])
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        bars
    )
    assert job.result().count() == 4


def test_live_features_drops_null_keys_duplicates_and_deleted_hours(spark, tmp_path):
    def make_bar(
        bar_id: int, minute: int | None, value: float | None, pair=""
    ) -> tuple:
        time = None if minute is None else start + minute * MINUTE
        return bar_id, pair, time, *[value] * 5, start

    start = at("1969-12-31 23:00")
    bars = [
        make_bar(1, 0, 1.0),
        make_bar(1, 0, 1.0),
        make_bar(2, 59, 2.0),
        make_bar(3, 60, 4.0),
        make_bar(4, 120, 8.0),
    ]
    bars += [
        make_bar(5, 300, None),
        make_bar(6, None, 9.0),
        make_bar(7, 60, 9.0, pair=None),
    ]
    revisions = [
        (*make_bar(1, 0, 16.0)[:-1], None, start),
        (*make_bar(2, 60, None)[:-1], True, start + DAY),
    ]
    folder = write_tables(tmp_path, {"minute_bars": bars, "bar_revisions": revisions})
    write_stream_input(folder, "minute_bars", tmp_path / "in" / BARS, parts=1)
    write_stream_input(
        folder, "bar_revisions", tmp_path / "in" / REVISIONS, "sent_at", parts=2
    )
    job = LiveFeatures(spark, str(tmp_path))
    job.catch_up(str(tmp_path / "in"), files_per_batch=1)
    volumes = {0: 16.0, 120: 8.0, 300: None}
    expected = [
        ("", start + minute * MINUTE, volume) for minute, volume in volumes.items()
    ]
    for table in (job.hours, job.features):
        assert_same_rows(
            table.read().select("currency_pair", "bar_time", "volume"), expected
        )


def test_late_and_null_timestamp_rows_are_quarantined_without_state(
    spark, awkward, tmp_path
):
    input_dir = write_stream_input(
        awkward, "minute_bars", tmp_path / "in", "received_at"
    )
    job = LiveCandles(spark, str(tmp_path))
    queries = job.start(job.read(input_dir, files_per_batch=2))
    await_queries(queries)
    delay = unix_seconds("received_at") - unix_seconds("bar_time")
    expected_df = load(spark, awkward, "minute_bars").filter(
        delay.isNull() | (delay > 7_200)
    )
    assert_same_rows(job.set_aside(), expected_df)
    assert not any(progress.stateOperators for progress in queries[0].recentProgress)


def test_live_levels_lookback_is_time_based_regardless_of_resolution(spark, tmp_path):
    start = at("2021-01-04")
    closes = {start - DAY: 0.5} | {start + step * MINUTE: 1.0 for step in range(1_440)}
    closes[start + MINUTE] = 2.0
    bars = [("EURUSD", time, *[close] * 4, 1.0) for time, close in closes.items()]
    bars_df = load(spark, write_tables(tmp_path, {"hourly_bars": bars}), "hourly_bars")
    (levels,) = as_tuples(
        LiveLevels(spark, str(tmp_path), days=1).replay(bars_df, "bar_time", 2)
    )
    assert levels[3:] == (start + MINUTE, 2.0, None, None)


def test_csv_files_are_cleaned_exactly_once_across_restarts(spark, tmp_path):
    valid_csv = make_vendor_csv("2021-01-04", 2)
    for files in (
        {"EURUSD/a.csv": valid_csv},
        {"USDJPY/_b c.csv": valid_csv, "USDJPY/bad.csv": "x"},
        {},
    ):
        job = CleanStaged(spark, str(tmp_path))
        job.catch_up_on_csv(write_files(tmp_path / "SILVER", files))
    sources = [("SILVER/EURUSD/a.csv", "EURUSD"), ("SILVER/USDJPY/_b c.csv", "USDJPY")]
    expected = [(*source, row_number) for source in sources for row_number in (1, 2)]
    assert_same_rows(
        job.result().select("file_path", "currency_pair", "row_in_file"), expected
    )
    assert as_tuples(job.rejected()) == [("SILVER/USDJPY/bad.csv", "mismatch")]


def test_top_swings_are_published_after_every_batch(spark, awkward, tmp_path):
    job = LiveTopSwings(spark, str(tmp_path), count=5)
    job.catch_up(
        write_stream_input(awkward, "minute_bars", tmp_path / "in"), files_per_batch=1
    )
    assert [job.lists.changes(batch).count() for batch in range(NUM_INPUT_FILES)] == [
        5
    ] * NUM_INPUT_FILES
