"""Queries that backfill each streaming job by replaying a stored table in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.cluster import new_scratch_path
from wickline.schema import RECEIVED, TIME
from wickline.sources.tables import load
from wickline.streaming.candles import LiveCandles
from wickline.streaming.chain import BARS, REVISIONS, LiveFeatures
from wickline.streaming.cleaning import ApplyRevisions, CleanStaged, DropCopies
from wickline.streaming.job import StreamJob
from wickline.streaming.monitors import (
    LiveIndicators,
    LiveLevels,
    LiveSessions,
    LiveTopSwings,
)


def stream_clean_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all staged files into typed rows, each with its source file and row position."""
    return _backfill(CleanStaged, load(spark, data_dir, "staged_files"), "modified_at")


def stream_resample_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-minute bars from rows that arrived within the two-hour lateness threshold."""
    return _backfill(LiveCandles, load(spark, data_dir, "minute_bars"), RECEIVED)


def stream_dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered minute bars, keeping every restatement."""
    return _backfill(DropCopies, load(spark, data_dir, "minute_bars"), RECEIVED)


def stream_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each revised bar."""
    return _backfill(ApplyRevisions, load(spark, data_dir, "bar_revisions"), "sent_at")


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-day moving averages and volatility for each distinct hourly bar."""
    return _backfill(LiveIndicators, load(spark, data_dir, "hourly_bars"), TIME)


def stream_top_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest minute swings after the start of 2021."""
    return _backfill(LiveTopSwings, load(spark, data_dir, "minute_bars"), RECEIVED)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each pair's feed, splitting on gaps over 15 minutes, and report late rows."""
    return _backfill(LiveSessions, load(spark, data_dir, "minute_bars"), RECEIVED)


def stream_latest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest close with its most recent peak and dip."""
    return _backfill(LiveLevels, load(spark, data_dir, "hourly_bars"), TIME)


def stream_bars_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars and indicators from minute bars with their revisions applied."""
    feeds = {
        BARS: (load(spark, data_dir, "minute_bars"), RECEIVED),
        REVISIONS: (load(spark, data_dir, "bar_revisions"), "sent_at"),
    }
    return LiveFeatures(spark, new_scratch_path(spark, "stream")).replay_feeds(feeds)


def _backfill(job_cls: type[StreamJob], rows: DataFrame, arrival_col: str) -> DataFrame:
    spark = rows.sparkSession
    return job_cls(spark, new_scratch_path(spark, "stream")).replay(rows, arrival_col)
