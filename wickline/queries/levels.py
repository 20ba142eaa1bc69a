"""Support, resistance and pivot queries on hourly bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import levels, peaks
from wickline.operators.peak_criteria import PeakCriteria
from wickline.operators.zigzag import zigzag
from wickline.schema import CLOSE, OPEN, PAIR, TIME
from wickline.sources.tables import load

SIGNIFICANT_CRITERIA = PeakCriteria(plateau_size=3, prominence=0.001, wlen=14)
SPACED_CRITERIA = PeakCriteria(height=0.75, threshold=0.0001, distance=24)
WIDE_CRITERIA = PeakCriteria(width=(3, 24))


def support_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's body bounds and the peak and dip indices in its 28-day lookback."""
    return peaks.with_support_resistance(_load_candle_bodies(spark, data_dir)).drop(
        OPEN, CLOSE
    )


def significant_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locally prominent peaks and dips that form a plateau in each bar's 28-day lookback."""
    peaks_df = peaks.with_support_resistance(
        _load_candle_bodies(spark, data_dir), criteria=SIGNIFICANT_CRITERIA
    )
    return peaks_df.select(PAIR, TIME, "peak_indices", "dip_indices")


def spaced_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest sharp peaks at least 24 bars apart in each bar's 28-day lookback."""
    bodies = _load_candle_bodies(spark, data_dir)
    peaks_df = peaks.with_support_resistance(
        bodies, criteria=SPACED_CRITERIA, kinds=[peaks.PEAK]
    )
    return peaks_df.select(PAIR, TIME, "peak_indices")


def wide_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peaks and dips 3 to 24 bars wide at half prominence in each bar's 28-day lookback."""
    peaks_df = peaks.with_support_resistance(
        _load_candle_bodies(spark, data_dir), criteria=WIDE_CRITERIA
    )
    return peaks_df.select(PAIR, TIME, "peak_indices", "dip_indices")


def nearest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest support below and resistance above each close in its 28-day lookback."""
    return peaks.nearest_levels(_load_candle_bodies(spark, data_dir))


def turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every peak and dip in each pair's history with its time, price and prominence."""
    return levels.turning_points(_load_candle_bodies(spark, data_dir))


def level_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when a close first broke each peak or dip level, and which levels still hold."""
    return levels.level_breakouts(_load_candle_bodies(spark, data_dir))


def zigzag_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each pair's history to alternating highs and lows at least 1% apart."""
    return zigzag(_load_candle_bodies(spark, data_dir), reversal=0.01)


def _load_candle_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "hourly_bars").select(PAIR, TIME, OPEN, CLOSE)
