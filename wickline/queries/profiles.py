"""Rankings and statistical profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.cluster import new_scratch_path
from wickline.operators import clipping, sketches, swings
from wickline.plans.exploration import explore
from wickline.schema import BAR_COLUMNS
from wickline.sources.tables import load, table_path


def exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minute bars at four resolutions and rank the stored hourly and daily bars."""
    return explore(
        spark, table_path(data_dir, "minute_bars"), new_scratch_path(spark, "tables")
    )


def top_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 hourly bars with the largest swing after the start of 2021."""
    return swings.largest_swings(
        load(spark, data_dir, "hourly_bars").select(*BAR_COLUMNS)
    )


def daily_ratio_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily bars after the start of 2021 by open/close ratio, largest decline first."""
    return swings.rank_by_open_close_ratio(
        load(spark, data_dir, "daily_bars").select(*BAR_COLUMNS)
    )


def top_swings_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 daily swings per pair and year, so volatile pairs do not dominate."""
    return swings.largest_swings_per_year(load(spark, data_dir, "daily_bars"))


def swing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate swings and volume by pair and hour of day, before and after the start of 2021."""
    return swings.swings_by_hour(load(spark, data_dir, "hourly_bars"))


def clipped_swing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily swing statistics per pair, iteratively clipping outliers until none remain."""
    return clipping.clipped_swing_stats(load(spark, data_dir, "daily_bars"))


def approx_swing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's minute swing quantiles, for use as outlier thresholds."""
    return sketches.swing_quantiles(load(spark, data_dir, "minute_bars"))


def approx_minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct minutes and hours covered per pair and year."""
    return sketches.yearly_coverage(load(spark, data_dir, "minute_bars"))


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's trailing 28-day median and outer bands of the minute close."""
    return sketches.price_bands(load(spark, data_dir, "minute_bars"))


def approx_frequent_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's most frequent closes: candidate levels, pegs or stale quotes."""
    return sketches.frequent_closes(load(spark, data_dir, "minute_bars"))
