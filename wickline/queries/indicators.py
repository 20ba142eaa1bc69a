"""Queries for rolling indicators, trends and time series alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampNTZType

from wickline.functions.numbers import finite_or_null, is_finite
from wickline.functions.prices import finite_values
from wickline.functions.times import from_utc_clock, to_utc_clock
from wickline.operators import alignment, indicators, trailing, trend
from wickline.operators.barriers import find_first_barrier_hits
from wickline.operators.cross_rates import implied_rates
from wickline.operators.instants import deduplicate_by_timestamp
from wickline.operators.momentum import backtest_momentum
from wickline.plans import features
from wickline.schema import (
    BAR_COLUMNS,
    BAR_ID,
    CLOSE,
    DELIVERED,
    HIGH,
    HOURLY,
    PAIR,
    TIME,
    Series,
)
from wickline.sources.tables import load


def exploration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 3-day moving averages and volatility to each hourly bar."""
    return indicators.with_indicators(
        _load_hourly_bars(spark, data_dir).withColumns(finite_values()), [3]
    )


def forecast_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars with 1-day and 3-day indicators, numbered by pair and time."""
    return features.build_feature_table(_load_hourly_bars(spark, data_dir))


def forecast_feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 20 rows of the forecast feature table."""
    return features.preview_features(_load_hourly_bars(spark, data_dir))


def event_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars and indicators per event type, using event values in cents as ticks."""
    events = load(spark, data_dir, "events")
    is_timestamp_ntz = isinstance(events.schema["ts"].dataType, TimestampNTZType)
    ticks = events.filter(is_finite("value")).select(
        "event_id",
        col("event_type").alias(PAIR),
        (from_utc_clock("ts") if is_timestamp_ntz else col("ts")).alias(TIME),
        F.round(col("value") * 100).alias("cents"),
    )
    hourly_features = features.features_from_ticks(
        ticks, "cents", Series(sequence="event_id")
    )
    return hourly_features.withColumn(TIME, to_utc_clock(TIME))


def lookback_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute bar's rolling row count and high for lookbacks of zero to two weeks."""
    bars = load(spark, data_dir, "minute_bars").select(BAR_ID, PAIR, TIME, HIGH)
    lookbacks = [
        (0, "minutes"),
        (2, "minutes"),
        (2, "hours"),
        (2, "days"),
        (2, "weeks"),
    ]
    return trailing.with_trailing_highs(bars, lookbacks).drop(HIGH)


def trailing_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each hourly bar's trailing 1-day closes into an array for custom indicators."""
    closes = _load_hourly_bars(spark, data_dir).select(PAIR, TIME, CLOSE)
    return trailing.with_trailing_closes(closes, days=1).drop(CLOSE)


def ema_smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hourly bar's 1-day EMA with four smoothing factors for comparison."""
    sweep_df = indicators.ema_sweep(
        _load_hourly_bars(spark, data_dir), factors=[1, 2, 8, 20], days=1
    )
    return sweep_df.select(PAIR, TIME, "smoothing_factor", "close_count", "ema_1_day")


def minute_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 3-day averages and volatility per minute bar, over windows of thousands of rows."""
    bars = indicators.with_indicators(
        load(spark, data_dir, "minute_bars"), [3], DELIVERED
    )
    return bars.select(BAR_ID, PAIR, TIME, *indicators.indicator_names([3]))


def textbook_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conventional 3-day EMA and return volatility for each distinct hourly bar."""
    return indicators.textbook_indicators(_load_hourly_bars(spark, data_dir), days=3)


def recursive_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive EMA of minute closes with a span of 1441 bars (a 1-day window)."""
    return indicators.recursive_ema(load(spark, data_dir, "minute_bars"), span=1441)


def multi_resolution_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct hourly close to the latest completed daily bar's 28-day indicators."""
    closes = deduplicate_by_timestamp(
        _load_hourly_bars(spark, data_dir).withColumn(CLOSE, finite_or_null(CLOSE)),
        HOURLY,
        CLOSE,
    )
    return alignment.with_daily_context(closes, load(spark, data_dir, "daily_bars"))


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's closes on a gap-filled hourly grid."""
    return alignment.fill_hourly_grid(_load_hourly_bars(spark, data_dir))


def major_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair's hourly returns with those of the five major pairs."""
    return alignment.compute_return_correlations(_load_hourly_bars(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hourly bars where the 1-day SMA crosses the 3-day SMA."""
    return trend.find_crossovers(_load_hourly_bars(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving-average crossover strategy against buy-and-hold for each pair."""
    return trend.backtest(_load_hourly_bars(spark, data_dir))


def momentum_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly returns from going long the top momentum quintile and short the bottom."""
    return backtest_momentum(load(spark, data_dir, "daily_bars"))


def stop_target_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first exit for a long entry at each minute: +0.5%, -0.5% or a 1-day timeout."""
    return find_first_barrier_hits(load(spark, data_dir, "minute_bars"))


def implied_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's hourly USD-implied and quoted rates in the five major currencies."""
    return implied_rates(_load_hourly_bars(spark, data_dir))


def _load_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "hourly_bars").select(*BAR_COLUMNS)
