"""Moving-average crossover detection and a trend-following backtest.

Both use deduplicated bars with a positive close.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lag,
    least,
    lit,
    log,
    max_by,
    min_by,
    struct,
    when,
)

from wickline.cluster import materialize
from wickline.functions.numbers import safe_divide
from wickline.functions.times import to_seconds
from wickline.functions.windows import sma
from wickline.operators.history import previous, with_running_aggregates
from wickline.operators.instants import select_positive_closes
from wickline.operators.slices import (
    SECOND,
    SLICE,
    cross_slice_window,
    before,
    cut,
    slice_window,
    drop_overlap_rows,
    cumulative_window,
    unslice,
)
from wickline.schema import CLOSE, HOURLY, Series

# Averages within this tolerance, relative to the slow average, are treated as equal.
_LEVEL_TOLERANCE = 1e-9


def trend_signal(fast: Column, slow: Column) -> Column:
    """Return +1 if the fast average is above the slow one, -1 if below and 0 within tolerance."""
    difference = fast - slow
    return (
        when(F.abs(difference) <= slow * _LEVEL_TOLERANCE, 0)
        .when(difference > 0, 1)
        .otherwise(-1)
    )


def find_crossovers(
    bars: DataFrame, fast_days: int = 1, slow_days: int = 3, series: Series = HOURLY
) -> DataFrame:
    """Return the bars where the trend reverses to ``up`` or ``down``, ignoring neutral bars."""
    trend = col("_trend")
    time_window = slice_window(series)
    trending_bars = _trend_in_slices(bars, fast_days, slow_days, series).filter(
        trend != 0
    )
    # Within a slice, only a bar that changes the trend can be a crossover or affect a later one.
    trend_changes = trending_bars.withColumn(
        "_earlier", lag(trend).over(time_window)
    ).filter(~trend.eqNullSafe(col("_earlier")))
    return (
        with_running_aggregates(
            materialize(unslice(trend_changes)), series, _earlier=previous(trend)
        )
        .filter(trend != col("_earlier"))
        .select(
            *series.instant,
            when(trend > 0, "up").otherwise("down").alias("direction"),
            CLOSE,
            f"sma_{fast_days}_day",
            f"sma_{slow_days}_day",
        )
    )


def backtest(
    bars: DataFrame, fast_days: int = 1, slow_days: int = 3, series: Series = HOURLY
) -> DataFrame:
    """Backtest each series, holding each bar's signal until the next bar with no trading costs.

    Equity starts at 1. ``hold_equity`` is the buy-and-hold benchmark, and ``worst_equity_ratio``
    is the minimum ratio of equity to its running peak.
    """
    slice_trough = col("_start") + col("_lowest")
    slice_peak = col("_start") + col("_highest")
    time_window = slice_window(series)
    slice_order_window = cross_slice_window(series)
    bar = struct(CLOSE, "_trend")

    # Log equity is additive, so each slice is computed from zero and offset afterwards.
    slice_summaries = (
        _trend_in_slices(bars, fast_days, slow_days, series)
        .withColumn("_held", lag(bar).over(time_window))
        .withColumns(_step(col("_held"), bar))
        .withColumn("_equity", F.sum("_gain").over(cumulative_window(time_window)))
        .withColumn(
            "_drawdown",
            col("_equity") - F.max("_equity").over(cumulative_window(time_window)),
        )
        .groupBy(*series.keys, SLICE)
        .agg(
            count("*").alias("_bars"),
            F.sum("_turned").alias("_turns"),
            _bar_at(min_by).alias("_first"),
            _bar_at(max_by).alias("_last"),
            F.sum("_gain").alias("_total"),
            F.min("_equity").alias("_lowest"),
            F.max("_equity").alias("_highest"),
            F.min("_drawdown").alias("_drawdown"),
        )
    )
    slice_log_return = col("_gain") + col("_total")
    return (
        slice_summaries.withColumn("_held", lag("_last").over(slice_order_window))
        .withColumns(_step(col("_held"), col("_first")))
        .withColumn(
            "_start",
            F.sum(slice_log_return).over(cumulative_window(slice_order_window))
            - col("_total"),
        )
        .withColumn(
            "_from_earlier_peak",
            slice_trough - F.max(slice_peak).over(before(slice_order_window)),
        )
        .groupBy(*series.keys)
        .agg(
            F.sum("_bars").alias("bar_count"),
            F.sum(col("_turns") + col("_turned")).alias("trend_changes"),
            exp(F.sum(slice_log_return)).alias("final_equity"),
            safe_divide(
                max_by(f"_last.{CLOSE}", SLICE), min_by(f"_first.{CLOSE}", SLICE)
            ).alias("hold_equity"),
            exp(F.min(least("_drawdown", "_from_earlier_peak"))).alias(
                "worst_equity_ratio"
            ),
        )
    )


def _trend_in_slices(
    bars: DataFrame, fast_days: int, slow_days: int, series: Series
) -> DataFrame:
    lookbacks = {
        f"sma_{days}_day": to_seconds(days, "days") for days in (fast_days, slow_days)
    }
    averages = {
        name: sma(slice_window(series).rangeBetween(-seconds, 0))
        for name, seconds in lookbacks.items()
    }
    sliced = cut(
        select_positive_closes(bars, series), series, max(lookbacks.values())
    ).withColumns(averages)
    trend = trend_signal(col(f"sma_{fast_days}_day"), col(f"sma_{slow_days}_day"))
    return drop_overlap_rows(sliced).withColumn("_trend", trend)


def _step(prev_bar: Column, bar: Column) -> dict[str, Column]:
    """Return the strategy's log return and a trend-change flag for two consecutive bars."""
    return {
        "_gain": coalesce(
            prev_bar["_trend"] * log(safe_divide(bar[CLOSE], prev_bar[CLOSE])), lit(0.0)
        ),
        "_turned": when(prev_bar["_trend"] != bar["_trend"], 1).otherwise(0),
    }


def _bar_at(agg_func: Callable[[str, str], Column]) -> Column:
    return struct(*[agg_func(name, SECOND).alias(name) for name in (CLOSE, "_trend")])
