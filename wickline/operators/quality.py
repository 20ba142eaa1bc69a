"""Data quality checks: faults, duplicates, outages, stale prices, spikes and resampling losses."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from wickline.functions import moments
from wickline.functions.numbers import finite_or_null, is_finite
from wickline.functions.times import MINUTE, period_index, to_seconds, trading_seconds
from wickline.operators.candles import RESOLUTIONS, common_span, partial_bar_time
from wickline.operators.crowding import aggregate_by_time_bucket, with_frame_results
from wickline.operators.history import previous, with_running_aggregates
from wickline.operators.instants import deduplicate_by_timestamp
from wickline.operators.runs import find_equal_runs
from wickline.operators.slices import SECOND, cut, slice_window, drop_overlap_rows
from wickline.operators.trailing import (
    TrailingAggregate,
    get_moments_rollup,
    with_trailing,
)
from wickline.schema import CLOSE, DELIVERED, PRICES, TIME, VALUES, VOLUME, Series


def with_faults(bars: DataFrame) -> DataFrame:
    """Add ``faults``, the names of the validation rules each bar fails; empty for a valid bar."""
    violations = [when(condition, name) for name, condition in _fault_rules().items()]
    return bars.withColumn("faults", array_compact(array(*violations)))


def is_faulty() -> Column:
    """Return whether a bar fails any rule. Much cheaper as a filter than building ``faults``."""
    return coalesce(reduce(operator.or_, _fault_rules().values()), lit(False))


def _fault_rules() -> dict[str, Column]:
    open_, high, low, close = prices = [finite_or_null(name) for name in PRICES]
    return {
        "no_time": col(TIME).isNull(),
        "missing_price": reduce(operator.or_, [price.isNull() for price in prices]),
        "non_positive_price": least(*prices) <= 0,
        "low_above_high": low > high,
        "body_outside_range": (greatest(open_, close) > high)
        | (least(open_, close) < low),
        "bad_volume": finite_or_null(VOLUME).isNull() | (col(VOLUME) < 0),
    }


def deduplicate(bars: DataFrame, series: Series = DELIVERED) -> DataFrame:
    """Keep the row with the highest sequence number per series and timestamp, values unchanged.

    ``copies`` is the number of rows in the group, and ``conflicting`` flags differing values.
    """
    if series.sequence is None:
        raise ValueError(
            "Choosing among deliveries needs a series with a sequence column."
        )

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | ~F.min(name).eqNullSafe(F.max(name))

    def get_latest_records(df: DataFrame, bucketed_series: Series) -> DataFrame:
        return df.groupBy(*bucketed_series.instant).agg(
            F.max(series.sequence).alias(series.sequence),
            *[max_by(name, series.sequence).alias(name) for name in VALUES],
            count("*").alias("copies"),
            reduce(operator.or_, map(has_conflict, VALUES)).alias("conflicting"),
        )

    return aggregate_by_time_bucket(bars, series, get_latest_records)


def find_outages(
    bars: DataFrame, longer_than_minutes: int = 15, series: Series = DELIVERED
) -> DataFrame:
    """Find gaps between consecutive bars that exceed the given minutes of trading time.

    Such a gap cannot fit inside a period of that length, so only the first and last timestamp of
    each period are shuffled.
    """
    period = max(to_seconds(longer_than_minutes, "minutes"), 1)
    period_bounds = bars.groupBy(
        *series.keys, period_index(series.time, period).alias("_period")
    ).agg(F.min(series.time).alias("gap_end"), F.max(series.time).alias("_last"))
    period_series = replace(series, time="gap_end", step=max(period, series.step))
    elapsed_secs = unix_seconds("gap_end") - unix_seconds("gap_start")
    trading_secs = trading_seconds("gap_end") - trading_seconds("gap_start")
    return (
        with_running_aggregates(
            period_bounds, period_series, gap_start=previous("_last")
        )
        .select(
            *series.keys,
            "gap_start",
            "gap_end",
            floor(elapsed_secs / MINUTE).alias("elapsed_minutes"),
            floor(trading_secs / MINUTE).alias("trading_minutes"),
        )
        .filter(col("trading_minutes") > longer_than_minutes)
    )


def find_stale_runs(
    bars: DataFrame, min_bars: int = 15, series: Series = DELIVERED
) -> DataFrame:
    """Find runs of at least ``min_bars`` distinct bars with the same finite close."""
    closes = deduplicate_by_timestamp(bars.filter(is_finite(CLOSE)), series, CLOSE)
    runs = find_equal_runs(closes, series, CLOSE, col("bar_count") >= min_bars)
    return runs.select(*series.keys, "run_start", "run_end", "bar_count", CLOSE)


def find_spikes(
    bars: DataFrame,
    minutes: int = 60,
    z_threshold: float = 6.0,
    min_closes: int = 10,
    series: Series = DELIVERED,
) -> DataFrame:
    """Find rows whose close has an absolute z-score above ``z_threshold``.

    Adds ``baseline_mean`` and ``z_score``. The baseline covers the closes of the preceding
    ``minutes``, excluding the row's own timestamp. A row is not flagged if its baseline has fewer
    than ``min_closes`` closes or zero variance.
    """
    seconds = to_seconds(minutes, "minutes")
    baseline = struct(
        col("_earlier.n").alias("_closes"),
        col("_earlier.mean").alias("baseline_mean"),
        moments.sample_stddev("_earlier").alias("_deviation"),
    )

    def with_baseline(sliced: DataFrame) -> DataFrame:
        trailing_agg = TrailingAggregate(
            get_moments_rollup(sliced, "_own"), "_own", seconds, includes_own_time=False
        )
        moments_df = with_trailing(sliced, series, {"_earlier": trailing_agg})
        # Unpack with a generator so Spark does not inline the expressions into the filter below.
        return moments_df.select("*", inline(array(baseline)))

    baseline_df = with_frame_results(
        bars.filter(is_finite(CLOSE)),
        series,
        seconds,
        each_row={"_own": col(CLOSE)},
        collapse=lambda df: moments.summarize_by_group(
            df, series.instant, CLOSE, "_own"
        ),
        compute=with_baseline,
        results=["_closes", "baseline_mean", "_deviation"],
    )
    z_score = try_divide(col(CLOSE) - col("baseline_mean"), "_deviation")
    return (
        baseline_df.withColumn("z_score", z_score)
        .filter((col("_closes") >= min_closes) & (F.abs("z_score") > z_threshold))
        .drop("_closes", "_deviation")
    )


def resampling_losses(
    bars: DataFrame,
    resolutions: Sequence[int] = RESOLUTIONS,
    series: Series = DELIVERED,
) -> DataFrame:
    """Report the coverage of right-labelled resampling per series and resolution.

    ``bars_made`` counts the boundaries with a row exactly on them, and ``bars_missed`` counts those
    that only have rows in the preceding interval. ``rows_lost``, ``rows_once`` and ``rows_twice``
    count the rows covered by zero, one and two bars, respectively.
    """
    span = common_span(resolutions)
    bucket_counts = bars.groupBy(
        *series.keys, partial_bar_time(series.time, span).alias(series.time)
    ).count()
    sliced = cut(
        bucket_counts, replace(series, step=span), lookahead=max(resolutions) * MINUTE
    )
    second = col(SECOND)
    desc_window = slice_window(series).orderBy(desc(SECOND))

    def compute_coverage(minutes: int) -> Column:
        seconds = minutes * MINUTE
        on_boundary = second % seconds == 0
        next_boundary = (floor(second / seconds) + 1) * seconds
        future_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
        has_next_bar = (
            F.min(when(on_boundary, second))
            .over(future_window)
            .eqNullSafe(next_boundary)
        )
        is_last_in_interval = (
            coalesce(lag(second).over(desc_window), next_boundary) >= next_boundary
        )
        return struct(
            lit(minutes).alias("resolution_minutes"),
            on_boundary.alias("_made"),
            (~on_boundary & is_last_in_interval & ~has_next_bar).alias("_missed"),
            (on_boundary.cast("int") + has_next_bar.cast("int")).alias("_covers"),
        )

    coverage_aggs = [
        F.sum(when(col("_covers") == bar_count, col("count")).otherwise(0)).alias(name)
        for bar_count, name in enumerate(("rows_lost", "rows_once", "rows_twice"))
    ]
    coverage_df = sliced.withColumn(
        "_fates", array(*map(compute_coverage, dict.fromkeys(resolutions)))
    )
    return (
        drop_overlap_rows(coverage_df)
        .select(*series.keys, "count", inline("_fates"))
        .groupBy(*series.keys, "resolution_minutes")
        .agg(
            count_if("_made").alias("bars_made"),
            count_if("_missed").alias("bars_missed"),
            *coverage_aggs,
        )
    )
