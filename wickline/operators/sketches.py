"""Profiling of minute bars using compact, mergeable sketches that allow map-side aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    date_add,
    explode,
    inline,
    kll_merge_agg_float,
    kll_sketch_agg_float,
    kll_sketch_get_n_float,
    kll_sketch_get_quantile_float,
    lit,
    percentile_approx,
    pmod,
    sequence,
    timestamp_seconds,
    year,
)

from wickline.functions.numbers import is_finite, is_positive
from wickline.functions.prices import has_valid_range, swing
from wickline.functions.times import HOUR, MINUTE, period_index, utc_date
from wickline.operators.slices import drop_null_series_keys
from wickline.schema import CLOSE, MINUTELY, Series

# This accuracy bounds the rank error of approximate quantiles to 1/2000 of the row count.
_QUANTILE_ACCURACY = 2_000
# A KLL sketch of this size has a rank error of about 0.3% at 99% confidence.
_KLL_SIZE = 1_024
# The count error of a frequent-items sketch is at most 3.5 / slots of the row count.
_SLOTS_PER_ITEM = 20


def swing_quantiles(
    bars: DataFrame, percents: Sequence[int] = (50, 90, 99), series: Series = MINUTELY
) -> DataFrame:
    """Return ``row_count`` and approximate ``swing_p<percent>`` per series, for valid ranges only."""
    quantiles = percentile_approx(
        swing(), _percents_to_fractions(percents), _QUANTILE_ACCURACY
    )
    return (
        bars.filter(has_valid_range())
        .groupBy(*series.keys)
        .agg(count("*").alias("row_count"), quantiles.alias("_quantiles"))
        .select(*series.keys, "row_count", *_named_quantiles("swing", percents))
    )


def yearly_coverage(bars: DataFrame, series: Series = MINUTELY) -> DataFrame:
    """Count rows, distinct minutes and distinct hours per series and UTC year.

    An hour's minutes fit in one 64-bit mask, so exact counts are as cheap as approximate ones.
    """
    minute = pmod(period_index(series.time, MINUTE), lit(HOUR // MINUTE)).cast("int")
    minute_bit = call_function("shiftleft", lit(1).cast("long"), minute)
    return (
        drop_null_series_keys(bars, series)
        .groupBy(*series.keys, period_index(series.time, HOUR).alias("_hour"))
        .agg(count("*").alias("_rows"), bit_or(minute_bit).alias("_minutes"))
        .withColumn("bar_year", year(utc_date(timestamp_seconds(col("_hour") * HOUR))))
        .groupBy(*series.keys, "bar_year")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum(bit_count("_minutes")).alias("distinct_minutes"),
            count("*").alias("distinct_hours"),
        )
    )


def price_bands(
    bars: DataFrame,
    days: int = 28,
    percents: Sequence[int] = (5, 50, 95),
    series: Series = MINUTELY,
) -> DataFrame:
    """Estimate close quantiles over the last ``days`` dates for each UTC date with a finite close.

    One sketch is built per date and merged into every window frame that includes that date.
    """
    daily_sketches = (
        drop_null_series_keys(bars.filter(is_finite(CLOSE)), series)
        .groupBy(*series.keys, utc_date(series.time).alias("_date"))
        .agg(kll_sketch_agg_float(CLOSE, _KLL_SIZE).alias("_sketch"))
    )
    frame_end_dates = sequence("_date", date_add("_date", days - 1))
    return (
        daily_sketches.withColumn("bar_date", explode(frame_end_dates))
        .groupBy(*series.keys, "bar_date")
        .agg(
            kll_merge_agg_float("_sketch", _KLL_SIZE).alias("_sketch"),
            F.max("_date").alias("_date"),
        )
        .filter(col("_date") == col("bar_date"))
        .withColumn(
            "_quantiles",
            kll_sketch_get_quantile_float("_sketch", _percents_to_fractions(percents)),
        )
        .select(
            *series.keys,
            "bar_date",
            kll_sketch_get_n_float("_sketch").alias("close_count"),
            *_named_quantiles("close", percents),
        )
    )


def frequent_closes(
    bars: DataFrame, min_share: float = 0.005, series: Series = MINUTELY
) -> DataFrame:
    """Find positive closes that account for at least ``min_share`` of their series' ``pair_rows``.

    There are no false negatives, and no close below half of ``min_share`` is returned. The error
    in ``close_count`` is less than ``pair_rows * min_share / 4``.
    """
    max_items = math.ceil(1 / min_share)
    top_closes = call_function(
        "approx_top_k", col(CLOSE), lit(2 * max_items), lit(_SLOTS_PER_ITEM * max_items)
    )
    return (
        bars.filter(is_positive(CLOSE))
        .groupBy(*series.keys)
        .agg(count("*").alias("pair_rows"), top_closes.alias("_commonest"))
        .select(
            *series.keys, inline("_commonest").alias(CLOSE, "close_count"), "pair_rows"
        )
        .filter(col("close_count") >= col("pair_rows") * (0.75 * min_share))
    )


def _percents_to_fractions(percents: Sequence[int]) -> Column:
    return lit([percent / 100 for percent in percents])


def _named_quantiles(prefix: str, percents: Sequence[int]) -> list[Column]:
    quantiles = col("_quantiles")
    return [
        quantiles[i].alias(f"{prefix}_p{percent:02d}")
        for i, percent in enumerate(percents)
    ]
