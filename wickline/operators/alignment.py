"""Time series alignment: gap filling, as-of joins and cross-pair return correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    explode,
    inline,
    least,
    lit,
    sequence,
    stddev_pop,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from wickline.cluster import repartition_by_keys, materialize
from wickline.functions.numbers import finite_or_null, is_finite, safe_divide
from wickline.functions.times import HOUR
from wickline.operators.history import highest, previous, with_running_aggregates
from wickline.operators.indicators import with_sma_and_volatility
from wickline.operators.instants import deduplicate_by_timestamp, select_positive_closes
from wickline.operators.slices import BARS_PER_SLICE, with_shifted
from wickline.schema import CLOSE, DAILY, HOURLY, MAJOR_PAIRS, PAIR, TIME, Series


def as_of_join(
    left: DataFrame, right: DataFrame, series: Series, right_time: str
) -> DataFrame:
    """Join each left row to its series' latest right row at or before its time, with no age limit.

    The right timestamp is returned as ``right_time``; other right columns keep their names and are
    null without a match. Both sides are unioned and scanned once, which avoids a range join.
    """
    value_columns = [name for name in right.columns if name not in series.instant]
    candidates = right.select(
        *series.instant,
        struct(col(series.time).alias(right_time), *value_columns).alias("_offer"),
    )
    combined = left.unionByName(candidates, allowMissingColumns=True)
    matched = with_running_aggregates(combined, series, _match=highest("_offer"))
    return matched.filter(col("_offer").isNull()).select(*left.columns, "_match.*")


def with_daily_context(
    hourly: DataFrame, daily: DataFrame, days: int = 28
) -> DataFrame:
    """Add the latest completed daily bar's time, close, SMA and volatility to hourly rows.

    Bars are labelled by their end time, so a daily bar at or before an hour is already complete.
    """
    closes = deduplicate_by_timestamp(daily, DAILY, CLOSE)
    context = with_sma_and_volatility(closes, [days], DAILY).select(
        *DAILY.instant,
        finite_or_null(CLOSE).alias("daily_close"),
        f"sma_{days}_day",
        f"volatility_{days}_day",
    )
    return as_of_join(hourly, materialize(context), HOURLY, "daily_time")


def fill_hourly_grid(bars: DataFrame, series: Series = HOURLY) -> DataFrame:
    """Return one row per hour from a series' first finite close to its last, forward-filling gaps.

    ``hours_stale`` is the age of the close. Long gaps are chunked and repartitioned before filling.
    """
    closes = deduplicate_by_timestamp(bars.filter(is_finite(CLOSE)), series, CLOSE)
    quote = struct(unix_seconds(series.time).alias("_quoted"), CLOSE)
    prev_quote = col("_earlier")
    start = col("_start")
    # Each bar emits one range for its own hour and one for the preceding gap.
    current_hour = struct(
        quote.alias("_quote"), *_span(quote["_quoted"], quote["_quoted"])
    )
    gap = struct(
        prev_quote.alias("_quote"),
        *_span(prev_quote["_quoted"] + HOUR, quote["_quoted"] - HOUR),
    )
    stride = BARS_PER_SLICE * HOUR
    chunks = (
        with_running_aggregates(closes, series, _earlier=previous(quote))
        .select(*series.keys, inline(array(current_hour, gap)))
        .filter(start <= col("_stop"))
        .withColumn("_start", explode(sequence(start, "_stop", lit(stride))))
    )
    hours = sequence(start, least("_stop", start + stride - HOUR), lit(HOUR))
    return (
        repartition_by_keys(chunks, *series.keys, start)
        .withColumn("_hour", explode(hours))
        .select(
            *series.keys,
            timestamp_seconds("_hour").alias(series.time),
            f"_quote.{CLOSE}",
            ((col("_hour") - col("_quote._quoted")) / HOUR)
            .cast("int")
            .alias("hours_stale"),
        )
    )


def _span(start: Column, stop: Column) -> tuple[Column, Column]:
    return start.alias("_start"), stop.alias("_stop")


def compute_return_correlations(
    bars: DataFrame, majors: Sequence[str] = MAJOR_PAIRS
) -> DataFrame:
    """Compute the correlation of every pair's one-hour returns with those of each of the ``majors``.

    Each return matches at most one return per major, so the join grows linearly with the table.
    The correlation is null with fewer than two ``shared_hours`` or if either side is constant.
    """
    returns = (
        with_shifted(select_positive_closes(bars), "_earlier", CLOSE, -HOUR)
        .select(PAIR, TIME, (safe_divide(CLOSE, "_earlier") - 1).alias("_own"))
        .filter(col("_own").isNotNull())
    )
    major_returns = returns.filter(col(PAIR).isin(*majors)).toDF(
        "major_pair", TIME, "_major"
    )
    stddev_product = stddev_pop("_own") * stddev_pop("_major")
    return (
        returns.join(major_returns, TIME)
        .filter(col(PAIR) != col("major_pair"))
        .groupBy(PAIR, "major_pair")
        .agg(
            count("*").alias("shared_hours"),
            try_divide(covar_pop("_own", "_major"), stddev_product).alias(
                "correlation"
            ),
        )
    )
