"""Aggregate fine-grained bars into coarser candles.

Every kind of candle is merged from *partial bars*: partial aggregates that track their open and
close times. Partial bars are aggregated before the shuffle, so only a small fraction of the input
is shuffled, and one scan serves any number of resolutions. Tumbling candles barely reduce the row
count, so their input is instead shuffled once and all merging happens within time buckets.

Rows are ordered by time, then by the series' sequence column or, without one, by open and close
with nulls first. NaN and infinite values are treated as null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    max_by,
    min_by,
    shiftleft,
    shiftright,
    struct,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from wickline.cluster import repartition_by_keys, shuffle_partitions
from wickline.functions.prices import finite_values
from wickline.functions.times import (
    MINUTE,
    is_period_boundary,
    period_index,
    add_seconds,
    trading_date,
)
from wickline.operators.crowding import aggregate_by_time_bucket, with_frame_results
from wickline.operators.slices import SECOND, drop_null_series_keys, slice_window
from wickline.operators.trailing import (
    ROLLING_FIRST,
    ROLLING_MAX,
    ROLLING_MIN,
    ROLLING_SUM,
    TrailingAggregate,
    with_trailing,
)
from wickline.schema import CLOSE, DELIVERED, HIGH, LOW, OPEN, VALUES, VOLUME, Series

# The stored resolutions in minutes. Vendor feeds are too sparse for anything finer than 15.
RESOLUTIONS = (15, 30, 60, 1440)
MIN_RESOLUTION = 15

# Exceeds the number of seconds between the epoch and any timestamp.
_UNBOUNDED_SECONDS = 2**44
# Time bucket width, in bars of the coarsest resolution. Each bucket also gets one bar of overlap.
_BARS_PER_BUCKET = 16


def resolution_seconds(minutes: int) -> int:
    """The length of a resolution, which must be a whole number of at least 15 minutes."""
    if not isinstance(minutes, Integral) or minutes < MIN_RESOLUTION:
        raise ValueError(
            f"A resolution is a whole number of at least {MIN_RESOLUTION} minutes, got {minutes!r}."
        )
    return int(minutes) * MINUTE


def common_span(resolutions: Sequence[int]) -> int:
    """Return the greatest common divisor of the resolutions, in seconds."""
    if not resolutions:
        raise ValueError("Give at least one resolution.")
    return math.gcd(*map(resolution_seconds, resolutions))


def bar_ends(time: Column | str, seconds: Column | int) -> Column:
    """Return the end times of the bars that cover ``time``: two on a boundary, otherwise one."""
    periods = unix_seconds(time) / seconds
    ends = [ceil(periods), floor(periods) + 1]
    return array_distinct(array(*[timestamp_seconds(end * seconds) for end in ends]))


def partial_bar_time(time: Column | str, seconds: int) -> Column:
    """Return a grouping timestamp shared by all rows that belong to the same bars.

    A time on a boundary maps to that boundary; any other maps to one second after the previous one.
    """
    start = period_index(time, seconds) * seconds
    return timestamp_seconds(least(unix_seconds(time), start + 1))


def filter_to_boundaries(
    bars: DataFrame, minutes: int, series: Series = DELIVERED
) -> DataFrame:
    """Keep the rows whose time since the epoch is a multiple of the resolution."""
    return bars.filter(is_period_boundary(series.time, resolution_seconds(minutes)))


def resample(bars: DataFrame, minutes: int, series: Series = DELIVERED) -> DataFrame:
    """Resample to end-labelled bars, one per resolution boundary that has a row exactly on it.

    The bar at T aggregates the rows from one resolution before T through T, both ends inclusive,
    so a row on a boundary counts in two bars. It takes the first row's open and the last row's
    close even if they are null.
    """
    return merge_partial_bars(
        build_partial_bars(bars, [minutes], series), minutes, series
    )


def build_partial_bars(
    bars: DataFrame, resolutions: Sequence[int], series: Series = DELIVERED
) -> DataFrame:
    """Build partial bars that :func:`merge_partial_bars` can merge into any of the resolutions.

    Finished bars cannot be rolled up, because adjacent bars share their boundary rows. Partial bars
    keep those rows separate from the ones between boundaries.
    """
    return _aggregate_partials(
        bars, series, partial_bar_time(series.time, common_span(resolutions))
    )


def merge_partial_bars(
    partials: DataFrame, minutes: Column | int, series: Series = DELIVERED
) -> DataFrame:
    """Merge the output of :func:`build_partial_bars` into bars as defined by :func:`resample`."""
    seconds = (
        minutes * MINUTE if isinstance(minutes, Column) else resolution_seconds(minutes)
    )
    ends = bar_ends("_piece", seconds)
    grouped = partials.withColumn(series.time, explode(ends)).groupBy(*series.instant)
    candles = grouped.agg(
        *ohlcv_merge_aggregates(), F.max("_piece").alias("_last_piece")
    )
    closed = candles.filter(col("_last_piece") == col(series.time))
    return closed.select(*series.instant, *VALUES)


def merge_partials_by_resolution(
    partials: DataFrame, resolutions: Sequence[int], series: Series = DELIVERED
) -> DataFrame:
    """Apply :func:`merge_partial_bars` for each ``resolution_minutes`` in a single shuffle.

    The partial bars are range-partitioned by series and time, which reads them twice: the first
    pass samples the range bounds.
    """
    durations = {resolution_seconds(minutes) for minutes in resolutions}
    overlap = max(durations)
    bucket_width = _BARS_PER_BUCKET * max(durations)
    first_bucket, last_bucket = (
        period_index(time, bucket_width)
        for time in ("_piece", add_seconds("_piece", overlap))
    )
    bucketed = partials.withColumn(
        "_stretch", explode(F.sequence(first_bucket, last_bucket))
    )
    # Each task sorts one copy of its input per resolution, so scale the partition count to match.
    num_partitions = len(durations) * shuffle_partitions(partials.sparkSession)
    replicated = repartition_by_keys(
        bucketed, *series.keys, "_stretch", ranges=num_partitions
    ).withColumn(
        "resolution_minutes",
        explode(lit([seconds // MINUTE for seconds in sorted(durations)])),
    )
    bucketed_series = series.split_by("_stretch", "resolution_minutes")
    bars = merge_partial_bars(
        replicated, col("resolution_minutes").cast("long"), bucketed_series
    )
    return bars.filter(period_index(series.time, bucket_width) == col("_stretch")).drop(
        "_stretch"
    )


def tumbling_candles(
    bars: DataFrame,
    resolutions: Sequence[int] = RESOLUTIONS,
    series: Series = DELIVERED,
) -> DataFrame:
    """Build non-overlapping candles for each resolution, labelled by ``bar_start``.

    Open and close are the first and last non-null values.
    """
    span = common_span(resolutions)
    start = timestamp_seconds(period_index(series.time, span) * span)
    labels = [
        struct(
            lit(minutes).alias("resolution_minutes"),
            timestamp_seconds(period_index("_piece", seconds) * seconds).alias(
                "bar_start"
            ),
        )
        for minutes, seconds in {
            res: resolution_seconds(res) for res in resolutions
        }.items()
    ]

    def build_candles(rows: DataFrame, bucketed_series: Series) -> DataFrame:
        return (
            _aggregate_partials(rows, bucketed_series, start, skip_nulls=True)
            .select("*", inline(array(*labels)))
            .groupBy("resolution_minutes", *bucketed_series.keys, "bar_start")
            .agg(*ohlcv_merge_aggregates(), F.sum("row_count").alias("row_count"))
        )

    bucket_width = min(
        math.lcm(*map(resolution_seconds, resolutions)), _UNBOUNDED_SECONDS
    )
    return aggregate_by_time_bucket(bars, series, build_candles, bucket_width)


def calendar_candles(bars: DataFrame, series: Series = DELIVERED) -> DataFrame:
    """Build candles for each trading day, week and month. A day ends at 17:00 New York time.

    Weeks start on Monday. Open and close are the first and last non-null values.
    """
    day = col("_piece")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    labels = [
        struct(lit(kind).alias("period_kind"), start.alias("period_start"))
        for kind, start in period_starts.items()
    ]
    return (
        _aggregate_partials(bars, series, trading_date(series.time), skip_nulls=True)
        .select("*", inline(array(*labels)))
        .groupBy("period_kind", *series.keys, "period_start")
        .agg(*ohlcv_merge_aggregates(), F.sum("row_count").alias("row_count"))
    )


def rolling_candles(
    bars: DataFrame, minutes: int, series: Series = DELIVERED
) -> DataFrame:
    """Replace each row's OHLCV values with aggregates over a trailing window of ``minutes``.

    Both window bounds are inclusive, and rows with the same timestamp share the same frame.
    """
    seconds = resolution_seconds(minutes)
    open_close = {
        OPEN: min_by(OPEN, _tie_breaker(series)),
        CLOSE: max_by(CLOSE, _tie_breaker(series)),
    }
    peer_window = slice_window(series).rangeBetween(0, 0)
    rollups = {
        OPEN: ROLLING_FIRST,
        HIGH: ROLLING_MAX,
        LOW: ROLLING_MIN,
        VOLUME: ROLLING_SUM,
    }
    aggregates = {
        name: TrailingAggregate(rollup, name, seconds)
        for name, rollup in rollups.items()
    }
    return with_frame_results(
        bars.withColumns(finite_values()),
        series,
        seconds,
        each_row={name: price.over(peer_window) for name, price in open_close.items()},
        collapse=lambda rows: rows.groupBy(*series.instant).agg(
            *[price.alias(name) for name, price in open_close.items()],
            *_range_and_volume(),
        ),
        compute=lambda sliced: with_trailing(sliced, series, aggregates),
        results=VALUES,
    )


def minute_bars_from_ticks(ticks: DataFrame, price: str, series: Series) -> DataFrame:
    """Build one bar per series and minute that has ticks, using the tick count as volume."""
    tie_breaker = [series.sequence] if series.sequence else []
    tick = struct(series.time, *tie_breaker, price)
    minute = timestamp_seconds(period_index(series.time, MINUTE) * MINUTE)
    return (
        drop_null_series_keys(ticks, series)
        .groupBy(*series.keys, minute.alias(series.time))
        .agg(
            F.min(tick)[price].alias(OPEN),
            F.max(price).alias(HIGH),
            F.min(price).alias(LOW),
            F.max(tick)[price].alias(CLOSE),
            count("*").cast("double").alias(VOLUME),
        )
    )


def as_partial_bars(bars: DataFrame, series: Series = DELIVERED) -> DataFrame:
    """Convert each row to a partial bar, for streaming use with :func:`ohlcv_merge_aggregates`."""
    second = unix_seconds(series.time)
    return bars.withColumns(finite_values()).withColumns(
        {
            "_first": _price_endpoint(second, _tie_breaker(series), col(OPEN)),
            "_last": _price_endpoint(second, _tie_breaker(series), col(CLOSE)),
        }
    )


def ohlcv_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial bars into a candle's OHLCV values."""
    high, low, volume = _range_and_volume()
    open_price = F.min("_first")["price"]
    close_price = F.max("_last")["price"]
    return [open_price.alias(OPEN), high, low, close_price.alias(CLOSE), volume]


def _range_and_volume() -> list[Column]:
    return [F.max(HIGH).alias(HIGH), F.min(LOW).alias(LOW), F.sum(VOLUME).alias(VOLUME)]


def _tie_breaker(series: Series) -> Column:
    return col(series.sequence) if series.sequence else struct(OPEN, CLOSE)


def _price_endpoint(second: Column, tie_breaker: Column, price: Column) -> Column:
    endpoint = struct(
        second.alias("second"), tie_breaker.alias("tie_break"), price.alias("price")
    )
    return when(second.isNotNull(), endpoint)


def _aggregate_partials(
    bars: DataFrame, series: Series, partial_key: Column, skip_nulls: bool = False
) -> DataFrame:
    """Aggregate rows into partial bars; ``partial_key`` becomes their ``_piece`` column.

    Ordering by a struct makes Spark sort the whole input, while ordering by a single number allows
    hash aggregation, which is about three times as fast. So the low bits of the time and sequence
    number are packed into one long, and the high bits, which rarely vary, go in the grouping key.
    When timestamps are unique within a series, the time alone determines the order.
    """
    second, tie_breaker = col(SECOND), _tie_breaker(series)
    packed_key, high_bits = None, []
    if series.sequence:
        sequence = col(series.sequence).cast("long")
        packed_key = shiftleft(
            second.bitwiseAND(2**31 - 1), 32
        ) + sequence.bitwiseAND(2**32 - 1)
        high_bits = [shiftright(second, 31), shiftright(sequence, 32)]
    elif series.unique:
        packed_key = tie_breaker = unix_micros(series.time)

    endpoints = []
    for name, price, agg_func in (("_first", OPEN, min_by), ("_last", CLOSE, max_by)):
        sort_key = struct(second, tie_breaker) if packed_key is None else packed_key
        if skip_nulls:
            sort_key = when(col(price).isNotNull(), sort_key)
        endpoints.append(
            _price_endpoint(
                *[agg_func(field, sort_key) for field in (second, tie_breaker, price)]
            ).alias(name)
        )

    return (
        drop_null_series_keys(bars, series)
        .withColumns(
            {SECOND: unix_seconds(series.time), "_piece": partial_key} | finite_values()
        )
        .groupBy(*series.keys, "_piece", *high_bits)
        .agg(*endpoints, *_range_and_volume(), count("*").alias("row_count"))
        .select(
            *series.keys, "_piece", "_first", "_last", HIGH, LOW, VOLUME, "row_count"
        )
    )
