"""Gap-based sessionization of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    unix_seconds,
    when,
)

from wickline.functions.times import arrived_late, period_index
from wickline.operators.slices import (
    BARS_PER_SLICE,
    SLICE,
    before,
    drop_null_series_keys,
)
from wickline.schema import DELIVERED, Series

FIRST, LAST = "first_time", "last_time"


def build_partial_sessions(
    bars: DataFrame, gap_seconds: int, series: Series = DELIVERED
) -> DataFrame:
    """Build one partial session per non-empty period of ``gap_seconds``.

    A session gap cannot fit inside one period. Each session has its first and last timestamp,
    ``row_count`` and ``late_rows``, the number of rows received over an hour after their event time.
    """
    return (
        drop_null_series_keys(bars, series)
        .groupBy(*series.keys, period_index(series.time, gap_seconds).alias("_period"))
        .agg(
            F.min(series.time).alias(FIRST),
            F.max(series.time).alias(LAST),
            count("*").alias("row_count"),
            count_if(arrived_late()).alias("late_rows"),
        )
        .drop("_period")
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int, series: Series = DELIVERED
) -> DataFrame:
    """Merge sessions that overlap or are at most ``gap_seconds`` apart, summing their counts.

    Sessions are first merged within time slices. Only those near a slice boundary, at most two per
    slice, are then merged across the whole series.
    """
    slice_width = BARS_PER_SLICE * gap_seconds
    count_cols = [
        name for name in sessions.columns if name not in (*series.keys, FIRST, LAST)
    ]
    first_slice = period_index(FIRST, slice_width)
    exploded = sessions.withColumn(
        SLICE, explode(sequence(first_slice, period_index(LAST, slice_width)))
    )
    first_slice_counts = {
        name: when(col(SLICE) == first_slice, col(name)) for name in count_cols
    }
    slice_sessions = _merge_within_slices(
        exploded.withColumns(first_slice_counts), gap_seconds, series, count_cols
    )

    slice_start = col(SLICE) * slice_width
    is_interior = (unix_seconds(FIRST) - gap_seconds >= slice_start) & (
        unix_seconds(LAST) + gap_seconds < slice_start + slice_width
    )
    regrouped = slice_sessions.withColumn(SLICE, when(is_interior, col(SLICE)))
    return _merge_within_slices(regrouped, gap_seconds, series, count_cols).drop(SLICE)


def _merge_within_slices(
    sessions: DataFrame, gap_seconds: int, series: Series, count_cols: list[str]
) -> DataFrame:
    window = Window.partitionBy(*series.keys, SLICE).orderBy(FIRST)
    max_prev_end = F.max(unix_seconds(LAST)).over(before(window))
    is_new_session = coalesce(
        unix_seconds(FIRST) - max_prev_end > gap_seconds, lit(True)
    )
    return (
        sessions.withColumn("_opened", when(is_new_session, col(FIRST)))
        .withColumn(FIRST, F.max("_opened").over(window))
        .groupBy(*series.keys, SLICE, FIRST)
        .agg(F.max(LAST).alias(LAST), *[F.sum(name).alias(name) for name in count_cols])
    )
