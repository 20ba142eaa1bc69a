"""Partitioning of series into time slices, the unit of work for every ordered computation.

A window partitioned only by pair runs each pair in one task, however long its history. Partitioning
by pair and slice scales parallelism with the history and avoids skew, even if one pair holds a
third of the table. Rows near a slice boundary are replicated to the adjacent slice as overlap rows,
so every window frame contains exactly the rows it would have without slicing.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    unix_seconds,
)

from wickline.cluster import repartition_by_keys
from wickline.functions.times import to_seconds
from wickline.schema import HOURLY, Series

SECOND = "_second"
SLICE = "_slice"
IS_OVERLAP = "_borrowed"

BARS_PER_SLICE = 2_048
# A slice spans at least this many frames, so overlap adds at most 25% more rows.
_FRAMES_PER_SLICE = 4


def drop_null_series_keys(rows: DataFrame, series: Series) -> DataFrame:
    """Drop rows with a null timestamp or any null series key."""
    return rows.filter(reduce(operator.and_, map(isnotnull, series.instant)))


def cut(
    rows: DataFrame,
    series: Series,
    lookback: int = 0,
    lookahead: int = 0,
    bars_per_slice: int = BARS_PER_SLICE,
) -> DataFrame:
    """Repartition rows into slices with ``lookback`` and ``lookahead`` seconds of overlap.

    Subsequent windows and aggregations by series and slice need no further shuffle.
    """
    sliced = assign_slices(rows, series, lookback, lookahead, bars_per_slice)
    return repartition_by_keys(sliced, *series.keys, SLICE)


def assign_slices(
    rows: DataFrame,
    series: Series,
    lookback: int = 0,
    lookahead: int = 0,
    bars_per_slice: int = BARS_PER_SLICE,
) -> DataFrame:
    """Assign rows to slices as in :func:`cut`, without repartitioning."""
    slice_width = max(
        bars_per_slice * series.step, _FRAMES_PER_SLICE * (lookback + lookahead)
    )

    def slice_index(offset: int) -> Column:
        return expr(f"floor(({SECOND} + {offset}) / {slice_width})")

    valid_df = drop_null_series_keys(rows, series).withColumn(
        SECOND, unix_seconds(series.time)
    )
    if not lookback and not lookahead:
        return valid_df.withColumns({SLICE: slice_index(0), IS_OVERLAP: lit(False)})
    exploded = valid_df.withColumn(
        SLICE, explode(sequence(slice_index(-lookahead), slice_index(lookback)))
    )
    return exploded.withColumn(IS_OVERLAP, col(SLICE) != slice_index(0))


def slice_window(series: Series) -> WindowSpec:
    """Return a time-ordered window per series and slice. Range offsets are in seconds."""
    return Window.partitionBy(*series.keys, SLICE).orderBy(SECOND)


def cross_slice_window(series: Series) -> WindowSpec:
    """Return a slice-ordered window per series, for tables aggregated to one row per slice."""
    return Window.partitionBy(*series.keys).orderBy(SLICE)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def drop_overlap_rows(sliced: DataFrame) -> DataFrame:
    """Drop overlap rows but keep the slice partitioning, so later steps need no new shuffle."""
    return sliced.filter(~col(IS_OVERLAP))


def unslice(sliced: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns added by :func:`cut`."""
    return drop_overlap_rows(sliced).drop(SECOND, SLICE, IS_OVERLAP)


def with_lookback(
    rows: DataFrame,
    size: int,
    unit: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    series: Series = HOURLY,
) -> DataFrame:
    """Add arbitrary window expressions over a trailing time range, computed per slice.

    ``build_columns`` takes the window spec and returns the new columns keyed by name.
    """
    seconds = to_seconds(size, unit)
    window = slice_window(series).rangeBetween(-seconds, 0)
    return unslice(cut(rows, series, seconds).withColumns(build_columns(window)))


def with_shifted(
    rows: DataFrame,
    output_col: str,
    value: Column | str,
    seconds: int,
    series: Series = HOURLY,
) -> DataFrame:
    """Add the value of the bar exactly ``seconds`` later (earlier if negative), or null."""
    window = slice_window(series).rangeBetween(seconds, seconds)
    sliced = cut(rows, series, lookback=max(-seconds, 0), lookahead=max(seconds, 0))
    return unslice(sliced.withColumn(output_col, F.max(value).over(window)))
