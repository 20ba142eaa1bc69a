"""Trailing window aggregates whose cost is independent of the window length.

Spark recomputes a sliding frame from scratch for every row, which is too slow for two weeks of
minute bars, but it updates an expanding frame in constant time. Rows are therefore bucketed into
time blocks as long as the window. Each frame is then a suffix of one block plus a prefix of the
next, and both can be computed as expanding frames (van Herk, 1992).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    floor,
    greatest,
    last,
    least,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wickline.functions import moments
from wickline.functions.numbers import finite_or_null, is_finite
from wickline.functions.times import to_seconds
from wickline.operators.crowding import (
    COPIES,
    slice_with_copy_counts,
    with_frame_results,
    unslice_restoring_copies,
)
from wickline.operators.slices import SECOND, SLICE, slice_window
from wickline.schema import CLOSE, HIGH, HOURLY, MINUTELY, Series

Step = Callable[[str, WindowSpec], Column]


@dataclass(frozen=True)
class Rollup:
    """An aggregate that is mergeable across adjacent time ranges. All callables take column names.

    Attributes:
        steps: Window expressions that compute the aggregate in sequence, each reading the previous
            step's output column. The result must not depend on the frame's sort order.
        merge: Combines the result for an earlier range with that for a later one.
        sliding_bars: Maximum window length, in bars, for which a sliding frame is cheaper than the
            sorts needed for block aggregation. Negative if the steps require expanding frames.
    """

    steps: Sequence[Step]
    merge: Callable[[str, str], Column]
    sliding_bars: int = 24


ROLLING_MAX = Rollup([lambda value, frame: F.max(value).over(frame)], greatest)
ROLLING_MIN = Rollup([lambda value, frame: F.min(value).over(frame)], least)
ROLLING_SUM = Rollup(
    [lambda value, frame: F.sum(value).over(frame)],
    lambda earlier, later: coalesce(col(earlier) + col(later), earlier, later),
)
ROLLING_FIRST = Rollup(
    [lambda value, frame: min_by(value, SECOND).over(frame)],
    lambda earlier, _: col(earlier),
)
MOMENTS = Rollup(moments.VALUE_WINDOW_STEPS, moments.merge, sliding_bars=-1)
POOLED_MOMENTS = Rollup(moments.SUMMARY_WINDOW_STEPS, moments.merge, sliding_bars=-1)

# Each duplicate row's array contains every duplicate, so hot keys need more salts than usual.
_LIST_SALTS_PER_HOT_KEY = 25


def get_moments_rollup(rows: DataFrame, column: str) -> Rollup:
    """Return the moments rollup for a column of either numeric values or summary structs."""
    return (
        POOLED_MOMENTS
        if isinstance(rows.schema[column].dataType, StructType)
        else MOMENTS
    )


class TrailingAggregate(NamedTuple):
    """A rollup of ``column`` from ``seconds`` earlier, inclusive, up to the row's timestamp."""

    rollup: Rollup
    column: str
    seconds: int
    includes_own_time: bool = True


def with_trailing(
    sliced: DataFrame, series: Series, wanted: Mapping[str, TrailingAggregate]
) -> DataFrame:
    """Add a column per trailing aggregate. The slices' lookback must cover the longest window."""
    sliding_specs, aggregates_by_duration = {}, {}
    for name, aggregate in wanted.items():
        if aggregate.seconds <= aggregate.rollup.sliding_bars * series.step:
            frame = slice_window(series).rangeBetween(
                -aggregate.seconds, _frame_end(aggregate)
            )
            sliding_specs[name] = (aggregate.rollup, aggregate.column, frame)
        else:
            aggregates_by_duration.setdefault(aggregate.seconds, {})[name] = aggregate
    if sliding_specs:
        sliced = roll_up(sliced, sliding_specs)
    return (
        _roll_up_by_blocks(sliced, series, aggregates_by_duration)
        if aggregates_by_duration
        else sliced
    )


def _frame_end(aggregate: TrailingAggregate) -> int:
    return 0 if aggregate.includes_own_time else -1


def roll_up(
    rows: DataFrame, framed: Mapping[str, tuple[Rollup, str, WindowSpec]]
) -> DataFrame:
    """Add a named column for each ``(rollup, input column, window frame)`` in ``framed``."""
    for step in range(max(len(rollup.steps) for rollup, *_ in framed.values())):
        rows = rows.withColumns(
            {
                name: rollup.steps[step](name if step else column, frame)
                for name, (rollup, column, frame) in framed.items()
                if step < len(rollup.steps)
            }
        )
    return rows


def _roll_up_by_blocks(
    sliced: DataFrame,
    series: Series,
    aggregates_by_duration: Mapping[int, Mapping[str, TrailingAggregate]],
) -> DataFrame:
    # In descending time order, a trailing frame's oldest row is the last row of an expanding
    # frame. All window lengths share this one sort.
    descending_window = slice_window(series).orderBy(desc(SECOND))
    partials = sliced
    oldest_row_exprs = {}
    result_exprs = {}
    for seconds, aggregates in aggregates_by_duration.items():
        block_col = f"_block_{seconds}"
        oldest_col = f"_oldest_{seconds}"
        partials = partials.withColumn(block_col, floor(col(SECOND) / max(seconds, 1)))
        partials = _with_prefixes_and_suffixes(
            partials, Window.partitionBy(*series.keys, SLICE, block_col), aggregates
        )
        suffixes = struct(block_col, *[f"_tail_{name}" for name in aggregates])
        frame_to_oldest = descending_window.rangeBetween(
            Window.unboundedPreceding, seconds
        )
        oldest_row_exprs[oldest_col] = last(suffixes).over(frame_to_oldest)
        spans_two_blocks = expr(f"{oldest_col}.{block_col} < {block_col}")
        for name, aggregate in aggregates.items():
            merged = aggregate.rollup.merge(
                f"{oldest_col}._tail_{name}", f"_head_{name}"
            )
            result_exprs[name] = when(spans_two_blocks, merged).otherwise(
                col(f"_head_{name}")
            )
    columns = dict.fromkeys([*sliced.columns, *result_exprs])
    return (
        partials.withColumns(oldest_row_exprs)
        .withColumns(result_exprs)
        .select(*columns)
    )


def _with_prefixes_and_suffixes(
    rows: DataFrame, block_window: WindowSpec, wanted: Mapping[str, TrailingAggregate]
) -> DataFrame:
    """Add each rollup's prefix (block start to row) and suffix (row to block end) aggregates."""
    ascending_window = block_window.orderBy(SECOND)
    descending_window = block_window.orderBy(desc(SECOND))
    prefix_specs, suffix_specs = {}, {}
    for name, aggregate in wanted.items():
        prefix_frame = ascending_window.rangeBetween(
            Window.unboundedPreceding, _frame_end(aggregate)
        )
        suffix_frame = descending_window.rangeBetween(Window.unboundedPreceding, 0)
        prefix_specs[f"_head_{name}"] = (
            aggregate.rollup,
            aggregate.column,
            prefix_frame,
        )
        suffix_specs[f"_tail_{name}"] = (
            aggregate.rollup,
            aggregate.column,
            suffix_frame,
        )
    return roll_up(roll_up(rows, prefix_specs), suffix_specs)


def with_trailing_highs(
    bars: DataFrame,
    lookbacks: Sequence[tuple[int, str]],
    series: Series = MINUTELY,
    value_col: str = HIGH,
) -> DataFrame:
    """Add ``rows_<size>_<unit>`` and ``high_<size>_<unit>`` for each ``(size, unit)`` lookback.

    These hold the frame's row count, regardless of values, and its maximum finite value.
    Rows with the same timestamp are included in each other's frames.
    """
    aggregates = {}
    for size, unit in lookbacks:
        seconds = to_seconds(size, unit)
        aggregates[f"rows_{size}_{unit}"] = TrailingAggregate(
            ROLLING_SUM, "_rows", seconds
        )
        aggregates[f"high_{size}_{unit}"] = TrailingAggregate(
            ROLLING_MAX, "_high", seconds
        )
    return with_frame_results(
        bars,
        series,
        max(aggregate.seconds for aggregate in aggregates.values()),
        each_row={"_rows": lit(1), "_high": finite_or_null(value_col)},
        collapse=lambda rows: rows.groupBy(*series.instant).agg(
            count("*").alias("_rows"), F.max(finite_or_null(value_col)).alias("_high")
        ),
        compute=lambda sliced: with_trailing(sliced, series, aggregates),
        results=list(aggregates),
    )


def with_trailing_closes(
    bars: DataFrame, days: int = 1, series: Series = HOURLY, value_col: str = CLOSE
) -> DataFrame:
    """Add ``closes``, the finite closes of the last ``days`` (oldest first), and ``close_count``.

    The arrays include every duplicate row, so deduplicate first if there are many duplicates.
    """
    seconds = to_seconds(days, "days")
    frame = slice_window(series).rangeBetween(-seconds, 0)
    repeated_values = when(
        is_finite(value_col), array_repeat(value_col, col(COPIES).cast("int"))
    )
    sliced = slice_with_copy_counts(bars, series, seconds, _LIST_SALTS_PER_HOT_KEY)
    with_closes = sliced.withColumn(
        "closes", flatten(collect_list(repeated_values).over(frame))
    )
    return unslice_restoring_copies(with_closes).withColumn(
        "close_count", F.size("closes")
    )
