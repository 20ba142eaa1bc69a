"""Cumulative computations over a series' full history, without moving it to a single task.

All follow the same prefix-scan pattern: aggregate each slice to a summary, scan the series' few
summaries in order to get each slice's carry-in state, then process the slices independently.

The input is read twice, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    expr,
    first,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    transform,
    when,
)

from wickline.functions.numbers import as_column
from wickline.operators.slices import (
    BARS_PER_SLICE,
    IS_OVERLAP,
    SECOND,
    SLICE,
    cross_slice_window,
    assign_slices,
    before,
    cut,
    slice_window,
    cumulative_window,
    unslice,
)
from wickline.schema import Series

# Weights within a slice are capped at e**500, so multiplying by any price will not overflow.
_MAX_LOG_WEIGHT = 500
# A weight below e**-746 underflows to exactly zero in double precision.
_UNDERFLOW_LOG_WEIGHT = 746


class RunningAggregate(NamedTuple):
    """A cumulative aggregate over a series. Create one with the factory functions below."""

    value: Column
    summarize: Callable[[Column], Column]
    accumulate: Callable[[Column], Column]
    includes_own_time: bool


def _last_of_slice(value: Column) -> Column:
    return max_by(value, when(value.isNotNull(), col(SECOND)))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def previous(value: Column | str) -> RunningAggregate:
    """Track the most recent non-null value before each row, with unbounded lookback."""
    return RunningAggregate(
        as_column(value), _last_of_slice, _last_non_null, includes_own_time=False
    )


def forward_fill(value: Column | str) -> RunningAggregate:
    """Fill nulls with the most recent non-null value."""
    return RunningAggregate(
        as_column(value), _last_of_slice, _last_non_null, includes_own_time=True
    )


def highest(value: Column | str) -> RunningAggregate:
    """Track the running maximum up to and including each row's timestamp."""
    return RunningAggregate(as_column(value), F.max, F.max, includes_own_time=True)


def with_running_aggregates(
    rows: DataFrame, series: Series, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each named running aggregate.

    All except :func:`highest` require one row per series and timestamp. Each slice receives its
    carry-in state as a single overlap row placed before its own rows.
    """
    values = {name: agg.value for name, agg in aggregates.items()}
    sliced = assign_slices(rows, series).withColumns(values)
    summaries = sliced.groupBy(*series.keys, SLICE).agg(
        (F.min(SECOND) - 1).alias(SECOND),
        *[agg.summarize(col(name)).alias(name) for name, agg in aggregates.items()],
    )
    running_exprs = {
        name: agg.accumulate(col(name)) for name, agg in aggregates.items()
    }
    prior_slices = before(cross_slice_window(series))
    carry_in = summaries.withColumns(
        {IS_OVERLAP: lit(True)}
        | {name: value.over(prior_slices) for name, value in running_exprs.items()}
    )
    exclusive = before(slice_window(series))
    inclusive = slice_window(series).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    results = {
        name: value.over(inclusive if aggregates[name].includes_own_time else exclusive)
        for name, value in running_exprs.items()
    }
    return unslice(
        sliced.unionByName(carry_in, allowMissingColumns=True).withColumns(results)
    )


def with_decayed_sums(
    rows: DataFrame, series: Series, value: str, decays: Sequence[float]
) -> DataFrame:
    """Add ``decayed_sums``: for each decay d, ``x1 + d * x2 + d**2 * x3 + ...`` of earlier values.

    Here x1 is the previous bar's value, x2 the one before that, and so on back to the series'
    ``first_value``. That column is also added, along with the ``earlier_bars`` count. The rows
    must be at least ``series.step`` apart and have a non-null value.

    Within a slice the sum is a running total of ``value / d ** k``; slices are kept short enough
    for those weights to stay finite.
    """
    if not all(0 <= decay < 1 for decay in decays):
        raise ValueError(f"Decays must be at least 0 and below 1, got {decays}.")
    rates = [-math.log(decay) for decay in decays if decay > 0] or [1.0]
    bars_per_slice = max(1, min(BARS_PER_SLICE, int(_MAX_LOG_WEIGHT / max(rates))))
    window = slice_window(series)
    prior_rows = before(window)

    def build_local_sum(decay: float) -> Column:
        if decay == 0:
            return lag(value).over(window)
        scaled_sum = expr(f"sum(`{value}` / pow({decay}D, _place))").over(prior_rows)
        return scaled_sum * expr(f"pow({decay}D, _place - 1)")

    def apply_per_decay(template: str) -> Column:
        terms = (
            template.format(at=index, decay=f"{decay}D")
            for index, decay in enumerate(decays)
        )
        return expr(f"array({', '.join(terms)})")

    local_sums = (
        cut(rows, series, bars_per_slice=bars_per_slice)
        .withColumn("_place", row_number().over(window))
        .withColumn("_local", array(*map(build_local_sum, decays)))
    )
    summaries = (
        local_sums.withColumn("_is_last", lead(SECOND).over(window).isNull())
        .withColumn("first_value", first(value).over(cumulative_window(window)))
        .filter("_is_last")
        .withColumn(
            "_sums",
            apply_per_decay(f"`{value}` + {{decay}} * coalesce(_local[{{at}}], 0)"),
        )
    )
    lookback_bars = math.ceil(_UNDERFLOW_LOG_WEIGHT / min(rates)) + bars_per_slice
    carry_in = _compute_carry_in_sums(summaries, series, decays, lookback_bars)
    results = {
        "decayed_sums": apply_per_decay(
            "coalesce(_local[{at}], 0) + _inherited[{at}] * pow({decay}, _place - 1)"
        ),
        "earlier_bars": col("_bars_before") + col("_place") - 1,
    }
    combined = local_sums.join(carry_in, [*series.keys, SLICE]).withColumns(results)
    return unslice(combined).drop("_place", "_local", "_bars_before", "_inherited")


def _compute_carry_in_sums(
    summaries: DataFrame, series: Series, decays: Sequence[float], lookback_bars: int
) -> DataFrame:
    """Compute the decayed sums carried into each slice from the last rows of earlier slices."""
    running_window = cumulative_window(cross_slice_window(series))
    lookback_window = (
        Window.partitionBy(*series.keys)
        .orderBy("_end")
        .rangeBetween(-lookback_bars, -1)
    )
    bars_before = col("_end") - col("_place")

    def sum_prior_slices(decay: Column, index: Column) -> Column:
        return aggregate(
            "_past",
            lit(0.0),
            lambda acc, summary: acc
            + get(summary["_sums"], index)
            * F.pow(decay, bars_before - summary["_end"]),
        )

    return (
        summaries.withColumn("_end", F.sum("_place").over(running_window))
        .withColumn("first_value", first("first_value").over(running_window))
        .withColumn(
            "_past", collect_list(struct("_end", "_sums")).over(lookback_window)
        )
        .select(
            *series.keys,
            SLICE,
            "first_value",
            bars_before.alias("_bars_before"),
            transform(lit([float(decay) for decay in decays]), sum_prior_slices).alias(
                "_inherited"
            ),
        )
    )
