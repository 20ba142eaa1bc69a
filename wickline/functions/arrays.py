"""Column expressions over price arrays ordered from oldest to newest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    get,
    lit,
    shiftright,
    transform,
    try_divide,
    when,
    zip_with,
)

from wickline.functions.numbers import as_column


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, making Spark evaluate ``value`` once instead of at every reference."""
    return transform(array(value), lambda x: func(x))[0]


def exponential_weighted_mean(values: Column | str, decay: Column | str) -> Column:
    """Return the weighted mean where each weight is ``decay`` times that of the next value.

    Returns null for an empty array or a decay of exactly 1. Both arguments are evaluated
    repeatedly, so precompute them as separate columns where performance matters.
    """
    decay = as_column(decay)
    weighted_sum = aggregate(values, lit(0.0), lambda acc, x: acc * decay + x)
    return try_divide(weighted_sum * (1 - decay), 1 - F.pow(decay, array_size(values)))


def peak_positions(values: Column | str) -> Column:
    """Return the zero-based indices of the local maxima in an array of finite numbers.

    A peak is a run of equal values with a lower value on both sides. Its index is the midpoint
    of the run, rounded down.
    """
    return evaluate_once(values, _peak_positions)


def _peak_positions(values: Column) -> Column:
    def diff_at(index: Column) -> Column:
        return get(values, index) - get(values, index - 1)

    def midpoint_if_peak(start: Column, next_start: Column) -> Column:
        is_peak = (diff_at(start) > 0) & (diff_at(next_start) < 0)
        return when(is_peak, shiftright(start + next_start - 1, 1))

    run_starts = array_compact(transform(values, lambda _, i: when(diff_at(i) != 0, i)))
    next_starts = F.filter(run_starts, lambda _, i: i > 0)
    return array_compact(zip_with(run_starts, next_starts, midpoint_if_peak))
