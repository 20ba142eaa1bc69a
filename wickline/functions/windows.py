"""Technical indicators as window expressions, for use in a custom ``select``.

Each indicator takes a window frame. :func:`lookback_window` processes an entire series in one task,
which is suitable for exploring small extracts. For large tables, let
:func:`wickline.operators.slices.with_lookback` supply the frame, or use the built-in operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    first,
    last,
    stddev_samp,
    try_divide,
    unix_seconds,
)

from wickline.functions.arrays import exponential_weighted_mean, peak_positions
from wickline.functions.numbers import finite_or_null
from wickline.functions.prices import body_bottom, body_top
from wickline.functions.times import to_seconds
from wickline.schema import CLOSE, HIGH, LOW, OPEN, PAIR, TIME, VOLUME


def lookback_window(
    size: int, unit: str, keys: Sequence[str] | str = PAIR, time: Column | str = TIME
) -> WindowSpec:
    """Return a per-series range window over the trailing ``size`` time units, including both bounds."""
    keys = [keys] if isinstance(keys, str) else keys
    ordered_window = Window.partitionBy(*keys).orderBy(unix_seconds(time))
    return ordered_window.rangeBetween(-to_seconds(size, unit), 0)


def trailing_values(frame: WindowSpec, value: Column | str = CLOSE) -> Column:
    """Collect the frame's finite values into an array, oldest first."""
    return collect_list(finite_or_null(value)).over(frame)


def sma(frame: WindowSpec, value: Column | str = CLOSE) -> Column:
    """Return the simple moving average of the frame's finite values."""
    return avg(finite_or_null(value)).over(frame)


def ema(
    frame: WindowSpec, value: Column | str = CLOSE, smoothing: float = 2.0
) -> Column:
    """Return the EMA of the frame's n finite values, with weights decaying by ``smoothing / (n + 1)``."""
    decay = smoothing / (count(finite_or_null(value)).over(frame) + 1)
    return exponential_weighted_mean(trailing_values(frame, value), decay)


def volatility(frame: WindowSpec, value: Column | str = CLOSE) -> Column:
    """Return the sample standard deviation of the frame's finite values, divided by their count."""
    value = finite_or_null(value)
    return try_divide(stddev_samp(value).over(frame), count(value).over(frame))


def aggregate_candle(frame: WindowSpec) -> dict[str, Column]:
    """Aggregate the frame into one OHLCV candle. The order of rows with equal timestamps is undefined."""
    aggregates = {OPEN: first, HIGH: F.max, LOW: F.min, CLOSE: last, VOLUME: F.sum}
    return {
        name: aggregate(finite_or_null(name)).over(frame)
        for name, aggregate in aggregates.items()
    }


def level_positions(frame: WindowSpec) -> dict[str, Column]:
    """Return the indices within the frame of all body-top peaks and body-bottom dips."""
    signals = {"peak_indices": body_top(), "dip_indices": -body_bottom()}
    return {
        name: peak_positions(trailing_values(frame, price))
        for name, price in signals.items()
    }
