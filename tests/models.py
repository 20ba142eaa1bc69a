"""Naive pure-Python reference implementations used to compute expected test results."""

from __future__ import annotations

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import timedelta
from itertools import groupby

import pyarrow.parquet as pq

from wickline.operators.peak_criteria import PeakCriteria


def is_finite_value(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def has_positive_close(bar: dict) -> bool:
    return is_finite_value(bar["close_price"]) and bar["close_price"] > 0


def has_sound_range(bar: dict) -> bool:
    low, high = bar["low_price"], bar["high_price"]
    return is_finite_value(low) and is_finite_value(high) and 0 < low <= high


def swing(bar: dict) -> float:
    return 1 - bar["low_price"] / bar["high_price"]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_pair_histories(
    data_dir: str,
    name: str,
    predicate: Callable[[dict], bool] = lambda _: True,
    distinct: bool = True,
) -> dict[str, list[dict]]:
    """Return timestamped rows matching ``predicate``, grouped by currency pair and sorted by time.

    With ``distinct``, deduplicate on pair and timestamp, keeping the latest delivery.
    """
    bars_by_pair = defaultdict(list)
    filtered_bars = [
        bar for bar in table(data_dir, name) if bar["bar_time"] and predicate(bar)
    ]
    for bar in sorted(
        filtered_bars, key=lambda bar: (bar["bar_time"], bar.get("bar_id", 0))
    ):
        bars = bars_by_pair[bar["currency_pair"]]
        if distinct and bars and bars[-1]["bar_time"] == bar["bar_time"]:
            bars.pop()
        bars.append(bar)
    return dict(bars_by_pair)


def iter_lookback_windows(
    bars: list[dict], lookback: timedelta
) -> Iterator[tuple[dict, list[dict]]]:
    """Yield each bar with the bars in its trailing ``lookback`` window, including both bounds."""
    times = [bar["bar_time"] for bar in bars]
    for bar, time in zip(bars, times):
        yield bar, bars[bisect_left(times, time - lookback) : bisect_right(times, time)]


def indicators(closes: list[float], smoothing: float = 2) -> tuple:
    """Return the simple average, exponential average and volatility of a window of close prices."""
    n = len(closes)
    weights = [(smoothing / (n + 1)) ** (n - i) for i in range(1, n + 1)]
    mean = statistics.fmean(closes) if n else None
    return (
        mean,
        statistics.fmean(closes, weights) if n and smoothing != n + 1 else None,
        (
            math.sqrt(sum((x - mean) ** 2 for x in closes) / (n - 1)) / n
            if n > 1
            else None
        ),
    )


def find_peaks(
    values: list[float], criteria: PeakCriteria = PeakCriteria()
) -> list[int]:
    """Return the indices of the peaks in ``values`` that meet ``criteria``."""
    peaks, start = [], 0
    for value, run in groupby(values):
        size = len(list(run))
        stop, idx = start + size, start + (size - 1) // 2
        if (
            0 < start
            and stop < len(values)
            and values[start - 1] < value > values[stop]
            and _within_bounds(size, criteria.plateau_size)
            and _within_bounds(value, criteria.height)
            and all(
                _within_bounds(value - values[idx + offset], criteria.threshold)
                for offset in (-1, 1)
            )
        ):
            peaks.append(idx)
        start = stop
    if criteria.distance is not None:
        selected_peaks = []
        for idx in sorted(peaks, key=lambda idx: (values[idx], idx), reverse=True):
            if all(
                abs(idx - other_idx) >= criteria.distance
                for other_idx in selected_peaks
            ):
                selected_peaks.append(idx)
        peaks = sorted(selected_peaks)
    return [
        idx
        for idx in peaks
        if not criteria.tests_shape or _meets_peak_criteria(values, idx, criteria)
    ]


def _meets_peak_criteria(
    values: list[float], peak_idx: int, criteria: PeakCriteria
) -> bool:
    half_window = (
        len(values) if criteria.wlen is None else math.ceil(criteria.wlen) // 2
    )
    flanks = []
    for direction in (-1, 1):
        flank, idx = [], peak_idx
        while (
            0 <= idx < len(values)
            and abs(idx - peak_idx) <= half_window
            and values[idx] <= values[peak_idx]
        ):
            flank.append(values[idx])
            idx += direction
        flanks.append(flank)
    prominence = values[peak_idx] - max(map(min, flanks))
    eval_height = values[peak_idx] - prominence * criteria.rel_height
    width = 0.0
    for flank in flanks:
        offset, base_offset = 0, flank.index(min(flank))
        while offset < base_offset and flank[offset] > eval_height:
            offset += 1
        width += offset
        if flank[offset] < eval_height:
            width -= (eval_height - flank[offset]) / (flank[offset - 1] - flank[offset])
    return _within_bounds(prominence, criteria.prominence) and _within_bounds(
        round(width, 6), criteria.width
    )


def _within_bounds(value: float, bounds: object) -> bool:
    lower, upper = bounds if isinstance(bounds, tuple) else (bounds, None)
    return (lower is None or value >= lower) and (upper is None or value <= upper)


def find_zigzag_pivots(bars: list[dict], reversal: float) -> Iterator[tuple]:
    """Yield the time, kind, price and confirmation time of each zigzag pivot."""
    kind, candidate = "high", bars[0]
    for bar in bars:
        close = bar["close_price"]
        price = candidate["close_price"]
        if close > price if kind == "high" else close < price:
            candidate = bar
        elif (
            close <= (1 - reversal) * price
            if kind == "high"
            else close >= (1 + reversal) * price
        ):
            yield candidate["bar_time"], kind, price, bar["bar_time"]
            kind = "low" if kind == "high" else "high"
            candidate = bar
