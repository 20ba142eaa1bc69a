"""Moving averages and volatility.

A row's window frame covers its series from a given number of days earlier through its own
timestamp, inclusive. With x1..xn the frame's finite values, oldest first, the custom indicators are:

* ``sma``: their mean.
* ``ema``: their mean with xi weighted by ``a ** (n - i)``, where ``a = smoothing / (n + 1)``. The
  weights decay by ``a``, not by ``1 - a``, so this average tracks the latest close very closely.
* ``volatility``: their sample standard deviation divided by n.

:func:`textbook_indicators` and :func:`recursive_ema` implement the standard definitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    log,
    max_by,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from wickline.functions import moments
from wickline.functions.arrays import exponential_weighted_mean
from wickline.functions.numbers import finite_or_null, safe_divide
from wickline.functions.times import to_seconds
from wickline.operators.crowding import with_frame_results
from wickline.operators.history import with_decayed_sums
from wickline.operators.instants import select_positive_closes
from wickline.operators.slices import (
    SECOND,
    SLICE,
    cut,
    slice_window,
    cumulative_window,
    unslice,
)
from wickline.operators.trailing import (
    MOMENTS,
    TrailingAggregate,
    get_moments_rollup,
    with_trailing,
)
from wickline.schema import CLOSE, DELIVERED, HOURLY, Series

# In double precision, 2 ** x underflows to 0.0 at or below this exponent.
_UNDERFLOW_EXPONENT = -1075
# Number of consecutive values that share one array of preceding values, collected only once.
_RUN_LENGTH = 16
# Up to this many distinct bars, scanning each frame is faster than sorting for blocks and runs.
_SHORT_FRAME_BARS = 96


class _EmaSpec(NamedTuple):
    """The trailing window length in seconds and the smoothing factor of an EMA."""

    seconds: int
    smoothing: float

    @property
    def depth(self) -> int:
        """The maximum number of values with a nonzero weight in any frame.

        With more than ``depth`` values, the decay factor is at most ``smoothing / (depth + 2)``.
        """
        if not 0 < self.smoothing < math.inf:
            raise ValueError(
                f"The smoothing factor must be positive, got {self.smoothing!r}."
            )
        depths = count(math.ceil(self.smoothing))
        return next(d for d in depths if (self.smoothing / (d + 2)) ** d == 0.0)

    def decay_and_values(self, count_col: str) -> tuple[Column, Column]:
        """Return a frame's decay factor and its values with a nonzero weight.

        The frame has ``count_col`` values and ends at position ``_end`` of the ``_recent`` array.
        """
        decay = f"{float(self.smoothing)}D / ({count_col} + 1)"
        nonzero_count = (
            f"if({decay} < 1, ceil({_UNDERFLOW_EXPONENT} / log2({decay})), {count_col})"
        )
        length = f"int(least({count_col}, {nonzero_count}, _end))"
        return expr(decay), expr(f"slice(_recent, _end - {length} + 1, {length})")


def indicator_names(days: Sequence[int]) -> list[str]:
    """Return the names of the columns added by :func:`with_indicators`, in order."""
    return [
        f"{kind}_{horizon}_day"
        for horizon in days
        for kind in ("sma", "ema", "volatility")
    ]


def with_indicators(
    bars: DataFrame,
    days: Sequence[int] = (1, 3),
    series: Series = HOURLY,
    value_col: str = CLOSE,
    smoothing: float = 2.0,
    position: str | None = None,
) -> DataFrame:
    """Add ``sma_<d>_day``, ``ema_<d>_day`` and ``volatility_<d>_day`` for each horizon.

    Duplicate rows are kept and counted, and rows with the same timestamp share a frame. The cost
    per row is bounded regardless of frame length, so this also scales to minute bars.
    If ``position`` is set, rows are sorted by series and time and numbered in that column.
    """
    ema_specs = {
        f"ema_{horizon}_day": _EmaSpec(to_seconds(horizon, "days"), smoothing)
        for horizon in days
    }

    def compute_indicators(sliced_df: DataFrame) -> DataFrame:
        if (
            series.unique
            and to_seconds(max(days), "days") <= _SHORT_FRAME_BARS * series.step
        ):
            return _with_short_frame_indicators(sliced_df, series, days, smoothing)
        indicators_df = _with_mean_and_stddev(
            _with_emas(sliced_df, series, ema_specs), series, days
        )
        return _propagate_last_per_timestamp(indicators_df, series, ema_specs)

    return _compute_over_values(
        bars,
        series,
        value_col,
        ema_specs,
        compute_indicators,
        indicator_names(days),
        position,
    )


def with_sma_and_volatility(
    bars: DataFrame, days: Sequence[int], series: Series, value_col: str = CLOSE
) -> DataFrame:
    """Like :func:`with_indicators` without the EMA. Expects one row per series and timestamp."""
    sliced_df = cut(bars, series, to_seconds(max(days), "days")).withColumn(
        "_own", finite_or_null(value_col)
    )
    return unslice(_with_mean_and_stddev(sliced_df, series, days)).drop("_own")


def ema_sweep(
    bars: DataFrame,
    factors: Sequence[float],
    days: int = 1,
    series: Series = HOURLY,
    value_col: str = CLOSE,
) -> DataFrame:
    """Return one row per input row and ``smoothing_factor``, with its EMA and ``close_count``."""
    seconds = to_seconds(days, "days")
    ema_specs = {
        f"_ema_{i}": _EmaSpec(seconds, factor) for i, factor in enumerate(factors)
    }

    def compute_emas(sliced_df: DataFrame) -> DataFrame:
        ema_df = _with_emas(sliced_df, series, ema_specs)
        ema_df = _propagate_last_per_timestamp(ema_df, series, ema_specs)
        return ema_df.withColumn("close_count", col(f"_count_{seconds}").cast("int"))

    wide_df = _compute_over_values(
        bars, series, value_col, ema_specs, compute_emas, ["close_count", *ema_specs]
    )
    by_factor = inline(arrays_zip(lit(list(factors)), array(*ema_specs)))
    return wide_df.select(
        "*", by_factor.alias("smoothing_factor", f"ema_{days}_day")
    ).drop(*ema_specs)


def textbook_indicators(
    bars: DataFrame, days: int = 3, series: Series = HOURLY
) -> DataFrame:
    """Compute the standard indicators for each distinct bar with a positive close.

    ``ema_<d>_day`` decays by ``1 - 2 / (n + 1)``. ``return_volatility_<d>_day`` is the sample
    standard deviation of the log returns between the frame's consecutive closes.
    """
    seconds = to_seconds(days, "days")
    time_window = slice_window(series)
    # Each bar stores its forward return, so the current bar is excluded from the frame.
    returns_agg = TrailingAggregate(
        MOMENTS, "_return", seconds, includes_own_time=False
    )
    windowed_df = (
        cut(select_positive_closes(bars, series), series, seconds)
        .withColumn("_return", log(safe_divide(lead(CLOSE).over(time_window), CLOSE)))
        .transform(with_trailing, series, {"_returns": returns_agg})
        .withColumn(
            "_closes", collect_list(CLOSE).over(time_window.rangeBetween(-seconds, 0))
        )
    )
    n = size("_closes")
    return (
        unslice(windowed_df)
        .withColumn("_decay", 1 - 2 / (n + 1))
        .select(
            *series.instant,
            n.alias("close_count"),
            exponential_weighted_mean("_closes", "_decay").alias(f"ema_{days}_day"),
            moments.sample_stddev("_returns").alias(f"return_volatility_{days}_day"),
        )
    )


def recursive_ema(bars: DataFrame, span: int, series: Series = DELIVERED) -> DataFrame:
    """Compute ``ema = a * close + (1 - a) * previous ema`` with ``a = 2 / (span + 1)``.

    The EMA is seeded with the first positive close of each series, advances one step per distinct
    bar regardless of time gaps, and never resets.
    """
    if span <= 1:
        raise ValueError(f"The span must be more than one bar, got {span!r}.")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    sums_df = with_decayed_sums(
        select_positive_closes(bars, series), series, CLOSE, [decay]
    )
    weighted_sum = col(CLOSE) + decay * col("decayed_sums")[0]
    seed_term = col("first_value") * F.pow(decay, col("earlier_bars") + 1)
    return sums_df.select(
        *series.instant, CLOSE, (alpha * weighted_sum + seed_term).alias("ema")
    )


def _compute_over_values(
    bars: DataFrame,
    series: Series,
    value_col: str,
    ema_specs: Mapping[str, _EmaSpec],
    compute: Callable[[DataFrame], DataFrame],
    result_cols: Sequence[str],
    position: str | None = None,
) -> DataFrame:
    """Run ``compute`` on rows holding a single value or pre-aggregated values for one timestamp.

    Each row has the value count ``_n``, the single value or aggregated moments ``_own``, the latest
    values ``_newest_first``, and a tiebreaker ``_tie`` that orders rows within a timestamp: the
    sequence number if there is one, otherwise the value.
    """
    tiebreaker = col(series.sequence or "_value")
    depth = max(spec.depth for spec in ema_specs.values())

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*series.instant).orderBy(tiebreaker.desc())
        sorted_values = sort_array(collect_list(struct("_age", "_value")))
        latest_values_df = (
            df.filter(col("_value").isNotNull())
            .withColumn("_age", row_number().over(newest_first))
            .filter(col("_age") <= depth)
            .groupBy(*series.instant)
            .agg(sorted_values["_value"].alias("_newest_first"))
        )
        moments_df = moments.summarize_by_group(df, series.instant, "_value", "_own")
        joined_df = moments_df.join(latest_values_df, series.instant, "left")
        return joined_df.withColumns({"_n": col("_own.n"), "_tie": lit(0)})

    per_row_cols = {
        "_n": isnotnull("_value").cast("int"),
        "_own": col("_value"),
        "_newest_first": array("_value"),
        "_tie": tiebreaker,
    }
    return with_frame_results(
        bars.withColumn("_value", finite_or_null(value_col).cast("double")),
        series,
        max(spec.seconds for spec in ema_specs.values()),
        each_row=per_row_cols,
        collapse=aggregate_by_timestamp,
        compute=compute,
        results=result_cols,
        position=position,
    ).drop("_value")


def _with_short_frame_indicators(
    sliced_df: DataFrame, series: Series, days: Sequence[int], smoothing: float
) -> DataFrame:
    """Add all indicators of ``_own`` by collecting each frame into an array, using a single sort."""
    frame_cols = {}
    decay_cols = {}
    indicator_cols = {}
    for horizon in days:
        values_col = f"_values_{horizon}"
        sma_col = f"sma_{horizon}_day"
        decay_col = f"_decay_{horizon}"
        frame = slice_window(series).rangeBetween(-to_seconds(horizon, "days"), 0)
        low, mean, high = (
            agg_func("_own").over(frame) for agg_func in (F.min, avg, F.max)
        )
        frame_cols[values_col] = collect_list("_own").over(frame)
        # Clamp the mean so rounding error cannot give a constant price a nonzero variance.
        frame_cols[sma_col] = least(greatest(mean, low), high)
        n = size(values_col)
        decay_cols[decay_col] = float(smoothing) / (n + 1)
        indicator_cols[f"ema_{horizon}_day"] = exponential_weighted_mean(
            values_col, decay_col
        )
        stddev = sqrt(_sum_squared_deviations(values_col, sma_col) / (n - 1))
        indicator_cols[f"volatility_{horizon}_day"] = when(n > 1, stddev / n)
    return (
        sliced_df.withColumns(frame_cols)
        .withColumns(decay_cols)
        .withColumns(indicator_cols)
    )


def _sum_squared_deviations(values_col: str, mean_col: str) -> Column:
    return aggregate(
        values_col, lit(0.0), lambda acc, x: acc + (x - col(mean_col)) ** 2
    )


def _with_mean_and_stddev(
    sliced_df: DataFrame, series: Series, days: Sequence[int]
) -> DataFrame:
    """Add the SMA and the volatility of ``_own`` for each horizon."""
    aggregates, indicator_cols = {}, {}
    for horizon in days:
        frame_col = f"_frame_{horizon}"
        aggregates[frame_col] = TrailingAggregate(
            get_moments_rollup(sliced_df, "_own"), "_own", to_seconds(horizon, "days")
        )
        indicator_cols[f"sma_{horizon}_day"] = col(f"{frame_col}.mean")
        indicator_cols[f"volatility_{horizon}_day"] = try_divide(
            moments.sample_stddev(frame_col), f"{frame_col}.n"
        )
    return (
        with_trailing(sliced_df, series, aggregates)
        .withColumns(indicator_cols)
        .drop(*aggregates)
    )


def _with_emas(
    sliced_df: DataFrame, series: Series, ema_specs: Mapping[str, _EmaSpec]
) -> DataFrame:
    """Add ``_count_<seconds>`` and the EMAs. EMAs are valid on the last row of each timestamp."""
    time_window = slice_window(series)
    depth = max(spec.depth for spec in ema_specs.values())

    def count_values_through(offset: int) -> Column:
        frame = time_window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum("_n").over(frame), lit(0))

    # Index values rather than rows so that a frame can span any number of consecutive nulls.
    count_cols = {
        "_place": F.sum("_n").over(
            cumulative_window(time_window.orderBy(SECOND, "_tie"))
        )
    }
    input_cols, ema_cols = {}, {}
    for name, spec in ema_specs.items():
        count_col = f"_count_{spec.seconds}"
        count_cols[count_col] = count_values_through(0) - count_values_through(
            -spec.seconds - 1
        )
        input_cols[f"_decay_{name}"], input_cols[f"_values_{name}"] = (
            spec.decay_and_values(count_col)
        )
        ema_cols[name] = exponential_weighted_mean(f"_values_{name}", f"_decay_{name}")
    run_window = Window.partitionBy(*series.keys, SLICE, "_run").orderBy("_place")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_cols = {
        "_listed": when(
            row_number().over(run_window) == 1,
            collect_list("_one").over(full_run_window),
        ),
        "_later": F.max("_place").over(full_run_window) - col("_place"),
    }
    recent_runs_window = time_window.orderBy("_run").rangeBetween(
        -math.ceil(depth / _RUN_LENGTH), 0
    )
    return (
        sliced_df.withColumns(count_cols)
        .select("*", posexplode_outer("_newest_first").alias("_age", "_one"))
        .withColumn("_place", expr("_place - coalesce(_age, 0)"))
        .withColumn("_run", floor(col("_place") / _RUN_LENGTH))
        .withColumns(run_cols)
        .withColumn(
            "_recent", flatten(collect_list("_listed").over(recent_runs_window))
        )
        .withColumn("_end", expr("int(size(_recent) - _later)"))
        .filter("coalesce(_age, 0) = 0")
        .withColumns(input_cols)
        .withColumns(ema_cols)
    )


def _propagate_last_per_timestamp(
    sliced_df: DataFrame, series: Series, columns: Iterable[str]
) -> DataFrame:
    """Copy ``columns`` from the last row of each series and timestamp to its other rows."""
    if series.unique:
        return sliced_df
    # Trailing aggregates leave rows in descending time order, so this avoids another sort.
    timestamp_window = slice_window(series).orderBy(desc(SECOND)).rangeBetween(0, 0)
    return sliced_df.withColumns(
        {name: max_by(name, "_place").over(timestamp_window) for name in columns}
    )
