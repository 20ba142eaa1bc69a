"""Triple-barrier labelling: whether a long entry at each bar exits at its target, stop or time limit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, when
from pyspark.sql.types import StructType

from wickline.functions.prices import has_valid_range
from wickline.functions.times import to_seconds
from wickline.operators.instants import deduplicate_by_timestamp
from wickline.operators.range_search import RangeMax
from wickline.operators.slices import (
    SECOND,
    SLICE,
    assign_slices,
    cut,
    drop_overlap_rows,
)
from wickline.schema import CLOSE, DELIVERED, HIGH, LOW, Series

_EXIT_SCHEMA = (
    "_stopped boolean, _reached boolean, _exit_second long, _exit_close double"
)


def find_first_barrier_hits(
    bars: DataFrame,
    target: float = 1.005,
    stop: float = 0.995,
    hours: int = 24,
    series: Series = DELIVERED,
) -> DataFrame:
    """Compute the ``outcome``, ``exit_time`` and ``exit_price`` of buying at each valid bar's close.

    The first later bar within ``hours`` whose range hits ``stop`` or ``target`` times the entry price
    closes the trade at that level; hitting both counts as a ``stop``. Otherwise the trade is valued
    at the last bar within the time limit, as a ``timeout``, or ``open`` if the series ends first.
    Searches are vectorized per slice using a sparse table and take logarithmic time each.
    """
    if not 0 < stop < 1 < target:
        raise ValueError("The stop must lie between 0 and 1, and the target above 1.")
    horizon_seconds = to_seconds(hours, "hours")
    slice_keys = [*series.keys, SLICE]
    valid_bars = bars.filter(
        has_valid_range() & col(CLOSE).between(col(LOW), col(HIGH))
    )
    deduplicated = deduplicate_by_timestamp(valid_bars, series, HIGH, LOW, CLOSE)
    sliced = cut(deduplicated, series, lookahead=horizon_seconds).drop(series.time)

    def with_exits(table: pa.Table) -> pa.Table:
        table = table.sort_by(SECOND)
        highs, lows, closes = (
            table[name].to_numpy().astype(float) for name in (HIGH, LOW, CLOSE)
        )
        seconds = table[SECOND].to_numpy()
        next_idx = np.arange(len(table)) + 1
        target_idx = RangeMax(highs).first_above(
            next_idx, np.nextafter(target * closes, -np.inf)
        )
        stop_idx = RangeMax(-lows).first_above(
            next_idx, np.nextafter(-stop * closes, -np.inf)
        )
        timeout_idx = (
            np.searchsorted(seconds, seconds + horizon_seconds, side="right") - 1
        )
        exit_idx = np.minimum.reduce([stop_idx, target_idx, timeout_idx])
        exit_columns = [
            exit_idx == stop_idx,
            exit_idx == target_idx,
            seconds[exit_idx],
            closes[exit_idx],
        ]
        return pa.table([*table.columns, *exit_columns], names=column_names)

    output_schema = StructType([*sliced.schema, *StructType.fromDDL(_EXIT_SCHEMA)])
    column_names = output_schema.names
    # Attach the series end time per slice so a long series does not become a hot key in the join.
    series_ends = (
        drop_overlap_rows(assign_slices(valid_bars, series, lookahead=horizon_seconds))
        .groupBy(*slice_keys)
        .agg(F.max(SECOND).alias("_end"))
        .withColumn("_end", F.max("_end").over(Window.partitionBy(*series.keys)))
    )
    hit_stop = col("_stopped")
    hit_target = col("_reached")
    entry_price = col(CLOSE).cast("double")
    no_hit_outcome = when(
        col("_end") >= col(SECOND) + horizon_seconds, "timeout"
    ).otherwise("open")
    barrier_price = when(hit_stop, stop * entry_price).when(
        hit_target, target * entry_price
    )
    exits = drop_overlap_rows(
        sliced.groupBy(*slice_keys).applyInArrow(with_exits, output_schema)
    )
    return exits.join(series_ends, slice_keys).select(
        *series.keys,
        timestamp_seconds(SECOND).alias(series.time),
        col(CLOSE).alias("entry_price"),
        when(hit_stop, "stop")
        .when(hit_target, "target")
        .otherwise(no_hit_outcome)
        .alias("outcome"),
        timestamp_seconds("_exit_second").alias("exit_time"),
        barrier_price.otherwise(col("_exit_close")).alias("exit_price"),
    )
