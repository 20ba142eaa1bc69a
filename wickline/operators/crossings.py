"""Find where a series first crosses above a level, with no limit on the search distance.

A join would pair every level with every later bar. Instead, each probe first searches its own
slice, which resolves most of them. For the rest, the per-slice maxima identify the slice that
contains the crossing, and only that slice is searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    nullifzero,
    reverse,
    size,
    struct,
    timestamp_seconds,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.cluster import repartition_by_keys, materialize
from wickline.operators.range_search import RangeMax
from wickline.operators.slices import SECOND, SLICE, assign_slices, before, unslice
from wickline.schema import Series

FORWARD, BACKWARD = 1, -1

# Each slice collects the maxima of all slices ahead of it, so fewer, longer slices work best here.
_BARS_PER_SLICE = 16_384
_CROSSING_SCHEMA = "_crossed_at bigint, crossing_value double, lowest_between double"


def with_first_crossing(
    probes: DataFrame, rows: DataFrame, series: Series, value: str
) -> DataFrame:
    """Search from each probe for the first row whose ``value`` is strictly above the probe's level.

    Args:
        probes: The series' keys and time, a ``level``, and a ``direction`` of :data:`FORWARD` or
            :data:`BACKWARD`. A probe's time must match a row, which is excluded from the search.
        rows: One row per series and timestamp. Null values never count as a crossing.

    Returns:
        The probes with ``crossing_time`` and ``crossing_value``, null if there is no crossing,
        and ``lowest_between``, the minimum value seen before the search stopped.
    """
    probes = assign_slices(probes, series, bars_per_slice=_BARS_PER_SLICE)
    prices = assign_slices(rows, series, bars_per_slice=_BARS_PER_SLICE).select(
        *series.keys, SLICE, SECOND, col(value).cast("double").alias("_price")
    )
    local_results = materialize(_search_slices(probes, prices, series))
    is_resolved = col("_crossed_at").isNotNull()
    rerouted = _route_probes_to_slices(
        local_results.where(~is_resolved), prices, series
    )
    rerouted_results = (
        _search_slices(rerouted, prices, series)
        .withColumn("lowest_between", least("lowest_between", "_lowest_passed"))
        .drop("_lowest_passed")
    )
    results = unslice(local_results.where(is_resolved).unionByName(rerouted_results))
    return results.withColumn("crossing_time", timestamp_seconds("_crossed_at")).drop(
        "_crossed_at"
    )


def _route_probes_to_slices(
    probes: DataFrame, prices: DataFrame, series: Series
) -> DataFrame:
    """Route each probe to the first slice ahead whose maximum exceeds its level, else the last."""
    furthest_first = Window.partitionBy(*series.keys, "direction").orderBy(
        -col("direction") * col(SLICE)
    )
    slices_ahead = collect_list(struct(SLICE, "_top", "_bottom")).over(
        before(furthest_first)
    )
    lookahead_stats = (
        prices.groupBy(*series.keys, SLICE)
        .agg(F.max("_price").alias("_top"), F.min("_price").alias("_bottom"))
        .withColumn("direction", explode(lit([FORWARD, BACKWARD])))
        .select(*series.keys, SLICE, "direction", reverse(slices_ahead).alias("_ahead"))
    )
    first_higher = array_position(
        transform("_ahead._top", lambda slice_max: slice_max > col("level")), True
    )
    slice_offset = coalesce(nullifzero(first_higher), size("_ahead")).cast("int")
    skipped_minima = F.slice("_ahead._bottom", 1, greatest(col("_hops") - 1, lit(0)))
    return (
        probes.join(lookahead_stats, [*series.keys, SLICE, "direction"])
        .withColumn("_hops", slice_offset)
        .withColumn(
            "_lowest_passed", least("lowest_between", array_min(skipped_minima))
        )
        .withColumn(SLICE, coalesce(get(f"_ahead.{SLICE}", col("_hops") - 1), SLICE))
        .drop("_ahead", "_hops", *StructType.fromDDL(_CROSSING_SCHEMA).names)
    )


def _search_slices(probes: DataFrame, prices: DataFrame, series: Series) -> DataFrame:
    """Search for each probe's first crossing within its assigned slice."""
    schema = StructType([*probes.schema, *StructType.fromDDL(_CROSSING_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def search(slice_probes: pa.Table, bars: pa.Table) -> pa.Table:
        bars = bars.drop_null().sort_by(SECOND)
        seconds = bars[SECOND].to_numpy()
        values = bars["_price"].to_numpy()
        probe_seconds = slice_probes[SECOND].to_numpy()
        levels = slice_probes["level"].to_numpy()
        is_forward = slice_probes["direction"].to_numpy() == FORWARD
        start_idx = np.searchsorted(seconds, probe_seconds, side="right")
        stop_idx = np.searchsorted(seconds, probe_seconds, side="left")

        range_max = RangeMax(values)
        match_idx = np.where(
            is_forward,
            range_max.first_above(start_idx, levels),
            range_max.last_above(stop_idx, levels),
        )
        lowest = -RangeMax(-values).highest(
            np.where(is_forward, start_idx, match_idx + 1),
            np.where(is_forward, match_idx, stop_idx),
        )
        crossing = bars.take(
            pa.array(match_idx, mask=(match_idx < 0) | (match_idx == len(values)))
        )
        columns = [
            crossing[SECOND],
            crossing["_price"],
            pa.array(lowest, mask=np.isinf(lowest)),
        ]
        return pa.table([*slice_probes.columns, *columns], schema=arrow_schema)

    # Probes often derive from the prices, and Spark cannot cogroup two sides that share columns.
    prices = prices.toDF(*prices.columns)
    slice_keys = [*series.keys, SLICE]
    grouped_probes, grouped_prices = (
        repartition_by_keys(side, *slice_keys).groupBy(*slice_keys)
        for side in (probes, prices)
    )
    return grouped_probes.cogroup(grouped_prices).applyInArrow(search, schema)
