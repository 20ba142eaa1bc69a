"""Detection of runs of equal values in a series, including runs that span multiple slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    first,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    sort_array,
    when,
)

from wickline.cluster import materialize
from wickline.operators.slices import SLICE, cut, slice_window, cumulative_window
from wickline.schema import Series

_RUN_COLUMNS = ("run_start", "run_end", "bar_count", "value_before", "value_after")


def find_equal_runs(
    rows: DataFrame, series: Series, value_col: str, predicate: Column
) -> DataFrame:
    """Find maximal runs of consecutive bars with equal ``value_col`` that satisfy ``predicate``.

    Rows must be unique per series and timestamp and have a non-null value. Each run has the series
    keys, its value, ``run_start``, ``run_end``, ``bar_count``, the adjacent ``value_before`` and
    ``value_after`` (null at the ends of the series), and ``run_middle``, the timestamp of its middle
    bar (the earlier one if there are two). ``predicate`` may reference all but ``run_middle``.

    Runs in the interior of a slice are resolved locally. Only the first and last run of each slice
    are merged in a window over the whole series.
    """
    at_boundary = col("value_before").isNull() | col("value_after").isNull()
    fragments = materialize(
        _find_runs_per_slice(rows, series, value_col, at_boundary | predicate)
    )
    fragments = fragments.withColumn("_fragment", col("run_start"))
    interior_runs = fragments.filter(~at_boundary).withColumn("_bars_ahead", lit(0))
    boundary_runs = fragments.filter(at_boundary)
    merged = _merge_run_fragments(
        boundary_runs.drop("_times"), series, value_col
    ).filter(predicate)
    join_keys = [*series.keys, "_fragment"]
    all_runs = interior_runs.unionByName(
        merged.join(boundary_runs.select(*join_keys, "_times"), join_keys)
    )

    # The index is in bounds only for the fragment that contains the run's middle bar.
    mid_index = shiftright(col("bar_count") - 1, 1) - col("_bars_ahead")
    return all_runs.select(
        *series.keys,
        value_col,
        *_RUN_COLUMNS,
        get("_times", mid_index.cast("int")).alias("run_middle"),
    ).filter(col("run_middle").isNotNull())


def _find_runs_per_slice(
    rows: DataFrame, series: Series, value_col: str, predicate: Column
) -> DataFrame:
    """Return the runs in each slice that satisfy ``predicate``, with their bar timestamps."""
    time_window = slice_window(series)
    time = col(series.time)
    equals_previous = col("value_before").eqNullSafe(col(value_col))
    equals_next = col("value_after").eqNullSafe(col(value_col))
    single_bar_run_cols = {
        "value_before": lag(value_col).over(time_window),
        "value_after": lead(value_col).over(time_window),
        "run_start": time,
        "run_end": time,
        "bar_count": lit(1),
    }
    return (
        cut(rows, series)
        .withColumns(single_bar_run_cols)
        .filter(equals_previous | equals_next | predicate)
        .withColumn(
            "run_start",
            F.max(when(~equals_previous, time)).over(cumulative_window(time_window)),
        )
        .groupBy(*series.keys, SLICE, "run_start")
        .agg(
            F.max(value_col).alias(value_col),
            F.max(time).alias("run_end"),
            count("*").alias("bar_count"),
            min_by("value_before", time).alias("value_before"),
            max_by("value_after", time).alias("value_after"),
            sort_array(collect_list(time)).alias("_times"),
        )
        .filter(predicate)
        .drop(SLICE)
    )


def _merge_run_fragments(
    fragments: DataFrame, series: Series, value_col: str
) -> DataFrame:
    """Update each fragment at a slice boundary with the aggregates of its full run."""
    series_window = Window.partitionBy(*series.keys).orderBy("_fragment")
    run_window = Window.partitionBy(*series.keys, "run_start").orderBy("_fragment")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    equals_previous = col("value_before").eqNullSafe(col(value_col))
    neighbour_cols = {
        "value_before": coalesce("value_before", lag(value_col).over(series_window)),
        "value_after": coalesce("value_after", lead(value_col).over(series_window)),
    }
    run_aggs = {
        "run_end": F.max("run_end").over(full_run_window),
        "bar_count": F.sum("bar_count").over(full_run_window),
        "value_before": first("value_before").over(full_run_window),
        "value_after": last("value_after").over(full_run_window),
        "_bars_ahead": F.sum("bar_count").over(cumulative_window(run_window))
        - col("bar_count"),
    }
    run_start = F.max(when(~equals_previous, col("_fragment"))).over(
        cumulative_window(series_window)
    )
    return (
        fragments.withColumns(neighbour_cols)
        .withColumn("run_start", run_start)
        .withColumns(run_aggs)
    )
