"""Estimate each series' typical swing with iterative sigma clipping.

A pass removes every swing above the mean plus a number of standard deviations, and passes repeat
until one removes nothing. Scanning the table once per pass would be slow, but passes only ever
remove the largest swings. So each scan collects the top N swings per series, summarizes the rest as
moments, and evaluates as many passes as possible from those. A series whose threshold falls below
its top N swings needs another scan, which is rare.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from wickline.cluster import repartition_by_keys, materialize, materialize_as_parquet
from wickline.functions import moments
from wickline.operators.crowding import salted_join
from wickline.operators.swings import sound_swings
from wickline.operators.trailing import POOLED_MOMENTS, roll_up
from wickline.schema import DAILY, Series

# The largest per-group limit that Spark pushes down before the shuffle by default.
LARGEST_PER_SCAN = 1_000


def clipped_swing_stats(
    bars: DataFrame,
    deviations: float = 3.0,
    series: Series = DAILY,
    largest_per_scan: int = LARGEST_PER_SCAN,
) -> DataFrame:
    """Compute sigma-clipped swing statistics for each series.

    The result holds the total and retained bar counts, the number of passes that removed outliers,
    and the mean and maximum of the retained swings.

    ``largest_per_scan`` only trades the number of scans against the work per series.
    """
    if deviations <= 0:
        raise ValueError(
            f"The number of deviations must be positive, got {deviations!r}."
        )
    keys = list(series.keys)
    swings = materialize(sound_swings(bars, series).select(*keys, "swing"))
    remaining = swings.withColumns({"bar_count": lit(0).cast("long"), "passes": lit(0)})
    scan_results = []
    while True:
        scan_results.append(
            materialize_as_parquet(
                _run_clipping_scan(remaining, keys, deviations, largest_per_scan)
            )
        )
        unconverged = scan_results[-1].filter(col("kept").isNull()).drop("kept")
        if unconverged.isEmpty():
            break
        with_limits = salted_join(swings, unconverged, keys)
        remaining = materialize(with_limits.filter(col("swing") <= col("limit")))
    converged = reduce(DataFrame.unionByName, scan_results).filter(
        col("kept").isNotNull()
    )
    return converged.select(
        *keys,
        "bar_count",
        col("kept.n").alias("kept_count"),
        col("passes").alias("round_count"),
        col("kept.mean").alias("mean_swing"),
        col("kept.swing").alias("max_swing"),
    )


def _run_clipping_scan(
    swings: DataFrame, keys: list[str], deviations: float, top_n: int
) -> DataFrame:
    """Run all clipping passes that can be evaluated from each series' ``top_n`` largest swings."""
    series_window = Window.partitionBy(*keys)
    cutoffs = (
        swings.withColumn(
            "_rank", row_number().over(series_window.orderBy(desc("swing")))
        )
        .filter(col("_rank") <= top_n)
        .groupBy(*keys)
        .agg(F.min("swing").alias("_floor"))
    )
    # Candidates for the largest retained swing. The lowest also aggregates all swings below it.
    candidates = (
        salted_join(swings, cutoffs, keys)
        .groupBy(
            *keys, "bar_count", "passes", greatest("swing", "_floor").alias("swing")
        )
        .agg(moments.summary_agg("swing").alias("_own"))
    )
    running_window = series_window.orderBy("swing").rowsBetween(
        Window.unboundedPreceding, 0
    )
    pooled = col("_pooled")
    threshold = pooled["mean"] + deviations * moments.sample_stddev("_pooled")
    candidate = struct(
        "swing",
        when(pooled["m2"] > 0, threshold).otherwise(col("swing")).alias("limit"),
        pooled["n"].alias("n"),
        pooled["mean"].alias("mean"),
    )
    sorted_candidates = (
        repartition_by_keys(candidates, *keys)
        .transform(roll_up, {"_pooled": (POOLED_MOMENTS, "_own", running_window)})
        .groupBy(*keys, "bar_count", "passes")
        .agg(sort_array(collect_list(candidate), asc=False).alias("_ladder"))
    )
    top_candidate = col("_ladder")[0]
    initial_state = _progress(
        top_candidate["swing"], col("passes"), when(lit(False), top_candidate)
    )
    return sorted_candidates.select(
        *keys,
        greatest("bar_count", top_candidate["n"]).alias("bar_count"),
        aggregate("_ladder", initial_state, _apply_clipping_step).alias("_progress"),
    ).select(*keys, "bar_count", "_progress.*")


def _progress(limit: Column, passes: Column, kept: Column) -> Column:
    return struct(limit.alias("limit"), passes.alias("passes"), kept.alias("kept"))


def _apply_clipping_step(progress: Column, rung: Column) -> Column:
    """Run one clipping pass with the candidate ``rung`` as the largest remaining swing.

    The candidate is skipped if it was already clipped or the series has converged.
    """
    should_skip = progress["kept"].isNotNull() | (rung["swing"] > progress["limit"])
    return (
        when(should_skip, progress)
        .when(rung["swing"] <= rung["limit"], progress.withField("kept", rung))
        .otherwise(_progress(rung["limit"], progress["passes"] + 1, progress["kept"]))
    )
