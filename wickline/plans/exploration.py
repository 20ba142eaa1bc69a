"""Exploratory analysis of cleaned bars: resampling, indicators and two swing rankings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from wickline.cluster import materialize, run_concurrently
from wickline.functions.prices import open_close_ratio, swing
from wickline.functions.times import add_seconds, to_seconds
from wickline.operators import swings
from wickline.operators.indicators import indicator_names, with_indicators
from wickline.plans.resolutions import store_resolutions
from wickline.schema import CUTOFF, HOURLY, PAIR, TIME, minute_series
from wickline.sources import tables

HORIZON_DAYS = 3


def explore(
    spark: SparkSession, cleaned_path: str, root: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Write every resolution of the table at ``cleaned_path`` under ``root``, and rank the bars.

    Returns the union of two reports on the bars after the cutoff. ``hourly_swing`` has the 20 hourly
    bars with the largest swing and their 3-day indicators; ``daily_ratio`` ranks all daily bars by
    open/close ratio, largest decline first.
    """
    bars = tables.read_partitioned(spark, cleaned_path)
    bars_by_resolution = store_resolutions(
        bars, root, series=minute_series(bars.columns)
    )
    top_swings, ranked_daily_bars = run_concurrently(
        spark,
        lambda: _top_hourly_swings(bars_by_resolution[60], cutoff),
        lambda: swings.rank_by_open_close_ratio(bars_by_resolution[1440], cutoff),
    )
    hourly_report = _format_report(
        "hourly_swing", top_swings, "swing_rank", *indicator_names([HORIZON_DAYS])
    )
    return hourly_report.unionByName(
        _format_report("daily_ratio", ranked_daily_bars, "ratio_rank"),
        allowMissingColumns=True,
    )


def _top_hourly_swings(hourly: DataFrame, cutoff: datetime) -> DataFrame:
    """Select the top 20 bars by swing, then compute indicators over only their lookback windows."""
    top_swings = swings.largest_swings(hourly, cutoff).select(PAIR, TIME, "swing_rank")
    top_swings = broadcast(materialize(top_swings))
    frames = top_swings.select(col(PAIR).alias("_pair"), col(TIME).alias("_end"))
    frame_start = add_seconds("_end", -to_seconds(HORIZON_DAYS, "days"))
    in_frame = (col(PAIR) == col("_pair")) & col(TIME).between(frame_start, col("_end"))
    lookback_bars = hourly.join(frames, in_frame, "left_semi")
    enriched_bars = with_indicators(
        lookback_bars, [HORIZON_DAYS], HOURLY.deduplicated()
    )
    return enriched_bars.join(top_swings, [PAIR, TIME])


def _format_report(
    name: str, ranked_bars: DataFrame, rank_col: str, *extra_cols: str
) -> DataFrame:
    return ranked_bars.select(
        lit(name).alias("report"),
        col(rank_col).cast("long").alias("report_rank"),
        PAIR,
        TIME,
        swing().alias("swing"),
        open_close_ratio().alias("open_close_ratio"),
        *extra_cols,
    )
