"""Resample bars and write one table per resolution."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wickline.cluster import materialize, run_concurrently
from wickline.operators import candles
from wickline.schema import DELIVERED, Series
from wickline.sources import tables


def store_resolutions(
    bars: DataFrame,
    root: str,
    resolutions: Sequence[int] = candles.RESOLUTIONS,
    series: Series = DELIVERED,
) -> dict[int, DataFrame]:
    """Write ``resolution_<R>min`` under ``root`` for each resolution and return the stored tables.

    The input is scanned only once, and all resolutions share the same shuffles.
    """
    resolutions = list(dict.fromkeys(resolutions))
    partial_bars = candles.build_partial_bars(bars, resolutions, series)
    is_multi_resolution = len(resolutions) > 1
    if is_multi_resolution:
        merged_bars = candles.merge_partials_by_resolution(
            materialize(partial_bars), resolutions, series
        )
        merged_bars = materialize(merged_bars)
    else:
        merged_bars = candles.merge_partial_bars(partial_bars, resolutions[0], series)
        merged_bars = merged_bars.withColumn(
            "resolution_minutes", lit(int(resolutions[0]))
        )

    def write_resolution(minutes: int) -> DataFrame:
        resampled = merged_bars.filter(
            merged_bars.resolution_minutes == int(minutes)
        ).drop("resolution_minutes")
        resampled_series = replace(
            series.deduplicated(), step=candles.resolution_seconds(minutes)
        )
        table_name = tables.resolution_table_name(minutes)
        tables.write_bars(
            resampled, root, table_name, resampled_series, in_ranges=is_multi_resolution
        )
        return tables.read_bars(bars.sparkSession, root, table_name, resampled.schema)

    stored_tables = run_concurrently(
        bars.sparkSession,
        *[partial(write_resolution, minutes) for minutes in resolutions],
    )
    return dict(zip(resolutions, stored_tables))
