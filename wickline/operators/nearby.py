"""Scan pruning that limits a large table to the time ranges affected by a small batch of rows."""

from __future__ import annotations

import heapq
import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from wickline.cluster import broadcast_if_small
from wickline.functions.times import WEEK, period_index
from wickline.schema import PAIR, TIME

# Above this many time ranges, the closest ones are merged, which only widens the scan.
_MAX_RANGES = 8
# Range join bin size, in multiples of the lookback-to-lookahead span. Rows join within their bin.
_REACHES_PER_BLOCK = 4


def build_time_range_filter(
    rows: DataFrame,
    lookback: int = 0,
    lookahead: int = 0,
    first: str = TIME,
    last: str = TIME,
) -> Column:
    """Build a predicate covering at least ``lookback`` before to ``lookahead`` after each row.

    It tests for overlap with the interval from column ``first`` to column ``last``. Bounds are
    computed eagerly as literals to enable Parquet predicate pushdown. Using several ranges prevents
    a single late row from years ago from forcing a scan of all the years in between.
    """
    epoch_seconds = unix_seconds(TIME)
    # Collects only one row per calendar week, regardless of input size.
    weekly_bounds = (
        rows.filter(epoch_seconds.isNotNull())
        .groupBy(period_index(TIME, WEEK))
        .agg(F.min(epoch_seconds) - lookback, F.max(epoch_seconds) + lookahead + 1)
        .collect()
    )
    predicates = [
        (col(last) >= timestamp_seconds(lit(start)))
        & (col(first) < timestamp_seconds(lit(stop)))
        for start, stop in _coalesce_ranges(sorted(week[1:] for week in weekly_bounds))
    ]
    return reduce(operator.or_, predicates, lit(False))


def build_timestamp_filter(rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that filters a table to the (pair, timestamp) keys in ``rows``.

    Small key sets are broadcast, so unmatched rows are dropped without a shuffle.
    """
    time_filter = build_time_range_filter(rows)
    keys_df = broadcast_if_small(rows.select(PAIR, TIME).distinct())
    return lambda table: table.filter(time_filter).join(
        keys_df, [PAIR, TIME], "left_semi"
    )


def within_reach_of(
    table: DataFrame,
    rows: DataFrame,
    lookback: int,
    lookahead: int,
    first: str = TIME,
    last: str = TIME,
) -> DataFrame:
    """Filter ``table`` to ``lookback`` before through ``lookahead`` after ``rows``, per pair.

    As in :func:`build_time_range_filter`, a table row may span from ``first`` to ``last``.
    """
    epoch_seconds = unix_seconds(TIME)
    span_seconds = lookback + lookahead + 1
    # Rows in the same period have overlapping ranges, so merge them into one.
    ranges = rows.groupBy(col(PAIR).alias("_pair"), period_index(TIME, span_seconds))
    ranges = ranges.agg(
        timestamp_seconds(F.min(epoch_seconds) - lookback).alias("_from"),
        timestamp_seconds(F.max(epoch_seconds) + lookahead + 1).alias("_until"),
    )
    overlaps = (col(last) >= col("_from")) & (col(first) < col("_until"))
    if first == last:
        block_seconds = _REACHES_PER_BLOCK * span_seconds
        blocks = sequence(
            period_index("_from", block_seconds), period_index("_until", block_seconds)
        )
        ranges = ranges.withColumn("_block", explode(blocks))
        overlaps &= period_index(first, block_seconds) == col("_block")
    pruned_df = table.filter(
        build_time_range_filter(rows, lookback, lookahead, first, last)
    )
    same_pair = col(PAIR) == col("_pair")
    return pruned_df.join(broadcast_if_small(ranges), same_pair & overlaps, "left_semi")


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``_MAX_RANGES``, preserving the widest gaps."""
    if not ranges:
        return []
    gaps = [
        (stop, start)
        for (_, stop), (start, _) in zip(ranges, ranges[1:])
        if stop < start
    ]
    widest_gaps = sorted(
        heapq.nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [
        ranges[0][0],
        *[bound for gap in widest_gaps for bound in gap],
        ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))
