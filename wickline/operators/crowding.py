"""Skew handling for trailing computations over series with duplicate timestamps.

Slicing bounds the distinct timestamps per task but not the row count: one redelivered minute can
have more rows than the rest of its pair. So the input is first checked for skewed slices. If there
are none, the windows run directly on the rows, in one shuffle. Otherwise the rows are reduced to
one per series and timestamp with map-side aggregation, and the results are joined back to the
original rows. Both paths produce the same output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wickline.cluster import repartition_by_keys, materialize, shuffle_partitions
from wickline.functions.times import period_index
from wickline.operators.instants import deduplicate_by_timestamp
from wickline.operators.ranking import slice_with_row_numbers, number_rows
from wickline.operators.slices import (
    BARS_PER_SLICE,
    SLICE,
    assign_slices,
    cut,
    drop_null_series_keys,
    unslice,
)
from wickline.schema import Series

COPIES = "_copies"
ROW_COUNT = "_rows"
_SHARE = "_share"
_TIME_BUCKET = "_stretch"

# Skew threshold: a slice or join key with more rows than this is spread over several tasks.
CROWD = 25_000
# Skew detection uses a sample in which a key at the threshold has about this many rows.
_SAMPLES_PER_HOT_KEY = 250
# Only the hottest keys are salted. Any other has under 1/1000 of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 1_000
# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 4
# Target rows per task when aggregating by time bucket.
ROWS_PER_TASK = 400_000
# A task that both deduplicates and writes a range sorts it twice, so its target is lower.
ROWS_PER_RANGE = 150_000


def is_crowded(rows: DataFrame, series: Series) -> bool:
    """Check whether duplicates make any slice too large for one task. Scans key columns once."""
    if series.unique:
        return False
    bucket = period_index(series.time, BARS_PER_SLICE * series.step)
    return bool(
        _find_hot_keys(
            drop_null_series_keys(rows, series), xxhash64(*series.keys, bucket), most=1
        )
    )


def with_frame_results(
    rows: DataFrame,
    series: Series,
    lookback: int,
    *,
    each_row: Mapping[str, Column],
    collapse: Callable[[DataFrame], DataFrame],
    compute: Callable[[DataFrame], DataFrame],
    results: Sequence[str],
    position: str | None = None,
) -> DataFrame:
    """Add window results that depend only on each row's series and timestamp.

    Args:
        each_row: The inputs of ``compute``, as expressions on the sliced rows.
        collapse: Aggregates to one row per series and timestamp, providing the same inputs.
        compute: Adds the ``results`` to sliced rows.
        results: The columns to add, or to replace if they already exist.
        position: If given, the rows are ordered by series and time and numbered in this column.
    """
    columns = list(dict.fromkeys([*rows.columns, *results]))
    if is_crowded(rows, series):
        computed = unslice(
            compute(
                cut(collapse(drop_null_series_keys(rows, series)), series, lookback)
            )
        )
        by_timestamp = computed.select(*series.instant, *results)
        joined = salted_join(rows.drop(*results), by_timestamp, series.instant).select(
            *columns
        )
        # A range sort reads its input twice, the first time to sample it.
        return (
            number_rows(materialize(joined), series.instant, position)
            if position
            else joined
        )
    if position:
        sliced = slice_with_row_numbers(rows, series, lookback, position).withColumns(
            each_row
        )
        return (
            unslice(compute(sliced))
            .select(position, *columns)
            .sortWithinPartitions(position)
        )
    return unslice(compute(cut(rows, series, lookback).withColumns(each_row))).select(
        *columns
    )


def aggregate_by_time_bucket(
    rows: DataFrame,
    series: Series,
    aggregate: Callable[[DataFrame, Series], DataFrame],
    seconds: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a high-cardinality aggregation in tasks of bounded size.

    With nearly as many groups as rows, map-side aggregation saves little and holds a whole input
    split in memory. So the rows are first repartitioned by series and time bucket, with a partition
    count based on the row count. Only skewed buckets are aggregated before the shuffle. The key
    columns are scanned twice up front.

    Args:
        aggregate: Takes rows and the series split by bucket, and groups by at least its keys.
        seconds: The bucket width, by default that of a slice. No group may span two buckets.
        counts: Series keys and timestamps, each representing :data:`ROW_COUNT` rows of its bucket.
            If given, it is scanned once instead of the key columns. It only affects task sizing,
            never the result.
    """
    rows = drop_null_series_keys(rows, series)
    if rows.isStreaming:
        return aggregate(rows, series)
    bucket = period_index(series.time, seconds or BARS_PER_SLICE * series.step)
    rows = rows.withColumn(_TIME_BUCKET, bucket)
    series = series.split_by(_TIME_BUCKET)
    key = xxhash64(*series.keys)
    if counts is None:
        total_rows = rows.count()
        hot_keys = _find_hot_keys(rows, key, _MAX_SALTED_KEYS)
    else:
        total_rows, hot_keys = _get_total_and_hot_keys(
            counts.withColumn(_TIME_BUCKET, bucket), key, _MAX_SALTED_KEYS
        )
    num_partitions = max(
        shuffle_partitions(rows.sparkSession), math.ceil(total_rows / ROWS_PER_TASK)
    )
    if not hot_keys:
        return aggregate(rows.repartition(num_partitions, *series.keys), series).drop(
            _TIME_BUCKET
        )
    is_hot = key.isin(hot_keys)
    non_skewed = aggregate(
        rows.filter(~is_hot).repartition(num_partitions, *series.keys), series
    )
    return non_skewed.drop(_TIME_BUCKET).unionByName(
        aggregate(rows.filter(is_hot), series).drop(_TIME_BUCKET)
    )


def deduplicate_range_partitioned(
    rows: DataFrame, series: Series, *columns: str
) -> DataFrame:
    """Apply :func:`deduplicate_by_timestamp`, range-partitioning the output by series and time.

    The series must have a sequence column. One shuffle serves both this step and a partitioned
    write, and the task count scales with the row count. Only hot keys are deduplicated before the
    shuffle. The rows are scanned twice up front, to find those keys and the range bounds.
    """
    payload_columns = [series.sequence, *columns]

    def keep_latest(df: DataFrame) -> DataFrame:
        # Aggregating one struct takes one sort; aggregating each column takes two wide hash tables.
        packed = df.withColumn("_row", struct(*payload_columns))
        return deduplicate_by_timestamp(packed, series, "_row").select(
            *series.instant, "_row.*"
        )

    rows = drop_null_series_keys(rows, series).select(*series.instant, *payload_columns)
    key = xxhash64(*series.instant)
    fraction = min(_SAMPLES_PER_HOT_KEY / CROWD, 1.0)
    counts = rows.sample(fraction, seed=0).withColumn(
        ROW_COUNT, lit(round(1 / fraction))
    )
    total_rows, hot_keys = _get_total_and_hot_keys(counts, key, _MAX_SALTED_KEYS)
    if hot_keys:
        rows = rows.filter(~key.isin(hot_keys)).unionByName(
            keep_latest(rows.filter(key.isin(hot_keys)))
        )
    partitioned = repartition_by_keys(
        rows, *series.instant, ranges=math.ceil(total_rows / ROWS_PER_RANGE)
    )
    return keep_latest(partitioned).select(*series.instant, *columns)


def slice_with_copy_counts(
    rows: DataFrame, series: Series, lookback: int, replication_factor: int = 1
) -> DataFrame:
    """Slice the input so that each output row represents :data:`COPIES` identical rows.

    Use this when the results are too wide to shuffle in a join. A skewed slice is instead
    replicated, ``replication_factor`` times per :data:`CROWD` rows. Every replica computes the same
    results, then emits only its share of the copies in :func:`unslice_restoring_copies`.
    """
    if not is_crowded(rows, series):
        return cut(rows, series, lookback).withColumn(COPIES, lit(1))
    counted = rows.groupBy(*rows.columns).agg(count("*").alias(COPIES))
    slice_rows = F.sum(COPIES).over(Window.partitionBy(*series.keys, SLICE))
    replicas_needed = when(
        slice_rows > CROWD, ceil(slice_rows * replication_factor / CROWD)
    ).otherwise(1)
    replica_id = col("_lane")
    num_replicas = col("_lanes")
    replicated = (
        assign_slices(counted, series, lookback)
        .withColumn("_lanes", replicas_needed)
        .withColumn("_lane", explode(sequence(lit(0), num_replicas - 1)))
        .withColumn(
            _SHARE, floor((col(COPIES) + replica_id) / num_replicas).cast("int")
        )
        .withColumn(SLICE, struct(SLICE, replica_id))
        .drop("_lane", "_lanes")
    )
    return repartition_by_keys(replicated, *series.keys, SLICE)


def unslice_restoring_copies(sliced: DataFrame) -> DataFrame:
    """Undo :func:`slice_with_copy_counts`, restoring the duplicate rows."""
    rows = unslice(sliced)
    if _SHARE in rows.columns:
        rows = rows.withColumn(COPIES, explode(array_repeat(lit(1), _SHARE)))
    return rows.drop(COPIES, _SHARE)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a many-to-one join, salting hot keys to spread them over all partitions.

    ``how`` is ``inner``, ``left`` or ``left_anti``. The left side's keys are scanned once up front.
    """
    key = xxhash64(*keys)
    num_salts = _SALTS_PER_PARTITION * shuffle_partitions(left.sparkSession)
    hot_keys = _find_hot_keys(left, key, _MAX_SALTED_KEYS)
    if not hot_keys:
        return left.join(right, list(keys), how)
    is_hot = key.isin(hot_keys)
    # Duplicates differ only by position. Sort first so salts are deterministic across task retries.
    sorted_left = left.sortWithinPartitions(when(is_hot, xxhash64(*left.columns)))
    salt = pmod(monotonically_increasing_id(), lit(num_salts)).cast("int")
    salted = sorted_left.withColumn("_salt", when(is_hot, salt).otherwise(0))
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated = right.withColumn("_salt", explode(all_salts))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, key: Column, most: int) -> list[int]:
    """Sample the rows and return up to ``most`` keys above the skew threshold, largest first."""
    fraction = min(_SAMPLES_PER_HOT_KEY / CROWD, 1.0)
    key_counts = (
        rows.select(key.alias("group"))
        .sample(fraction, seed=0)
        .groupBy("group")
        .count()
    )
    top_counts = (
        key_counts.filter(col("count") > CROWD * fraction)
        .orderBy(desc("count"))
        .take(most)
    )
    return [row["group"] for row in top_counts]


def _get_total_and_hot_keys(
    counts: DataFrame, key: Column, most: int
) -> tuple[int, list[int]]:
    """Return the sum of :data:`ROW_COUNT` and up to ``most`` hot keys, largest first."""
    key_counts = (
        counts.select(key.alias("group"), ROW_COUNT)
        .rollup("group")
        .agg(F.sum(ROW_COUNT).alias(ROW_COUNT))
    )
    total_and_hot = key_counts.filter(col("group").isNull() | (col(ROW_COUNT) > CROWD))
    top_counts = dict(total_and_hot.orderBy(desc(ROW_COUNT)).take(most + 1))
    return top_counts.pop(None, 0), list(top_counts)
