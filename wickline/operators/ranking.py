"""Global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wickline.cluster import materialize, shuffle_partitions
from wickline.operators.slices import (
    IS_OVERLAP,
    SLICE,
    assign_slices,
    slice_window,
    drop_overlap_rows,
    cumulative_window,
)
from wickline.schema import Series


def top(
    rows: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in a leading int column.

    Each task keeps only its local top ``n``, which avoids a full sort.
    """
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort all rows and number them consecutively from 1 in a leading bigint column.

    Rows are range-partitioned and sorted, then each partition's numbers are offset by the row count
    of the preceding partitions. The source partition ID is the last sort key, so a large group of
    identical rows can be split across ranges. The sorted rows are materialized because range bounds
    are resampled on every evaluation.
    """
    sorted_df = materialize(
        rows.withColumn("_part", spark_partition_id())
        .orderBy(*order_by, "_part")
        .withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # The window and broadcast below handle one row per shuffle partition, regardless of data size.
    partition_stats = sorted_df.groupBy("_part").agg(
        count("*").alias("_rows"), F.max("_id").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(cumulative_window(Window.orderBy("_part")))
    offsets = partition_stats.select(
        "_part", (cumulative_count - col("_last")).alias("_shift")
    )
    joined_df = sorted_df.join(broadcast(offsets), "_part")
    return joined_df.select(
        (col("_id") + col("_shift")).alias(output_col), *rows.columns
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows. The ordering must have no ties."""
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumn("_part", spark_partition_id())
    )
    # The first window and the broadcast handle one row per shuffle partition at any data size.
    partition_totals = sorted_df.groupBy("_part").agg(F.sum(value_col).alias("_total"))
    offset = F.sum("_total").over(cumulative_window(Window.orderBy("_part"))) - col(
        "_total"
    )
    local_sum = F.sum(value_col).over(
        cumulative_window(Window.partitionBy("_part").orderBy(*order_by))
    )
    return (
        sorted_df.join(
            broadcast(partition_totals.select("_part", offset.alias(output_col))),
            "_part",
        )
        .withColumn(output_col, col(output_col) + local_sum - col(value_col))
        .drop("_part")
    )


def slice_with_row_numbers(
    rows: DataFrame, series: Series, lookback: int, output_col: str
) -> DataFrame:
    """Split rows into range-partitioned slices and number them in series and time order.

    Slice sizes are computed from the key columns alone. Each slice's starting offset is then
    unioned in as one extra row before repartitioning, so the table is shuffled only once.
    """
    slice_keys = [*series.keys, SLICE]
    sliced = assign_slices(rows, series, lookback)
    slice_sizes = (
        drop_overlap_rows(sliced).groupBy(*slice_keys).agg(count("*").alias("_rows"))
    )
    offsets = with_exclusive_prefix_sum(
        slice_sizes, slice_keys, "_rows", "_ahead"
    ).drop("_rows")
    # The offset row has a null timestamp, so it sorts first.
    increment = coalesce("_ahead", (~col(IS_OVERLAP)).cast("long"))
    return (
        sliced.unionByName(offsets, allowMissingColumns=True)
        .repartitionByRange(shuffle_partitions(rows.sparkSession), *slice_keys)
        .withColumn(
            output_col, F.sum(increment).over(cumulative_window(slice_window(series)))
        )
        .filter(col("_ahead").isNull())
        .drop("_ahead")
    )
