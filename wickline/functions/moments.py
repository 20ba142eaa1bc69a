"""Mergeable summary statistics: count, mean and variance.

A summary is a struct of ``n``, ``mean`` and ``m2``, the sum of squared deviations from the mean.
Numerical stability matters: a pegged pair varies in its eighth digit, and a constant quote must have
exactly zero variance. To avoid catastrophic cancellation, all arithmetic uses offsets from an
``origin``, which is one of the input values, and sums of squares are never subtracted.

Columns are passed by name. Window frames must be expanding (starting at the partition's first row),
because the partition's first non-null value is used as the origin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    struct,
    try_divide,
)


def _summary_sql(n: str, origin: str, offset: str, m2: str) -> str:
    mean_fields = (
        f"double({origin}) AS origin, {offset} AS offset, {origin} + {offset} AS mean"
    )
    return f"struct(bigint({n}) AS n, {mean_fields}, double({m2}) AS m2)"


def summarize_by_group(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return one summary of non-null values per group, pre-aggregating duplicates into counts."""
    group_window = Window.partitionBy(*keys)
    n = col("_n")
    offset = col(value).cast("double") - col("_origin")
    return (
        rows.groupBy(*keys, value)
        .agg(count(value).alias("_n"))
        .withColumn("_origin", F.min(value).over(group_window))
        .withColumn(
            "_offset",
            try_divide(
                F.sum(n * offset).over(group_window), F.sum(n).over(group_window)
            ),
        )
        .withColumn("_m2", n * (offset - col("_offset")) ** 2)
        .groupBy(*keys)
        .agg(
            expr(
                _summary_sql("sum(_n)", "min(_origin)", "min(_offset)", "sum(_m2)")
            ).alias(name)
        )
    )


def summary_agg(value: str) -> Column:
    """Return a single-pass summary aggregate, suitable for values that differ in their leading digits."""
    n, origin = f"count({value})", f"min({value})"
    offset = f"if(max({value}) = {origin}, 0, avg({value}) - {origin})"
    return expr(_summary_sql(n, origin, offset, f"coalesce(var_pop({value}) * {n}, 0)"))


def _centre_value(value: str, frame: WindowSpec) -> Column:
    origin = (
        first(value, ignorenulls=True).over(_cumulative_window(frame, 0)).cast("double")
    )
    return struct(origin.alias("origin"), col(value).alias("value"))


def _value_statistics(centred: str, frame: WindowSpec) -> Column:
    offset = f"{centred}.value - {centred}.origin"
    return _aggregate_over_window(
        frame,
        n=f"count({centred}.value)",
        origin=f"max({centred}.origin)",
        offset=f"avg({offset})",
        variance=f"var_pop({offset})",
    )


def _summary_from_statistics(each: str, _: WindowSpec) -> Column:
    m2 = f"{each}.variance * {each}.n"
    return expr(_summary_sql(f"{each}.n", f"{each}.origin", f"{each}.offset", m2))


def _centre_summary(summary: str, frame: WindowSpec) -> Column:
    current = col(summary)
    origin = first(current["origin"], ignorenulls=True).over(
        _cumulative_window(frame, 0)
    )
    offset = current["origin"] - origin + current["offset"]
    return current.withField("offset", offset).withField("origin", origin)


def _with_m2_increment(centred: str, frame: WindowSpec) -> Column:
    """Replace ``m2`` with the row's increment to the cumulative ``m2`` of the preceding rows."""
    current = col(centred)
    preceding = _cumulative_window(frame, -1)
    n = F.sum(current["n"]).over(preceding)
    delta = current["offset"] - try_divide(
        F.sum(current["n"] * current["offset"]).over(preceding), n
    )
    between_m2 = delta**2 * current["n"] * try_divide(n, n + current["n"])
    return current.withField("m2", current["m2"] + coalesce(between_m2, lit(0.0)))


def _summary_sums(grown: str, frame: WindowSpec) -> Column:
    return _aggregate_over_window(
        frame,
        n=f"sum({grown}.n)",
        origin=f"max({grown}.origin)",
        total=f"sum({grown}.n * {grown}.offset)",
        m2=f"sum({grown}.m2)",
    )


def _summary_from_sums(sums: str, _: WindowSpec) -> Column:
    offset = f"try_divide({sums}.total, {sums}.n)"
    return expr(
        _summary_sql(f"coalesce({sums}.n, 0)", f"{sums}.origin", offset, f"{sums}.m2")
    )


# Steps that aggregate a column of values, or of summaries, into a summary over a window frame.
# Each step reads the previous step's output column.
VALUE_WINDOW_STEPS = (_centre_value, _value_statistics, _summary_from_statistics)
SUMMARY_WINDOW_STEPS = (
    _centre_summary,
    _with_m2_increment,
    _summary_sums,
    _summary_from_sums,
)


def merge(left: str, right: str) -> Column:
    """Merge the summaries of two disjoint sets (Chan, Golub and LeVeque, 1983)."""
    n = f"({left}.n + {right}.n)"
    delta = f"(({right}.origin - {left}.origin) + ({right}.offset - {left}.offset))"
    mean_shift = f"{delta} * try_divide({right}.n, {n})"
    m2 = f"{left}.m2 + {right}.m2 + {left}.n * {delta} * {mean_shift}"
    merged = _summary_sql(n, f"{left}.origin", f"({left}.offset + {mean_shift})", m2)
    return expr(f"if({left}.n = 0, {right}, if({right}.n = 0, {left}, {merged}))")


def sample_stddev(summary: str) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return expr(f"sqrt({summary}.m2 / if({summary}.n > 1, {summary}.n - 1, NULL))")


def _cumulative_window(frame: WindowSpec, end_offset: int) -> WindowSpec:
    return frame.rowsBetween(Window.unboundedPreceding, end_offset)


def _aggregate_over_window(frame: WindowSpec, **aggregates: str) -> Column:
    return struct(
        *[expr(sql).over(frame).alias(name) for name, sql in aggregates.items()]
    )
