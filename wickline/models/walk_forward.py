"""Compare lookbacks by walk-forward validation, refitting a regression monthly on all prior months.

Both the least-squares fit and its monthly test error can be derived from means and co-moments. The
examples are therefore aggregated once, by month, and every refit uses only those summary rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from wickline.functions.numbers import safe_divide
from wickline.functions.times import HOUR, to_seconds, utc_date
from wickline.operators.instants import select_positive_closes
from wickline.operators.slices import before, cut, slice_window, unslice
from wickline.operators.trailing import ROLLING_SUM, TrailingAggregate, with_trailing
from wickline.schema import CLOSE, HOURLY, TIME


def walk_forward_errors(
    hourly: DataFrame, lookbacks: Sequence[int] = (1, 3, 28), min_train_rows: int = 30
) -> DataFrame:
    """Compute the RMSE per lookback (in days) and UTC month of a regression fitted on prior months.

    The model predicts the next hour's return from the moving average's relative deviation from the
    close, pooled over all pairs. ``naive_rmse`` is the error of a baseline that predicts no change.
    """
    monthly_stats = (
        _build_examples(hourly, lookbacks)
        .groupBy("lookback_days", trunc(utc_date(TIME), "month").alias("test_month"))
        .agg(
            count("*").alias("test_rows"),
            avg("x").alias("x"),
            avg("y").alias("y"),
            regr_sxx("y", "x").alias("xx"),
            regr_sxy("y", "x").alias("xy"),
            regr_syy("y", "x").alias("yy"),
            F.min("x").alias("lowest_x"),
            F.max("x").alias("highest_x"),
        )
    )
    train_window = before(Window.partitionBy("lookback_days").orderBy("test_month"))
    n, x, y, xx, xy, yy = map(col, ("test_rows", "x", "y", "xx", "xy", "yy"))

    mean_x = col("mean_x")
    mean_y = col("mean_y")
    slope = col("slope")

    def training_mean(value: Column) -> Column:
        return F.sum(n * value).over(train_window) / F.sum(n).over(train_window)

    def training_comoment_with_x(value: Column, monthly_comoment: Column) -> Column:
        """Derive the weighted co-moment from two unweighted ones, as Spark has no built-in for it."""
        weighted_sxy, count_sxy = (
            regr_sxy(column, x).over(train_window) for column in (n * value, n)
        )
        return (
            F.sum(monthly_comoment).over(train_window)
            + weighted_sxy
            - training_mean(value) * count_sxy
        )

    fitted_slope = try_divide(
        training_comoment_with_x(y, xy), training_comoment_with_x(x, xx)
    )
    has_variance = F.min("lowest_x").over(train_window) < F.max("highest_x").over(
        train_window
    )
    bias = y - mean_y - slope * (x - mean_x)
    residual_variance = greatest(
        (yy - 2 * slope * xy + slope * slope * xx) / n, lit(0.0)
    )
    return (
        monthly_stats.withColumns(
            {"mean_x": training_mean(x), "mean_y": training_mean(y)}
        )
        .withColumn("slope", coalesce(when(has_variance, fitted_slope), lit(0.0)))
        .select(
            "lookback_days",
            "test_month",
            F.sum(n).over(train_window).alias("train_rows"),
            n,
            sqrt(residual_variance + bias * bias).alias("model_rmse"),
            sqrt(yy / n + y * y).alias("naive_rmse"),
        )
        .filter(col("train_rows") >= min_train_rows)
    )


def _build_examples(hourly: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Build feature ``x`` and next-hour return ``y`` for each lookback and bar with a next-hour close."""
    aggregates, features = {}, []
    for days in lookbacks:
        aggregates[f"_sum_{days}"] = TrailingAggregate(
            ROLLING_SUM, CLOSE, to_seconds(days, "days")
        )
        aggregates[f"_bars_{days}"] = TrailingAggregate(
            ROLLING_SUM, "_one", to_seconds(days, "days")
        )
        x = col(f"_sum_{days}") / col(f"_bars_{days}") / col(CLOSE) - 1
        features.append(struct(lit(days).alias("lookback_days"), x.alias("x")))
    next_close = F.max(CLOSE).over(slice_window(HOURLY).rangeBetween(HOUR, HOUR))
    sliced = cut(
        select_positive_closes(hourly), HOURLY, to_seconds(max(lookbacks), "days"), HOUR
    )
    with_target = sliced.withColumns(
        {"_one": lit(1), "y": safe_divide(next_close, CLOSE) - 1}
    )
    return (
        unslice(with_trailing(with_target, HOURLY, aggregates))
        .filter(col("y").isNotNull())
        .select(TIME, "y", inline(array(*features)))
    )
