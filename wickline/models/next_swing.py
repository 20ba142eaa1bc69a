"""Forecast the size of the next hour's price swing.

Swings show volatility clustering and intraday seasonality, so the log of the next swing is
regressed on its rolling means over several horizons (after Corsi, 2009) and on the hour of day.
Values are normalized by each pair's three-day baseline, so one model covers all volatility levels.
The log scale limits the effect of outlier quotes and targets the median, as suits absolute error.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, cos, exp, least, lit, log, sin

from wickline.cluster import materialize
from wickline.functions.times import HOUR, instant, add_seconds, utc_hour
from wickline.operators.slices import cut, slice_window, unslice
from wickline.operators.swings import sound_swings
from wickline.schema import CUTOFF, HOURLY, PAIR, TIME

_BASELINE_HOURS = 72
_RECENT_HOURS = (1, 5, 23)
_DAILY_HARMONICS = (1, 2, 3)
# Minimal regularization to keep the fit well defined with very few examples.
_RIDGE_PENALTY = 1e-3


def forecast_swings(hourly: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Train on bars through the cutoff, and predict the next swing for each bar at or after it.

    Returns the bars followed by another an hour later, with the actual ``next_swing``, the
    ``baseline_swing`` (the trailing three-day mean) and the ``predicted_swing``.
    """
    examples = materialize(_build_examples(hourly))
    features = _feature_columns()
    train_df = examples.filter(add_seconds(TIME, HOUR) <= instant(cutoff)).select(
        (log("next_swing") - col("_level")).alias("label"),
        *[value.alias(name) for name, value in features.items()],
    )
    prediction = exp(col("_level") + _fit_ridge_regression(train_df.dropna(), features))
    return examples.filter(col(TIME) >= instant(cutoff)).select(
        PAIR,
        TIME,
        "next_swing",
        "baseline_swing",
        # A quote that is flat for two bars has a null recent log swing; treat it as stale.
        least(coalesce(prediction, lit(0.0)), lit(1.0)).alias("predicted_swing"),
    )


def _build_examples(hourly: DataFrame) -> DataFrame:
    window = slice_window(HOURLY)
    log_swing = log("swing")

    def rolling_mean(value: Column, hours: int) -> Column:
        return avg(value).over(window.rangeBetween(-hours * HOUR, 0))

    columns = {
        "next_swing": F.max("swing").over(window.rangeBetween(HOUR, HOUR)),
        "baseline_swing": rolling_mean(col("swing"), _BASELINE_HOURS),
        "_level": rolling_mean(log_swing, _BASELINE_HOURS),
        **{
            f"_recent_{hours}": rolling_mean(log_swing, hours)
            for hours in _RECENT_HOURS
        },
    }
    sliced_df = cut(sound_swings(hourly, HOURLY), HOURLY, _BASELINE_HOURS * HOUR, HOUR)
    return unslice(sliced_df.withColumns(columns)).filter(col("next_swing").isNotNull())


def _feature_columns() -> dict[str, Column]:
    features = {
        f"recent_{h}": col(f"_recent_{h}") - col("_level") for h in _RECENT_HOURS
    }
    for harmonic in _DAILY_HARMONICS:
        angle = utc_hour(TIME) * (harmonic * math.tau / 24)
        features |= {f"sin_{harmonic}": sin(angle), f"cos_{harmonic}": cos(angle)}
    return features


def _fit_ridge_regression(train_df: DataFrame, features: dict[str, Column]) -> Column:
    """Fit a ridge regression and return its prediction expression, or zero for empty input."""
    if train_df.isEmpty():
        return lit(0.0)
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(assembled)
    terms = (
        value * float(slope)
        for value, slope in zip(features.values(), model.coefficients)
    )
    return sum(terms, lit(model.intercept))
