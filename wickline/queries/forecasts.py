"""Model queries. Those with a train/test split train on bars before 2021 and test on later ones."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.cluster import new_scratch_path
from wickline.models import (
    direction,
    next_close,
    next_swing,
    policy,
    regimes,
    tuning,
    variance,
    walk_forward,
)
from wickline.models.examples import examples, build_observations
from wickline.schema import CLOSE, PAIR, TIME
from wickline.sources.tables import load, write_report


def forecast_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear forecaster per pair, and predict each next close from 2021 on."""
    examples_df = examples(build_observations(load(spark, data_dir, "hourly_bars")))
    fitted_models = next_close.fit(examples_df.filter("is_training"))
    saved_models = write_report(
        fitted_models, new_scratch_path(spark, "models"), "next_close"
    )
    return (
        next_close.predict(examples_df.filter(~col("is_training")), saved_models)
        .filter(col("predicted_close").isNotNull())
        .select(PAIR, TIME, CLOSE, "next_close", "predicted_close")
    )


def forecast_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload one logistic model, then score each bar's probability of an up move."""
    examples_df = direction.with_direction_label(
        examples(build_observations(load(spark, data_dir, "hourly_bars")))
    )
    model = direction.fit(examples_df.filter("is_training"))
    if model is not None:
        path = new_scratch_path(spark, "direction")
        model.save(path)
        model = PipelineModel.load(path)
    scored_df = direction.score(examples_df, model)
    return scored_df.select(
        PAIR, TIME, "is_training", direction.LABEL, "up_probability"
    )


def walk_forward_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly out-of-sample errors for 1, 3 and 28-day moving-average forecasters."""
    return walk_forward.walk_forward_errors(load(spark, data_dir, "hourly_bars"))


def forecast_next_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next-hour swing sizes from 2021 on."""
    return next_swing.forecast_swings(load(spark, data_dir, "hourly_bars"))


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's fitted conditional variance model and its next-day forecast."""
    return variance.forecast_volatility(load(spark, data_dir, "daily_bars"))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct hourly bar to one of four trend and volatility regimes."""
    return regimes.market_regimes(load(spark, data_dir, "hourly_bars"))


def learn_trading_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a trading policy, then simulate its trades on the held-out bars."""
    hourly_bars = load(spark, data_dir, "hourly_bars")
    daily_bars = load(spark, data_dir, "daily_bars")
    states = policy.compute_market_states(hourly_bars, daily_bars)
    learned_policy = policy.learn_policy(states.filter("is_training"))
    saved_policy = write_report(
        learned_policy, new_scratch_path(spark, "models"), "policy"
    )
    return policy.simulate_trades(states.filter(~col("is_training")), saved_policy)


def tune_candle_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each candle resolution as input to a swing forecast and save the best pipeline."""
    result = tuning.tune_resolution(
        tuning.build_swing_examples(load(spark, data_dir, "minute_bars"))
    )
    if result.best:
        result.best.save(new_scratch_path(spark, "models"))
    return result.trials
