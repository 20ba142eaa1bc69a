"""Select the candle resolution that best forecasts the swing of a future minute bar."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    regr_slope,
    sqrt,
    when,
)

from wickline.cluster import materialize, run_concurrently
from wickline.functions.prices import has_valid_range, swing
from wickline.functions.times import MINUTE, instant, add_seconds
from wickline.models.stages import CandleBuilder, Stage
from wickline.operators.candles import RESOLUTIONS
from wickline.operators.instants import deduplicate_by_timestamp
from wickline.operators.slices import with_shifted
from wickline.schema import CUTOFF, DELIVERED, MINUTELY, TIME, VALUES

_TRIALS_SCHEMA = (
    "resolution_minutes int, train_rows long, test_rows long, intercept double, slope double, "
    "test_rmse double, is_best boolean"
)


class SwingRegressionModel(Model, Stage):
    """Adds ``predicted_swing`` as a linear function of each candle's swing."""

    intercept = Param(
        Params._dummy(), "intercept", "forecast at no swing", TypeConverters.toFloat
    )
    slope = Param(
        Params._dummy(), "slope", "forecast per unit of swing", TypeConverters.toFloat
    )

    def __init__(self, intercept: float = 0.0, slope: float = 0.0):
        super().__init__()
        self._set(intercept=intercept, slope=slope)

    def getLine(self) -> tuple[float, float]:
        """Return the intercept and slope."""
        return self.getOrDefault(self.intercept), self.getOrDefault(self.slope)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        intercept, slope = self.getLine()
        return dataset.withColumn("predicted_swing", intercept + slope * swing())


class SwingRegression(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a least-squares regression of ``target_swing`` on candle swing over ``is_training`` rows."""

    def _fit(self, dataset: DataFrame) -> SwingRegressionModel:
        slope = coalesce(regr_slope("target_swing", swing()), lit(0.0))
        intercept = avg("target_swing") - slope * avg(swing())
        return SwingRegressionModel(
            *dataset.filter("is_training").agg(intercept, slope).first()
        )


class TuningResult(NamedTuple):
    """Trial metrics per resolution and the best fitted pipeline, or ``None`` if no trials ran."""

    trials: DataFrame
    best: PipelineModel | None


def build_swing_examples(
    bars: DataFrame, minutes_ahead: int = 15, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Add the future ``target_swing`` and an ``is_training`` flag to each valid, deduplicated bar.

    Both are null if the target bar is missing. These rows are kept because candles still need them.
    """
    horizon_seconds = minutes_ahead * MINUTE
    deduplicated = deduplicate_by_timestamp(
        bars.filter(has_valid_range()), DELIVERED, *VALUES
    )
    is_training = when(
        col("target_swing").isNotNull(),
        add_seconds(TIME, horizon_seconds) <= instant(cutoff),
    )
    with_target = with_shifted(
        deduplicated, "target_swing", swing(), horizon_seconds, MINUTELY
    )
    return with_target.withColumn("is_training", is_training)


def tune_resolution(
    examples: DataFrame, resolutions: Sequence[int] = RESOLUTIONS
) -> TuningResult:
    """Fit a candle and :class:`SwingRegression` pipeline per resolution and score it on test rows.

    Selects the lowest RMSE, breaking ties by the finest resolution. No trials run if either the
    training set or the test set is empty.
    """
    spark, examples = examples.sparkSession, materialize(examples)
    is_test = ~col("is_training")
    split_sizes = examples.agg(count_if("is_training"), count_if(is_test)).first()
    if not all(split_sizes):
        return TuningResult(spark.createDataFrame([], _TRIALS_SCHEMA), None)
    candle_builder = CandleBuilder()
    pipeline = Pipeline(stages=[candle_builder, SwingRegression()])
    rmse_expr = sqrt(avg((col("predicted_swing") - col("target_swing")) ** 2))

    def run_trial(minutes: int) -> tuple[float, int, PipelineModel]:
        model = pipeline.fit(examples, {candle_builder.resolutionMinutes: minutes})
        return (
            model.transform(examples).filter(is_test).agg(rmse_expr).first()[0],
            minutes,
            model,
        )

    ranked_trials = sorted(
        run_concurrently(
            spark, *[partial(run_trial, minutes) for minutes in set(resolutions)]
        )
    )
    best_model = ranked_trials[0][-1]
    rows = [
        (minutes, *split_sizes, *model.stages[-1].getLine(), rmse, model is best_model)
        for rmse, minutes, model in ranked_trials
    ]
    return TuningResult(spark.createDataFrame(sorted(rows), _TRIALS_SCHEMA), best_model)
