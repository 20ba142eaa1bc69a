"""Build features and training examples for forecasting the next hourly close."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.cluster import materialize
from wickline.functions.times import HOUR, instant
from wickline.operators.indicators import indicator_names, with_indicators
from wickline.operators.instants import select_positive_closes
from wickline.operators.slices import with_shifted
from wickline.schema import CLOSE, CUTOFF, HOURLY, TIME

HORIZONS = (1, 3)
FEATURE_COLUMNS = indicator_names(HORIZONS)


def build_observations(hourly: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Return deduplicated bars with a positive close and all six indicators, normalized by close.

    ``next_close`` is the close exactly an hour later, if there is one, and ``is_training`` marks
    the bars before the cutoff. Fitting and scoring both read the result, so it is materialized.
    """
    closes = with_shifted(select_positive_closes(hourly), "next_close", CLOSE, HOUR)
    return materialize(
        with_indicators(closes, HORIZONS, HOURLY.deduplicated())
        .filter(col(f"volatility_{min(HORIZONS)}_day").isNotNull())
        .withColumns({name: col(name) / col(CLOSE) for name in FEATURE_COLUMNS})
        .withColumn("is_training", col(TIME) < instant(cutoff))
    )


def examples(observations: DataFrame) -> DataFrame:
    """Return the observations with a non-null ``next_close`` target."""
    return observations.filter(col("next_close").isNotNull())
