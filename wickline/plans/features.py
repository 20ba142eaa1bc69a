"""Build forecasting features (1-day and 3-day indicators) from hourly bars, ticks or downloads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from wickline.cluster import materialize
from wickline.functions.prices import finite_values
from wickline.operators import candles
from wickline.operators.indicators import with_indicators
from wickline.operators.ranking import top
from wickline.operators.slices import drop_null_series_keys
from wickline.plans import ingest
from wickline.plans.resolutions import store_resolutions
from wickline.schema import (
    CLEANED_SCHEMA,
    HOURLY,
    MAJOR_PAIRS,
    MINUTELY,
    RESAMPLED_SCHEMA,
    Series,
)
from wickline.sources import tables
from wickline.sources.files import FileSet
from wickline.sources.folders import Folder

HORIZONS = (1, 3)

_HOUR_MINUTES = 60
_PROGRESS = "_progress"


def build_feature_table(hourly: DataFrame, series: Series = HOURLY) -> DataFrame:
    """Return all hourly bars with their indicators, sorted and numbered by pair and time."""
    return with_features(hourly, series, position="row_position")


def preview_features(
    hourly: DataFrame, count: int = 20, series: Series = HOURLY
) -> DataFrame:
    """Return the first ``count`` rows of :func:`build_feature_table`.

    Indicators never look ahead, so these rows are selected first to avoid sorting or processing
    the rest.
    """
    row_keys = drop_null_series_keys(hourly, series).select(*series.instant)
    preview_keys = broadcast(row_keys.orderBy(*series.instant).limit(count))
    preview_bars = materialize(
        hourly.join(preview_keys, series.instant, "left_semi").select(*hourly.columns)
    )
    preview = top(
        with_features(preview_bars, series), series.instant, count, "row_position"
    )
    return preview.withColumn("row_position", col("row_position").cast("long"))


def features_from_ticks(ticks: DataFrame, price: str, series: Series) -> DataFrame:
    """Aggregate ticks into minute bars, resample to hourly bars and add the indicators."""
    minutely_series = Series(series.keys, series.time, MINUTELY.step, unique=True)
    minute_bars = candles.minute_bars_from_ticks(ticks, price, series)
    hourly = candles.resample(minute_bars, _HOUR_MINUTES, minutely_series)
    return with_features(
        hourly, Series(series.keys, series.time, HOURLY.step, unique=True)
    )


def features_from_landing(
    spark: SparkSession,
    landing: str | FileSet,
    staging: str,
    root: str,
    pairs: Sequence[str] = MAJOR_PAIRS,
) -> DataFrame:
    """Stage raw downloads, clean them, write hourly bars and add the indicators.

    Each step reads the previous step's stored output and overwrites its own. If the last run under
    ``root`` was interrupted, this call resumes from its first incomplete step; otherwise it starts
    a new run.
    """

    def resample() -> None:
        cleaned_bars = tables.read_bars(
            spark, root, tables.CLEANED_TABLE, CLEANED_SCHEMA
        )
        store_resolutions(cleaned_bars, root, [_HOUR_MINUTES], MINUTELY)

    _run_resumably(
        Folder(spark, f"{root}/{_PROGRESS}"),
        staged=lambda: ingest.stage(spark, landing, staging, pairs),
        cleaned=lambda: ingest.clean_staging(spark, staging, root),
        resampled=resample,
    )
    hourly = tables.read_bars(
        spark, root, tables.resolution_table_name(_HOUR_MINUTES), RESAMPLED_SCHEMA
    )
    return with_features(hourly, HOURLY.deduplicated())


def with_features(
    hourly: DataFrame, series: Series, position: str | None = None
) -> DataFrame:
    """Replace NaN and infinite values in hourly bars with null, then add the indicators."""
    return with_indicators(
        hourly.withColumns(finite_values()), HORIZONS, series, position=position
    )


def _run_resumably(marker_folder: Folder, **steps: Callable[[], object]) -> None:
    """Run the current run's incomplete steps, writing a completion marker after each."""
    markers = marker_folder.names()
    last_step = list(steps)[-1]
    run_number = sum(marker.endswith(f".{last_step}") for marker in markers) + 1
    for name, step in steps.items():
        marker = f"run-{run_number}.{name}"
        if marker not in markers:
            step()
            marker_folder.mark(marker)
