"""End-to-end streaming pipeline from minute bars and revisions to hourly bars and forecast features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from wickline.cluster import held
from wickline.functions.times import DAY, HOUR, MINUTE, period_index, add_seconds
from wickline.operators import candles
from wickline.operators.crowding import ROW_COUNT, aggregate_by_time_bucket
from wickline.operators.indicators import indicator_names
from wickline.operators.nearby import build_time_range_filter, within_reach_of
from wickline.operators.slices import drop_null_series_keys
from wickline.plans.features import HORIZONS, with_features
from wickline.schema import (
    BAR_ID,
    CLEANED_SCHEMA,
    DELIVERED_SCHEMA,
    HOURLY,
    MINUTELY,
    PAIR,
    RESAMPLED_SCHEMA,
    REVISION_SCHEMA,
    TIME,
    VALUES,
    Series,
)
from wickline.sources.versioned import VersionedTable
from wickline.streaming.job import StreamJob, foreach_batch_writer, read_parquet_stream

# Input subfolders for the two feeds.
BARS, REVISIONS = "bars", "revisions"

_KEY_COLUMNS = [PAIR, TIME]
_MINUTES = MINUTELY.deduplicated()
_HOURS = HOURLY.deduplicated()
_VERSION_COLUMNS = ("revision_id", BAR_ID, "withdrawn", *VALUES)


class LiveFeatures(StreamJob):
    """Incrementally maintains minute, hourly and feature tables that match a full recompute.

    A revision takes precedence over every original bar for its minute, even one that arrives later,
    and late rows are never dropped. Each batch recomputes only the affected hours and the
    indicators whose window frames include those hours.
    """

    schema = f"{CLEANED_SCHEMA}, revision_id bigint, {BAR_ID} bigint, withdrawn boolean"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        indicator_schema = ", ".join(
            f"{name} double" for name in indicator_names(HORIZONS)
        )
        self.minutes = VersionedTable(
            spark, f"{folder}/minutes", self.schema, _KEY_COLUMNS, _MINUTES
        )
        self.hours = VersionedTable(
            spark, f"{folder}/hours", RESAMPLED_SCHEMA, _KEY_COLUMNS, _HOURS
        )
        self.features = VersionedTable(
            spark,
            f"{folder}/features",
            f"{RESAMPLED_SCHEMA}, {indicator_schema}",
            _KEY_COLUMNS,
            _HOURS,
        )

    def read(self, input_path: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the ``bars`` and ``revisions`` subfolders of ``input_path`` as a single stream."""
        bars, revisions = (
            read_parquet_stream(
                self.spark, f"{input_path}/{name}", schema, files_per_batch
            )
            for name, schema in ((BARS, DELIVERED_SCHEMA), (REVISIONS, REVISION_SCHEMA))
        )
        return bars.unionByName(revisions, allowMissingColumns=True).select(
            *_KEY_COLUMNS, *_VERSION_COLUMNS
        )

    def outputs(self, rows: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "features": foreach_batch_writer(
                drop_null_series_keys(rows, MINUTELY), self._store
            )
        }

    def result(self) -> DataFrame:
        return self.features.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with held(_get_affected_hours(batch)) as affected_hours:
            filter_to_affected_hours = partial(
                within_reach_of, rows=affected_hours, lookback=HOUR, lookahead=0
            )
            with held(
                self.minutes.read(batch_id - 1, filter_to_affected_hours)
            ) as existing:
                self._update_minutes(batch, affected_hours, existing, batch_id)
                with held(
                    self._rebuilt_hours(affected_hours, existing, batch_id)
                ) as recomputed:
                    deleted_hours = recomputed.filter(col("_has_bar").isNull())
                    self.hours.commit(
                        recomputed.filter("_has_bar"), batch_id, removed=deleted_hours
                    )
                    self._update_features(affected_hours, deleted_hours, batch_id)

    def _update_minutes(
        self,
        batch: DataFrame,
        affected_hours: DataFrame,
        existing: DataFrame,
        batch_id: int,
    ) -> None:
        incoming = batch.withColumn("_arrived", lit(True))
        versions = incoming.unionByName(existing, allowMissingColumns=True)
        incoming_counts = affected_hours.withColumn(TIME, add_seconds(TIME, -HOUR))
        row_counts = incoming_counts.unionByName(
            existing.select(*_KEY_COLUMNS, lit(1).alias(ROW_COUNT))
        )
        # Incoming rows are counted per hour, so each time bucket must span whole hours.
        current = aggregate_by_time_bucket(
            versions, MINUTELY, _resolve_current_versions, DAY, row_counts
        )
        self.minutes.commit(current, batch_id, clustered=True)

    def _rebuilt_hours(
        self, affected_hours: DataFrame, existing: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return every affected hour with its recomputed bar, if it has one."""
        changed = self.minutes.changes(batch_id)
        unchanged = existing.join(
            changed.filter(build_time_range_filter(existing)), _KEY_COLUMNS, "left_anti"
        )
        minute_bars = changed.unionByName(unchanged).filter(
            ~col("withdrawn").eqNullSafe(True)
        )
        resampled = candles.resample(minute_bars, HOUR // MINUTE, _MINUTES)
        return affected_hours.join(
            resampled.withColumn("_has_bar", lit(True)), _KEY_COLUMNS, "left"
        )

    def _update_features(
        self, affected_hours: DataFrame, deleted_hours: DataFrame, batch_id: int
    ) -> None:
        max_horizon = max(HORIZONS) * DAY
        hourly_bars = self.hours.read(
            batch_id,
            lambda df: within_reach_of(df, affected_hours, max_horizon, max_horizon),
        )
        updated_features = within_reach_of(
            with_features(hourly_bars, _HOURS), affected_hours, 0, max_horizon
        )
        self.features.commit(updated_features, batch_id, removed=deleted_hours)


def _get_affected_hours(batch: DataFrame) -> DataFrame:
    """Return the end time of each affected hourly bar and its count of batch rows before that time."""
    # The earliest row of an hour belongs to every bar that the hour's other rows belong to.
    by_hour = batch.groupBy(PAIR, period_index(TIME, HOUR))
    return (
        by_hour.agg(F.min(TIME).alias("_earliest"), count("*").alias(ROW_COUNT))
        .withColumn(TIME, explode(candles.bar_ends("_earliest", HOUR)))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.sum(
                when(col("_earliest") < col(TIME), col(ROW_COUNT)).otherwise(0)
            ).alias(ROW_COUNT)
        )
    )


def _resolve_current_versions(versions: DataFrame, series: Series) -> DataFrame:
    """Return the highest-precedence version of each minute bar that has an incoming row."""
    # Original bars have a null revision_id, which sorts below that of any revision.
    latest_version = F.max(struct(*_VERSION_COLUMNS)).alias("_winner")
    minute_bars = versions.groupBy(*series.instant).agg(
        latest_version, F.max("_arrived").alias("_arrived")
    )
    return minute_bars.filter("_arrived").select(*_KEY_COLUMNS, "_winner.*")
