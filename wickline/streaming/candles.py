"""Resample a stream of minute bars into bars labelled by their end time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from wickline.cluster import held
from wickline.functions.times import HOUR, arrived_late
from wickline.operators import candles
from wickline.operators.nearby import build_timestamp_filter
from wickline.schema import BAR_COLUMNS, DELIVERED_SCHEMA, PAIR, RESAMPLED_SCHEMA, TIME
from wickline.sources.versioned import VersionedTable
from wickline.streaming.job import StreamJob, foreach_batch_writer

_PRICE_POINT_SCHEMA = "struct<second: bigint, tie_break: bigint, price: float>"


class LiveCandles(StreamJob):
    """Incrementally maintains the output of :func:`wickline.operators.candles.resample`.

    Rows with a null event time, or received more than ``allowed_lateness_seconds`` after it, are
    quarantined. This check depends only on the row itself. Each batch's partial bars are merged
    into the stored bars, so the result is independent of arrival order, batch size and restarts.
    """

    schema = DELIVERED_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        minutes: int = 15,
        allowed_lateness_seconds: int = 2 * HOUR,
    ):
        super().__init__(spark, folder)
        self._seconds = candles.resolution_seconds(minutes)
        self._allowed = allowed_lateness_seconds
        bars_schema = f"{RESAMPLED_SCHEMA}, _first {_PRICE_POINT_SCHEMA}, _last {_PRICE_POINT_SCHEMA}"
        self.bars = VersionedTable(spark, f"{folder}/bars", bars_schema, [PAIR, TIME])

    def outputs(self, rows: DataFrame) -> dict[str, DataStreamWriter]:
        should_quarantine = coalesce(arrived_late(self._allowed), lit(True))
        bar_end = explode(candles.bar_ends(TIME, self._seconds))
        partial_bars = candles.as_partial_bars(
            rows.filter(~should_quarantine)
        ).withColumn(TIME, bar_end)
        quarantine_writer = rows.filter(should_quarantine).writeStream.format("parquet")
        return {
            "bars": foreach_batch_writer(partial_bars, self._store),
            "set_aside": quarantine_writer.option("path", f"{self.folder}/set_aside"),
        }

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with held(_merged(batch)) as incoming:
            existing = build_timestamp_filter(incoming)(
                self.bars.read(as_of=batch_id - 1)
            )
            self.bars.commit(_merged(incoming.unionByName(existing)), batch_id)

    def result(self) -> DataFrame:
        is_closed = col("_last.second") == unix_seconds(TIME)
        return self.bars.read().filter(is_closed).select(*BAR_COLUMNS)

    def set_aside(self) -> DataFrame:
        """Return the rows quarantined for arriving late or having a null event time."""
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/set_aside")


def _merged(partial_bars: DataFrame) -> DataFrame:
    boundary_aggs = F.min("_first").alias("_first"), F.max("_last").alias("_last")
    return partial_bars.groupBy(PAIR, TIME).agg(
        *candles.ohlcv_merge_aggregates(), *boundary_aggs
    )
