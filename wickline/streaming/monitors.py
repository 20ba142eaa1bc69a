"""Streaming jobs that monitor the market and the data feed without dropping late rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    element_at,
    every,
    get,
    inline,
    lit,
    sort_array,
    struct,
    try_element_at,
)
from pyspark.sql.streaming import DataStreamWriter

from wickline.cluster import broadcast_if_small, held
from wickline.functions.arrays import peak_positions
from wickline.functions.numbers import finite_or_null
from wickline.functions.prices import swing
from wickline.functions.times import add_seconds, to_seconds
from wickline.operators.indicators import indicator_names, with_indicators
from wickline.operators.instants import deduplicate_by_timestamp
from wickline.operators.nearby import within_reach_of
from wickline.operators.peaks import DIP, PEAK, oriented_price
from wickline.operators.ranking import top
from wickline.operators.sessions import (
    FIRST,
    LAST,
    merge_sessions,
    build_partial_sessions,
)
from wickline.operators.slices import with_lookback
from wickline.operators.swings import TOP_COUNT, after
from wickline.schema import (
    CLOSE,
    CUTOFF,
    DELIVERED_SCHEMA,
    HOURLY,
    MINUTELY,
    OPEN,
    PAIR,
    RECEIVED,
    RESAMPLED_SCHEMA,
    TIME,
    Series,
)
from wickline.sources.versioned import VersionedTable
from wickline.streaming.job import StreamJob, foreach_batch_writer


class LiveIndicators(StreamJob):
    """Maintains indicators for deduplicated hourly bars, recomputing windows with late data."""

    schema = RESAMPLED_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, days: int = 1):
        super().__init__(spark, folder)
        self._days = days
        indicator_ddl = ", ".join(f"{name} double" for name in indicator_names([days]))
        ddl = f"{PAIR} string, {TIME} timestamp, {CLOSE} float, {indicator_ddl}"
        self.table = VersionedTable(
            spark, f"{folder}/indicators", ddl, HOURLY.instant, HOURLY
        )

    def outputs(self, rows: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "indicators": foreach_batch_writer(
                rows.select(PAIR, TIME, CLOSE), self._store
            )
        }

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        lookback = to_seconds(self._days, "days")
        stored = within_reach_of(
            self.table.read(as_of=batch_id - 1), batch, lookback, lookback
        )
        bars = (
            batch.withColumn("_new", lit(True))
            .union(stored.select(PAIR, TIME, CLOSE, lit(False)))
            .groupBy(PAIR, TIME)
            .agg(F.max(CLOSE).alias(CLOSE), every("_new").alias("_new"))
        )
        flagged = with_lookback(
            bars,
            self._days,
            "days",
            lambda window: {"_affected": F.max("_new").over(window)},
        )
        recomputed = with_indicators(flagged, [self._days], HOURLY.deduplicated())
        self.table.commit(recomputed.filter("_affected"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop(CLOSE)


class LiveTopSwings(StreamJob):
    """Publishes the running top N minutes by swing after the cutoff, once per micro-batch.

    Rows are deduplicated by pair and minute, keeping the largest swing. New swings can only push
    existing entries down the ranking, so the previous top N is the only state required.
    """

    schema = DELIVERED_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cutoff: datetime = CUTOFF,
        count: int = TOP_COUNT,
    ):
        super().__init__(spark, folder)
        self._cutoff, self._count = cutoff, count
        ddl = f"swing_rank int, {PAIR} string, {TIME} timestamp, swing double"
        self.lists = VersionedTable(spark, f"{folder}/lists", ddl)

    def outputs(self, rows: DataFrame) -> dict[str, DataStreamWriter]:
        swings = after(rows, self._cutoff).select(PAIR, TIME, swing().alias("swing"))
        return {
            "lists": foreach_batch_writer(
                swings.filter(col("swing").isNotNull()), self._store
            )
        }

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        prev_top = self.lists.changes(batch_id - 1)
        if (
            nth_row := prev_top.filter(col("swing_rank") == self._count)
            .select("swing")
            .first()
        ):
            batch = batch.filter(col("swing") >= nth_row["swing"])
        candidates = batch.unionByName(prev_top.drop("swing_rank"))
        deduplicated = deduplicate_by_timestamp(candidates, MINUTELY, "swing")
        ranked = top(
            deduplicated, [desc("swing"), PAIR, TIME], self._count, "swing_rank"
        )
        self.lists.commit(ranked, batch_id)

    def result(self) -> DataFrame:
        return self.lists.changes(self.lists.latest_version())


class LiveSessions(StreamJob):
    """Maintains gap-based sessions per pair. A late row may extend a session or merge two.

    Spark finalizes session windows once the watermark passes, so each micro-batch is instead
    merged with the stored sessions that fall within the session gap.
    """

    schema = DELIVERED_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 15):
        super().__init__(spark, folder)
        self._gap = max(to_seconds(gap_minutes, "minutes"), 1)
        series = Series(time=FIRST, step=self._gap)
        times = f"{FIRST} timestamp, {LAST} timestamp"
        counts = "row_count bigint, late_rows bigint"
        self.sessions = VersionedTable(
            spark,
            f"{folder}/sessions",
            f"{PAIR} string, {times}, {counts}",
            series.instant,
            series,
        )

    def outputs(self, rows: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "sessions": foreach_batch_writer(
                rows.select(PAIR, TIME, RECEIVED), self._store
            )
        }

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.sessions.read(as_of=batch_id - 1)
        candidates = within_reach_of(
            stored, batch, self._gap, self._gap, first=FIRST, last=LAST
        )
        incoming = build_partial_sessions(batch, self._gap).withColumn("_new", lit(1))
        combined = incoming.unionByName(candidates, allowMissingColumns=True)
        with held(merge_sessions(combined, self._gap)) as merged:
            superseded = candidates.join(merged, [PAIR, FIRST], "left_anti")
            self.sessions.commit(
                merged.filter(col("_new") > 0), batch_id, removed=superseded
            )

    def result(self) -> DataFrame:
        return self.sessions.read()


class LiveLevels(StreamJob):
    """Maintains each pair's latest close and its most recent peak and dip in the lookback window.

    The only state is the window's deduplicated bars, stored as an array in each pair's row.
    """

    schema = RESAMPLED_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, days: int = 28):
        super().__init__(spark, folder)
        self._span = to_seconds(days, "days")
        level_ddl = ", ".join(
            f"{kind}_time timestamp, {kind}_price float" for kind in (PEAK, DIP)
        )
        bar_ddl = (
            f"struct<{TIME}: timestamp, {CLOSE}: float, {PEAK}: float, {DIP}: float>"
        )
        ddl = f"{PAIR} string, {TIME} timestamp, {CLOSE} float, {level_ddl}, _bars array<{bar_ddl}>"
        self.board = VersionedTable(spark, f"{folder}/board", ddl, [PAIR], HOURLY)

    def outputs(self, rows: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "board": foreach_batch_writer(
                rows.select(PAIR, TIME, OPEN, CLOSE), self._store
            )
        }

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        oriented_prices = [oriented_price(kind).alias(kind) for kind in (PEAK, DIP)]
        stored = (
            self.board.read(as_of=batch_id - 1)
            .join(batch.select(PAIR).distinct(), PAIR, "left_semi")
            .select(PAIR, inline("_bars"))
        )
        incoming = batch.select(
            PAIR, TIME, finite_or_null(CLOSE).alias(CLOSE), *oriented_prices
        )
        bars = incoming.unionByName(stored)
        cutoffs = bars.groupBy(PAIR).agg(
            add_seconds(F.max(TIME), -self._span).alias("_oldest")
        )
        recent = bars.join(broadcast_if_small(cutoffs), PAIR).filter(
            col(TIME) >= col("_oldest")
        )
        levels = (
            deduplicate_by_timestamp(recent, HOURLY, CLOSE, PEAK, DIP)
            .groupBy(PAIR)
            .agg(
                sort_array(collect_list(struct(TIME, CLOSE, PEAK, DIP))).alias("_bars")
            )
            .withColumns(
                {name: element_at("_bars", -1)[name] for name in (TIME, CLOSE)}
            )
            .withColumn("_priced", F.filter("_bars", lambda bar: bar[PEAK].isNotNull()))
            .withColumns(_last_level_columns(PEAK) | _last_level_columns(DIP))
        )
        self.board.commit(levels, batch_id)

    def result(self) -> DataFrame:
        return self.board.read().drop("_bars")


def _last_level_columns(kind: str) -> dict[str, Column]:
    position = try_element_at(peak_positions(f"_priced.{kind}"), lit(-1))
    bar = get("_priced", position)
    return {
        f"{kind}_time": bar[TIME],
        f"{kind}_price": bar[kind] if kind == PEAK else -bar[kind],
    }
