"""Point-in-time closes as of each hour, excluding rows and corrections that arrived later.

Each version of a bar is valid for an interval of hours, and each hour resolves to the latest bar
among the intervals containing it. Intervals can span years, so they are not exploded into hours. As
in a segment tree, each is split into a few aligned blocks of ``2 ** level`` hours. Each block keeps
only its latest bar, and each hour is joined to the one block that contains it at each level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from wickline.functions.numbers import finite_or_null
from wickline.functions.times import HOUR, period_index
from wickline.operators.slices import drop_null_series_keys, cumulative_window
from wickline.schema import BAR_ID, CLOSE, MINUTELY, PAIR, RECEIVED, TIME

# Hour indices run from 0 to 2 ** _LEVELS, centred on the epoch, which covers any timestamp.
_LEVELS = 33
_EPOCH_HOUR = 1 << (_LEVELS - 1)


def get_point_in_time_closes(bars: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each pair's latest known close at the end (``as_of``) of every hour that has a bar.

    A bar's known version is its highest revision sent by then, falling back to its highest
    ``bar_id`` received. ``known_time`` and ``known_close`` come from the latest earlier bar whose
    known version has a finite close. ``final_close`` is the close of that bar's final version.
    """
    bars = drop_null_series_keys(bars, MINUTELY)
    blocks_df = _blocks(
        _build_validity_intervals(bars, drop_null_series_keys(revisions, MINUTELY))
    )
    return (
        bars.select(PAIR, _next_hour_index(TIME).alias("hour"))
        .distinct()
        .withColumn("level", explode(sequence(lit(0), lit(_LEVELS - 1))))
        .withColumn("block", _at_level(col("hour")))
        .join(blocks_df, [PAIR, "level", "block"], "left")
        .groupBy(
            PAIR, timestamp_seconds((col("hour") - _EPOCH_HOUR) * HOUR).alias("as_of")
        )
        .agg(F.max("bar").alias("bar"))
        .select(PAIR, "as_of", "bar.*")
    )


def _next_hour_index(timestamp: Column | str) -> Column:
    """Return the index of the first hour boundary strictly after ``timestamp``."""
    return period_index(timestamp, HOUR) + 1 + _EPOCH_HOUR


def _at_level(hour: Column) -> Column:
    return call_function("shiftright", hour, col("level"))


def _build_validity_intervals(bars: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest ``bar`` per pair and validity interval ``[since, until)``, in hours."""

    def select_versions(
        df: DataFrame, arrival_col: str, priority: int, id_col: str, close: Column
    ) -> DataFrame:
        arrival_hour = _next_hour_index(timestamp_micros(unix_micros(arrival_col) - 1))
        fields = (
            lit(priority).alias("rank"),
            col(id_col).alias("number"),
            close.alias("close"),
        )
        valid_from = greatest(arrival_hour, _next_hour_index(TIME))
        return df.select(
            PAIR, TIME, valid_from.alias("since"), struct(*fields).alias("version")
        )

    revised_close = when(~col("withdrawn").eqNullSafe(True), finite_or_null(CLOSE))
    bar_window = Window.partitionBy(PAIR, TIME)
    version_window = bar_window.orderBy("since")
    bar = struct(
        col(TIME).alias("known_time"),
        F.max("version")
        .over(cumulative_window(version_window))["close"]
        .alias("known_close"),
        F.max("version").over(bar_window)["close"].alias("final_close"),
    )
    return (
        select_versions(bars, RECEIVED, 0, BAR_ID, finite_or_null(CLOSE))
        .union(select_versions(revisions, "sent_at", 1, "revision_id", revised_close))
        .groupBy(PAIR, TIME, "since")
        .agg(F.max("version").alias("version"))
        .withColumns(
            {"bar": bar, "until": lead("since", 1, 1 << _LEVELS).over(version_window)}
        )
        .filter(col("bar.known_close").isNotNull())
        .groupBy(PAIR, "since", "until")
        .agg(F.max("bar").alias("bar"))
    )


def _blocks(intervals_df: DataFrame) -> DataFrame:
    """Split intervals into segment tree blocks and keep the latest bar per pair and block.

    At each level, an interval emits the unpaired blocks at its ends; higher levels cover the rest.
    """
    start = _at_level(col("since") - 1) + 1
    end = _at_level(col("until"))
    boundary_blocks = array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
    return (
        intervals_df.withColumn("level", explode(sequence(lit(0), lit(_LEVELS - 1))))
        .filter(start < end)
        .withColumn("block", explode(boundary_blocks))
        .filter(col("block").isNotNull())
        .groupBy(PAIR, "level", "block")
        .agg(F.max("bar").alias("bar"))
    )
