"""Peak and dip detection over the full history, listing each level once with its time and price.

A peak is a run of equal candle body tops with a lower one on both sides. A dip is the inverse, using
body bottoms. Rows are deduplicated and time gaps are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from wickline.cluster import materialize
from wickline.functions.numbers import finite_or_null
from wickline.functions.prices import body_top
from wickline.operators.crossings import BACKWARD, FORWARD, with_first_crossing
from wickline.operators.instants import deduplicate_by_timestamp
from wickline.operators.peaks import DIP, PEAK, oriented_price
from wickline.operators.runs import find_equal_runs
from wickline.schema import CLOSE, HOURLY, OPEN, Series

KIND = "level_kind"


def turning_points(bars: DataFrame, series: Series = HOURLY) -> DataFrame:
    """Return every peak and dip with its ``plateau_size`` in bars and its ``prominence``.

    A peak's base on each side is the lowest body top before a higher peak or the end of the
    history. Its prominence is its height above the higher of the two bases.
    """
    mirrored_df, mirrored_series = _mirror_series(bars, series)
    probes_df = _find_levels(mirrored_df, mirrored_series).withColumn(
        "direction", explode(lit([FORWARD, BACKWARD]))
    )
    return (
        with_first_crossing(probes_df, mirrored_df, mirrored_series, "level")
        .groupBy(*mirrored_series.instant, "bar_count")
        .agg(
            F.max("level").alias("level"), F.max("lowest_between").alias("_higher_base")
        )
        .select(
            *_level_columns(mirrored_series),
            col("bar_count").cast("int").alias("plateau_size"),
            (col("level") - col("_higher_base")).alias("prominence"),
        )
    )


def level_breakouts(bars: DataFrame, series: Series = HOURLY) -> DataFrame:
    """Return every level with the first later close strictly beyond it, or nulls if unbroken."""
    mirrored_df, mirrored_series = _mirror_series(bars, series)
    probes_df = _find_levels(mirrored_df, mirrored_series).withColumn(
        "direction", lit(FORWARD)
    )
    return with_first_crossing(probes_df, mirrored_df, mirrored_series, CLOSE).select(
        *_level_columns(mirrored_series),
        col("crossing_time").alias("break_time"),
        _restore_price_sign("crossing_value")
        .cast(bars.schema[CLOSE].dataType)
        .alias("break_close"),
    )


def _mirror_series(bars: DataFrame, series: Series) -> tuple[DataFrame, Series]:
    """Add a copy of each series with negated prices, so that dips can be detected as peaks."""
    deduplicated_df = deduplicate_by_timestamp(bars, series, OPEN, CLOSE).filter(
        body_top().isNotNull()
    )
    kind_structs = [
        struct(
            lit(kind).alias(KIND),
            oriented_price(kind).alias("level"),
            close.alias(CLOSE),
        )
        for kind, close in (
            (PEAK, finite_or_null(CLOSE)),
            (DIP, -finite_or_null(CLOSE)),
        )
    ]
    mirrored_df = materialize(deduplicated_df).select(
        *series.instant, inline(array(*kind_structs))
    )
    return mirrored_df, series.deduplicated().split_by(KIND)


def _find_levels(mirrored_df: DataFrame, mirrored_series: Series) -> DataFrame:
    level = col("level")
    is_peak = (col("value_before") < level) & (col("value_after") < level)
    return find_equal_runs(mirrored_df, mirrored_series, "level", is_peak).select(
        *mirrored_series.keys,
        col("run_middle").alias(mirrored_series.time),
        level,
        "bar_count",
    )


def _restore_price_sign(price_col: str) -> Column:
    return when(col(KIND) == DIP, -col(price_col)).otherwise(col(price_col))


def _level_columns(mirrored_series: Series) -> list[Column | str]:
    level_time = col(mirrored_series.time).alias("level_time")
    return [
        *mirrored_series.keys,
        level_time,
        _restore_price_sign("level").alias("level_price"),
    ]
