"""Queries that aggregate minute bars into OHLCV candles."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickline.cluster import new_scratch_path
from wickline.models.stages import CandleBuilder
from wickline.operators import candles
from wickline.plans.resolutions import store_resolutions
from wickline.schema import BAR_COLUMNS, BAR_ID
from wickline.sources.tables import load


def resample_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to hourly bars labelled by end time, write them, and return the stored table."""
    bars = load(spark, data_dir, "minute_bars")
    return store_resolutions(bars, new_scratch_path(spark, "tables"), [60])[60]


def build_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 15, 30, 60 and 1440 minute tables from a single scan and return their union."""
    tables = store_resolutions(
        load(spark, data_dir, "minute_bars"), new_scratch_path(spark, "tables")
    )
    labelled_dfs = [
        bars.select(lit(minutes).alias("resolution_minutes"), "*")
        for minutes, bars in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def rolling_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 15-minute candle ending at each minute bar."""
    bars = load(spark, data_dir, "minute_bars")
    return candles.rolling_candles(bars, 15).select(BAR_ID, *BAR_COLUMNS)


def saved_ohlcv_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save, reload and apply an ML pipeline that builds rolling 30-minute candles."""
    path = new_scratch_path(spark, "stages")
    PipelineModel([CandleBuilder(resolutionMinutes=30)]).save(path)
    pipeline = PipelineModel.load(path)
    resolution_col = lit(pipeline.stages[0].getResolutionMinutes()).alias(
        "resolution_minutes"
    )
    return pipeline.transform(load(spark, data_dir, "minute_bars")).select(
        BAR_ID, resolution_col, *BAR_COLUMNS
    )


def tumbling_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tumbling-window candles at four resolutions without losing any rows or volume."""
    return candles.tumbling_candles(load(spark, data_dir, "minute_bars"))


def trading_calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, weekly and monthly candles aligned to the trading calendar."""
    return candles.calendar_candles(load(spark, data_dir, "minute_bars"))
