"""Candles and indicators as Spark ML stages, which can be tuned, chained, saved and loaded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from wickline.operators import candles
from wickline.operators.indicators import with_indicators
from wickline.schema import MINUTELY, minute_series


def _to_resolution(value: object) -> int:
    minutes = TypeConverters.toInt(value)
    candles.resolution_seconds(minutes)
    return minutes


class Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for transformers whose state is stored entirely in their params."""

    def setParams(self, **params: object) -> Self:
        """Set multiple params atomically, leaving all unchanged if any is invalid."""
        validated = {
            name: self.getParam(name).typeConverter(value)
            for name, value in params.items()
        }
        return self._set(**validated)


class CandleBuilder(Stage):
    """Builds a rolling candle per minute bar or, with ``resample``, one candle per interval."""

    resolutionMinutes = Param(
        Params._dummy(),
        "resolutionMinutes",
        "length of a candle, at least 15",
        _to_resolution,
    )
    resample = Param(
        Params._dummy(),
        "resample",
        "keep one candle per boundary",
        TypeConverters.toBoolean,
    )

    def __init__(
        self, resolutionMinutes: int = candles.MIN_RESOLUTION, resample: bool = False
    ):
        super().__init__()
        self._set(resolutionMinutes=resolutionMinutes, resample=resample)

    def getResolutionMinutes(self) -> int:
        """Return the candle resolution in minutes."""
        return self.getOrDefault(self.resolutionMinutes)

    def setResolutionMinutes(self, minutes: int) -> CandleBuilder:
        """Set the candle resolution in minutes."""
        return self._set(resolutionMinutes=minutes)

    def getResample(self) -> bool:
        """Return whether only candles on interval boundaries are kept."""
        return self.getOrDefault(self.resample)

    def setResample(self, resample: bool) -> CandleBuilder:
        """Set whether to output one candle per interval instead of one per row."""
        return self._set(resample=resample)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        build_candles = (
            candles.resample if self.getResample() else candles.rolling_candles
        )
        return build_candles(
            dataset, self.getResolutionMinutes(), minute_series(dataset.columns)
        )


class IndicatorBuilder(Stage):
    """Adds SMA, EMA and volatility columns for each lookback period."""

    days = Param(Params._dummy(), "days", "horizons in days", TypeConverters.toListInt)
    smoothing = Param(
        Params._dummy(), "smoothing", "factor of the EMA", TypeConverters.toFloat
    )
    barMinutes = Param(
        Params._dummy(), "barMinutes", "spacing of the bars", TypeConverters.toInt
    )

    def __init__(
        self, days: Sequence[int] = (1, 3), smoothing: float = 2.0, barMinutes: int = 60
    ):
        super().__init__()
        self._set(days=list(days), smoothing=smoothing, barMinutes=barMinutes)

    def getDays(self) -> list[int]:
        """Return the lookback periods in days."""
        return self.getOrDefault(self.days)

    def setDays(self, days: Sequence[int]) -> IndicatorBuilder:
        """Set the lookback periods in days."""
        return self._set(days=list(days))

    def getSmoothing(self) -> float:
        """Return the EMA smoothing factor."""
        return self.getOrDefault(self.smoothing)

    def setSmoothing(self, smoothing: float) -> IndicatorBuilder:
        """Set the EMA smoothing factor."""
        return self._set(smoothing=smoothing)

    def getBarMinutes(self) -> int:
        """Return the bar interval in minutes."""
        return self.getOrDefault(self.barMinutes)

    def setBarMinutes(self, minutes: int) -> IndicatorBuilder:
        """Set the bar interval in minutes."""
        return self._set(barMinutes=minutes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        series = replace(
            minute_series(dataset.columns), step=self.getBarMinutes() * MINUTELY.step
        )
        return with_indicators(
            dataset, self.getDays(), series, smoothing=self.getSmoothing()
        )
