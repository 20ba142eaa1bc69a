"""Deduplication by series and timestamp, using partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from wickline.functions.numbers import is_positive
from wickline.operators.slices import drop_null_series_keys
from wickline.schema import CLOSE, HOURLY, Series


def deduplicate_by_timestamp(
    rows: DataFrame, series: Series, *columns: str
) -> DataFrame:
    """Return one row per series and timestamp with the given columns.

    Keeps the row with the highest sequence number. If the series has no sequence column, rows with
    the same timestamp are assumed to be exact duplicates.
    """
    rows = drop_null_series_keys(rows, series)
    if series.unique:
        return rows.select(*series.instant, *columns)
    agg_exprs = [
        (max_by(name, series.sequence) if series.sequence else F.max(name)).alias(name)
        for name in columns
    ]
    return rows.groupBy(*series.instant).agg(*agg_exprs)


def select_positive_closes(bars: DataFrame, series: Series = HOURLY) -> DataFrame:
    """Select one positive, finite close per series and timestamp, for computing returns."""
    return deduplicate_by_timestamp(bars.filter(is_positive(CLOSE)), series, CLOSE)
