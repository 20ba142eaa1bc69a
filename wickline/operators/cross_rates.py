"""Derive implied currency cross rates from USD rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    substring,
    when,
)

from wickline.functions.numbers import is_positive, safe_divide
from wickline.operators.slices import drop_null_series_keys
from wickline.schema import CLOSE, HOURLY, MAJOR_PAIRS, PAIR, TIME

DOLLAR = "USD"
MAJOR_CURRENCIES = tuple(pair.replace(DOLLAR, "") for pair in MAJOR_PAIRS)


def implied_rates(
    bars: DataFrame, quotes: Sequence[str] = MAJOR_CURRENCIES
) -> DataFrame:
    """Compute each currency's ``implied_close`` in each of ``quotes``, alongside any direct quote.

    A pair name must be two different uppercase three-letter currency codes. A currency's USD rate
    is the positive close of ``XXXUSD``, falling back to the reciprocal of the ``USDXXX`` close at
    the same timestamp. The bars are read once and pivoted to one row per currency and timestamp,
    which avoids a join.
    """
    base = substring(PAIR, 1, 3)
    quote = substring(PAIR, 4, 3)
    is_valid_pair = col(PAIR).rlike(r"\A[A-Z]{6}\z") & (base != quote)
    is_relevant = (base == DOLLAR) | quote.isin(DOLLAR, *quotes)

    def max_close_where(condition: Column) -> Column:
        return F.max(when(condition, col(CLOSE)))

    usd_rate = coalesce(
        max_close_where(quote == DOLLAR).cast("double"),
        safe_divide(lit(1), max_close_where(base == DOLLAR)),
    )
    direct_quotes = [
        max_close_where(quote == currency).alias(currency) for currency in quotes
    ]
    currency_rates = (
        drop_null_series_keys(bars, HOURLY)
        .filter(is_valid_pair & is_relevant & is_positive(CLOSE))
        .groupBy(
            when(base == DOLLAR, quote).otherwise(base).alias("base_currency"), TIME
        )
        .agg(usd_rate.alias("_dollars"), *direct_quotes)
    )

    def build_cross_rate(currency: str) -> Column:
        quote_usd_rate = when(col("base_currency") == currency, col("_dollars"))
        return struct(
            lit(currency).alias("quote_currency"),
            safe_divide(
                "_dollars", F.max(quote_usd_rate).over(Window.partitionBy(TIME))
            ).alias("implied_close"),
            col(currency).alias("quoted_close"),
        )

    return (
        currency_rates.withColumn("_crosses", array(*map(build_cross_rate, quotes)))
        .select("base_currency", TIME, inline("_crosses"))
        .filter("implied_close IS NOT NULL AND base_currency <> quote_currency")
        .select(
            "base_currency", "quote_currency", TIME, "implied_close", "quoted_close"
        )
        .withColumn("quote_ratio", safe_divide("quoted_close", "implied_close"))
    )
