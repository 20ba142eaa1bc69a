"""Backtest of a long-short momentum portfolio, rebalanced weekly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    floor,
    lead,
    lit,
    log,
    max_by,
    trunc,
    unix_date,
    when,
)

from wickline.cluster import broadcast_if_small, materialize
from wickline.functions.numbers import is_positive, safe_divide
from wickline.functions.times import utc_date
from wickline.operators.ranking import number_rows
from wickline.operators.slices import drop_null_series_keys, cumulative_window
from wickline.schema import CLOSE, DAILY, PAIR, TIME

_WEEK = "week_start"


def backtest_momentum(
    daily_bars: DataFrame,
    lookback_weeks: int = 4,
    num_quantiles: int = 5,
    cost: float = 0.0001,
) -> DataFrame:
    """Compute weekly portfolio log returns, gross and net of ``cost`` per unit of turnover.

    Pairs are ranked by their last close of the UTC week divided by that of ``lookback_weeks``
    earlier, with ties broken by name, and split into ``num_quantiles`` groups. Half the capital is
    long the top quantile and half is short the bottom one, each held until the pair's next weekly
    price. Weeks with fewer ranked pairs than quantiles have no positions and are omitted.
    """
    weights_df = _weights(
        _compute_weekly_momentum(daily_bars, lookback_weeks), num_quantiles
    )
    weight = col("weight")
    # Each position is opened in its own week and closed in the next.
    exits_df = weights_df.select(date_add(_WEEK, 7), PAIR, -weight)
    weight_changes = (
        weights_df.select(_WEEK, PAIR, weight).union(exits_df).groupBy(_WEEK, PAIR)
    )
    trades_by_week = weight_changes.agg(F.abs(F.sum(weight)).alias("traded")).groupBy(
        _WEEK
    )
    gross_return = coalesce(F.sum(weight * col("next_return")), lit(0.0))
    return (
        weights_df.groupBy(_WEEK, "ranked_pairs")
        .agg(gross_return.alias("gross_return"))
        .join(trades_by_week.agg(F.sum("traded").alias("turnover")), _WEEK)
        .withColumn("net_return", col("gross_return") - cost * col("turnover"))
        # An unpartitioned window is safe here: there is one row per week regardless of pair count.
        .withColumn(
            "cumulative_return",
            F.sum("net_return").over(cumulative_window(Window.orderBy(_WEEK))),
        )
    )


def _compute_weekly_momentum(daily_bars: DataFrame, lookback_weeks: int) -> DataFrame:
    """Compute momentum (``strength``) and forward return (``next_return``) per pair and week."""
    pair_window = Window.partitionBy(PAIR).orderBy(unix_date(_WEEK))
    lookback_price = F.max("price").over(
        pair_window.rangeBetween(-7 * lookback_weeks, -7 * lookback_weeks)
    )
    return (
        drop_null_series_keys(daily_bars, DAILY)
        .filter(is_positive(CLOSE))
        .groupBy(PAIR, trunc(utc_date(TIME), "week").alias(_WEEK))
        .agg(max_by(CLOSE, TIME).alias("price"))
        .withColumn("strength", safe_divide("price", lookback_price))
        .withColumn(
            "next_return", log(safe_divide(lead("price").over(pair_window), "price"))
        )
        .filter(col("strength").isNotNull())
    )


def _weights(momentum_df: DataFrame, num_quantiles: int) -> DataFrame:
    """Compute weekly position weights. Ranking uses a range sort, so a week may span partitions."""
    ranked_df = number_rows(momentum_df, [_WEEK, desc("strength"), PAIR], "place")
    agg_exprs = count("*").alias("ranked_pairs"), F.min("place").alias("top")
    weekly_stats_df = materialize(ranked_df.groupBy(_WEEK).agg(*agg_exprs))
    rank = col("place") - col("top")
    quantile_size = floor(col("ranked_pairs") / num_quantiles)
    side = when(rank < quantile_size, 1).when(
        rank >= col("ranked_pairs") - quantile_size, -1
    )
    positions_df = ranked_df.join(broadcast_if_small(weekly_stats_df), _WEEK).filter(
        side.isNotNull()
    )
    return positions_df.withColumn("weight", side / (2 * quantile_size))
