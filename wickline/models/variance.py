"""A GARCH(1,1) model of each pair's daily returns (Bollerslev, 1986), with variance targeting.

With ``v`` the mean squared log return, variances start at ``h(1) = v`` and follow
``h(i+1) = v * (1 - alpha - beta) + alpha * r(i)**2 + beta * h(i)``.

Unrolled, ``h(i+1) = v + alpha * s(i)``, where ``s`` is the sum of the variance shocks ``r**2 - v``
decayed by ``beta``. One decayed sum per ``beta`` can be reused for every ``alpha``, so the grid
search is a plain aggregation that never needs a pair's full history in a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    log,
    max_by,
    min_by,
    posexplode,
    sqrt,
    struct,
)

from wickline.cluster import materialize
from wickline.functions.numbers import safe_divide
from wickline.operators.crowding import salted_join
from wickline.operators.history import (
    previous,
    with_decayed_sums,
    with_running_aggregates,
)
from wickline.operators.instants import select_positive_closes
from wickline.schema import CLOSE, DAILY, Series


def forecast_volatility(
    daily: DataFrame,
    min_returns: int = 20,
    grid_steps: int = 20,
    series: Series = DAILY,
) -> DataFrame:
    """Fit each series and forecast ``next_volatility``, the square root of the next day's variance.

    A grid search picks ``alpha`` and ``beta`` from the multiples of ``1 / grid_steps`` that sum to
    less than 1, minimizing ``fit_loss``: the mean of ``ln(h) + r**2 / h``. Series with fewer than
    ``min_returns`` returns or a constant close are excluded.
    """
    keys = list(series.keys)
    grid = [step / grid_steps for step in range(grid_steps)]
    decayed_shocks = with_decayed_sums(
        _compute_variance_shocks(daily, series, min_returns), series, "_surprise", grid
    )

    def mean_loss(alpha_step: int) -> Column:
        variance = f"_target + {grid[alpha_step]}D * _sum"
        loss = f"ln({variance}) + try_divide(_square, {variance})"
        return expr(
            f"avg({loss}) FILTER (WHERE _beta_step + {alpha_step} < {grid_steps})"
        )

    latest_sum = col("_surprise") + col("_sum") * col("_beta_step") / grid_steps
    grid_results = (
        decayed_shocks.select(
            "*", posexplode("decayed_sums").alias("_beta_step", "_sum")
        )
        .groupBy(*keys, "_beta_step")
        .agg(
            count("*").alias("return_count"),
            F.max("_target").alias("_target"),
            max_by(latest_sum, "earlier_bars").alias("_sum"),
            array(*map(mean_loss, range(grid_steps))).alias("_losses"),
        )
        .select("*", posexplode("_losses").alias("_alpha_step", "fit_loss"))
        .filter(col("fit_loss").isNotNull())
        .withColumns(
            {name: col(f"_{name}_step") / grid_steps for name in ("alpha", "beta")}
        )
        .withColumn(
            "next_volatility", sqrt(col("_target") + col("alpha") * col("_sum"))
        )
    )
    columns = ["return_count", "alpha", "beta", "fit_loss", "next_volatility"]
    best_fit = min_by(struct(*columns), struct("fit_loss", "alpha", "beta"))
    return (
        grid_results.groupBy(*keys)
        .agg(best_fit.alias("_best"))
        .select(*keys, "_best.*")
    )


def _compute_variance_shocks(
    daily: DataFrame, series: Series, min_returns: int
) -> DataFrame:
    """Compute each shock (``_surprise``): the squared log return (``_square``) minus the ``_target`` variance."""
    closes = with_running_aggregates(
        select_positive_closes(daily, series), series, _earlier=previous(CLOSE)
    )
    squared_return = F.pow(log(safe_divide(CLOSE, "_earlier")), 2)
    squared_returns = materialize(
        closes.select(*series.instant, squared_return.alias("_square")).dropna()
    )
    target_variances = (
        squared_returns.groupBy(*series.keys)
        .agg(avg("_square").alias("_target"), count("*").alias("_returns"))
        .filter((col("_returns") >= min_returns) & (col("_target") > 0))
    )
    shock = col("_square") - col("_target")
    return salted_join(squared_returns, target_variances, series.keys).withColumn(
        "_surprise", shock
    )
