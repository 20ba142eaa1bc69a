"""Learn a trading policy that chooses a long, short or flat position for each pair.

Each hourly bar's state is encoded from four signals of -1, 0 or +1, all known at the bar's close: the
moving-average trend, the side of the 28-day daily average, whether support or resistance is nearer,
and the sign of the forecast. Spark aggregates state transition counts and rewards over the training
bars of all pairs. The result has a fixed size, and value iteration on it finds the optimal position
for every state and current position, net of transaction costs.

With proportional transaction costs, the optimal policy is a no-trade band: each state has a lower
and an upper bound, and the current position is clamped to that range. A position therefore depends
only on the latest bars whose bounds forced it, which can be looked up in parallel.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    log,
    shiftright,
    signum,
    size,
    sort_array,
    struct,
    when,
)

from wickline.cluster import materialize
from wickline.functions.numbers import safe_divide
from wickline.functions.times import HOUR, add_seconds
from wickline.models import next_close
from wickline.models.examples import examples, build_observations
from wickline.operators.alignment import with_daily_context
from wickline.operators.history import forward_fill, previous, with_running_aggregates
from wickline.operators.peaks import nearest_levels
from wickline.operators.slices import cut, slice_window, unslice, with_shifted
from wickline.operators.trend import trend_signal
from wickline.schema import CLOSE, CUTOFF, HOURLY, PAIR, TIME

SIGNALS = ("trend", "daily_side", "nearer_level", "forecast")
STATES = 3 ** len(SIGNALS)
POSITIONS = (-1, 0, 1)

# Transaction cost per unit bought or sold, as a fraction of the price: half a basis point.
TRADING_COST = 0.00005
# A close that deviates from the centered rolling median by more than this fraction is an outlier.
MAX_QUOTE_DEVIATION = 0.01

_QUOTE_CONTEXT = 3 * HOUR
_DISCOUNT_FACTOR = 0.97
_ITERATIONS = 500
# Pseudo-count of zero-return bars that shrinks each state's mean return towards zero.
_PRIOR_BARS = 200


def compute_market_states(
    hourly: DataFrame, daily: DataFrame, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute the ``state`` of each observed hourly bar. Forecasts are fitted on pre-cutoff data only."""
    observations = build_observations(hourly, cutoff)
    forecast_models = materialize(
        next_close.fit(examples(observations).filter("is_training"))
    )
    features = with_daily_context(
        next_close.predict(observations, forecast_models), daily
    ).join(nearest_levels(hourly).drop(CLOSE), [PAIR, TIME])
    close = col(CLOSE)
    signals = (
        trend_signal(col("sma_1_day"), col("sma_3_day")),
        signum(close - col("sma_28_day")),
        signum((close - col("support_price")) - (col("resistance_price") - close)),
        signum(col("predicted_close") - close),
    )
    digits = (coalesce(signal.cast("int"), lit(0)) + 1 for signal in signals)
    state = sum(digit * 3**place for place, digit in enumerate(digits))
    return materialize(
        features.select(
            PAIR, TIME, CLOSE, "next_close", "is_training", state.alias("state")
        )
    )


def drop_outlier_quotes(
    bars: DataFrame, max_deviation: float = MAX_QUOTE_DEVIATION
) -> DataFrame:
    """Drop bars whose close deviates too far from the rolling median of three hours on either side.

    Expects deduplicated bars. A sustained move of any size is kept because it also shifts the median.
    """
    centered_window = slice_window(HOURLY).rangeBetween(-_QUOTE_CONTEXT, _QUOTE_CONTEXT)
    median = get("_around", shiftright(size("_around"), 1))
    return unslice(
        cut(bars, HOURLY, _QUOTE_CONTEXT, _QUOTE_CONTEXT)
        .withColumn("_around", sort_array(collect_list(CLOSE).over(centered_window)))
        .filter(F.abs(safe_divide(CLOSE, median) - 1) <= max_deviation)
        .drop("_around")
    )


def learn_policy(
    train_df: DataFrame,
    cost: float = TRADING_COST,
    max_deviation: float = MAX_QUOTE_DEVIATION,
) -> DataFrame:
    """Learn a policy with one row per ``state``: its signals and ``lowest`` and ``highest`` position.

    Returns are not clipped, but are excluded if :func:`drop_outlier_quotes` drops either of their bars.
    """
    reward = log(safe_divide("next_close", CLOSE))
    transition_stats = (
        with_shifted(
            drop_outlier_quotes(train_df, max_deviation), "next_state", "state", HOUR
        )
        .filter(col("next_state").isNotNull())
        .groupBy("state", "next_state")
        .agg(F.count("*"), F.sum(reward))
        .collect()
    )
    transition_counts = np.zeros((STATES, STATES))
    total_rewards = np.zeros(STATES)
    for state, next_state, count, reward_sum in transition_stats:
        transition_counts[state, next_state] = count
        total_rewards[state] += reward_sum

    optimal_positions = _solve_optimal_positions(transition_counts, total_rewards, cost)
    rows = [
        (
            state,
            *(state // 3**place % 3 - 1 for place in range(len(SIGNALS))),
            lower_bound,
            upper_bound,
        )
        for state, (lower_bound, _, upper_bound) in enumerate(
            optimal_positions.tolist()
        )
    ]
    schema = ", ".join(
        f"{name} int" for name in ("state", *SIGNALS, "lowest", "highest")
    )
    return train_df.sparkSession.createDataFrame(rows, schema)


def simulate_trades(
    states: DataFrame, policy: DataFrame, cost: float = TRADING_COST
) -> DataFrame:
    """Simulate the policy's trades at the closes of the given bars, starting from a flat position.

    Each trade has a ``side``, an entry, an exit and a ``net_return`` after round-trip costs.
    A trade still open at the pair's last bar is flagged ``is_open`` and marked to market at that bar.
    """
    lower_bound = col("lowest")
    upper_bound = col("highest")

    def forces_at_least(position: int) -> Column:
        return when(lower_bound >= position, True).when(upper_bound < position, False)

    # The policy is small enough to broadcast: one row for each of the 81 states.
    with_bounds = states.join(
        broadcast(policy.select("state", lower_bound, upper_bound)), "state"
    )
    with_flags = with_running_aggregates(
        with_bounds,
        HOURLY,
        _long=forward_fill(forces_at_least(1)),
        _not_short=forward_fill(forces_at_least(0)),
    )
    position = when(col("_long"), 1).when(~col("_not_short"), -1).otherwise(0)
    positions = materialize(
        with_flags.select(PAIR, TIME, CLOSE, position.alias("position"))
    )
    return _positions_to_trades(positions, cost)


def _positions_to_trades(positions: DataFrame, cost: float) -> DataFrame:
    """Build trades by matching each position change with the next one, or with the pair's last bar."""
    position = col("position")
    bar = struct(TIME, CLOSE, "position")
    changes = with_running_aggregates(
        positions, HOURLY, _before=previous(position)
    ).filter(position != coalesce("_before", lit(0)))
    last_bars = positions.groupBy(PAIR).agg(F.max(bar).alias("_exit"))
    events = changes.select(
        PAIR, TIME, bar.alias("_exit"), lit(False).alias("is_open")
    ).union(last_bars.select(PAIR, add_seconds(f"_exit.{TIME}", 1), "_exit", lit(True)))
    entry, exit_ = col("_entry"), col("_exit")
    gross_return = entry["position"] * (safe_divide(exit_[CLOSE], entry[CLOSE]) - 1)
    return (
        with_running_aggregates(materialize(events), HOURLY, _entry=previous("_exit"))
        .filter(entry["position"] != 0)
        .select(
            PAIR,
            when(entry["position"] > 0, "buy").otherwise("sell").alias("side"),
            entry[TIME].alias("entry_time"),
            entry[CLOSE].alias("entry_price"),
            exit_[TIME].alias("exit_time"),
            exit_[CLOSE].alias("exit_price"),
            (gross_return - 2 * cost).alias("net_return"),
            "is_open",
        )
    )


def _solve_optimal_positions(
    transition_counts: np.ndarray, total_rewards: np.ndarray, cost: float
) -> np.ndarray:
    """Find the optimal position per state (rows) and current position (columns) by value iteration."""
    positions = np.array(POSITIONS)
    state_counts = transition_counts.sum(axis=1)
    reward = np.outer(total_rewards / (state_counts + _PRIOR_BARS), positions)
    transition_probs = transition_counts / np.maximum(state_counts, 1)[:, None]
    switching_costs = cost * np.abs(positions[:, None] - positions)
    value = np.zeros((STATES, len(positions)))
    for _ in range(_ITERATIONS):
        q_values = (reward + _DISCOUNT_FACTOR * transition_probs @ value)[
            :, None, :
        ] - switching_costs
        value = q_values.max(axis=2)
    # States unseen in training have no estimates, so they default to a flat position.
    return np.where(state_counts[:, None] > 0, positions[q_values.argmax(axis=2)], 0)
