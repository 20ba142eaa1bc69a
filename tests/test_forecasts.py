"""Test the forecasting models against NumPy reference fits and on held-out data."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import models
from tests.comparing import as_tuples, assert_same_rows
from tests.samples import DAY, HOUR, at, write_tables
from wickline.models import next_close, policy, tuning
from wickline.models.examples import FEATURE_COLUMNS
from wickline.models.next_swing import forecast_swings
from wickline.models.stages import CandleBuilder, IndicatorBuilder
from wickline.queries import forecasts
from wickline.schema import CUTOFF, PAIR, TIME
from wickline.sources.tables import load


def with_next_close(bars: list[dict]) -> list[dict]:
    for bar, next_bar in zip(bars, bars[1:]):
        if next_bar["bar_time"] - bar["bar_time"] == HOUR:
            bar["next"] = next_bar
    return bars


def examples(folder: str) -> dict[str, list[tuple]]:
    """Return the examples for each pair: time, close, next close and the six features."""
    by_pair = defaultdict(list)
    for pair, bars in models.read_pair_histories(
        folder, "hourly_bars", models.has_positive_close
    ).items():
        windows = zip(
            models.iter_lookback_windows(with_next_close(bars), DAY),
            models.iter_lookback_windows(bars, 3 * DAY),
        )
        for (bar, short), (_, long) in windows:
            if len(short) > 1 and "next" in bar:
                closes = [[b["close_price"] for b in frame] for frame in (short, long)]
                features = (
                    np.ravel(list(map(models.indicators, closes))) / bar["close_price"]
                )
                prices = bar["close_price"], bar["next"]["close_price"]
                by_pair[pair].append((bar["bar_time"], *prices, features))
    return by_pair


def fit_min_norm_least_squares(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    centred = features - features.mean(axis=0)
    centred[:, np.ptp(features, axis=0) < 1e-14] = 0
    slopes = np.linalg.lstsq(centred, targets - targets.mean(), rcond=1e-9)[0]
    return targets.mean() - features.mean(axis=0) @ slopes, slopes


def write_hourly_bars(tmp_path, start: str, **closes_by_pair: list[float]) -> str:
    bars = [
        (pair, at(start) + step * HOUR, price, price, price, price, 1.0)
        for pair, prices in closes_by_pair.items()
        for step, price in enumerate(prices)
    ]
    return write_tables(tmp_path, {"hourly_bars": bars})


def test_next_close_matches_numpy_fit(spark, folder):
    expected = []
    for pair, rows in examples(folder).items():
        train_rows = [row for row in rows if row[0] < CUTOFF]
        if len(train_rows) >= 30:
            _, closes, next_closes, features = map(np.array, zip(*train_rows))
            intercept, slopes = fit_min_norm_least_squares(
                features, next_closes / closes
            )
            expected += [
                (
                    pair,
                    time,
                    close,
                    actual,
                    close * float(intercept + features @ slopes),
                )
                for time, close, actual, features in rows[len(train_rows) :]
            ]
    assert expected
    assert_same_rows(forecasts.forecast_next_close(spark, folder), expected)


def test_collinear_features_give_min_norm_solution(spark):
    a, b, noise = np.random.default_rng(3).normal(size=(3, 50))
    duplicate, constant = 1 + a / 100, np.ones(50)
    features = np.column_stack(
        [duplicate, duplicate, b / 1e5, constant, a / 50 + b / 1e3, b / 1e4]
    )
    targets = 1 + a / 200 + b / 300 + noise / 1e3
    rows = [
        ("EURUSD", 1.0, float(y), *map(float, x)) for x, y in zip(features, targets)
    ]
    train_df = spark.createDataFrame(
        rows, [PAIR, "close_price", "next_close", *FEATURE_COLUMNS]
    )
    (fitted,) = next_close.fit(train_df).collect()
    intercept, slopes = fit_min_norm_least_squares(features, targets)
    assert [fitted.intercept, *fitted.slopes] == pytest.approx(
        [intercept, *slopes], abs=1e-7
    )


def test_direction_minimizes_log_loss(spark, folder):
    by_key = {
        (pair, row[0]): row[1:]
        for pair, rows in examples(folder).items()
        for row in rows
    }
    scored = as_tuples(forecasts.forecast_direction(spark, folder))
    expected = [
        (*key, key[1] < CUTOFF, next_price > close)
        for key, (close, next_price, _) in by_key.items()
    ]
    assert_same_rows([row[:4] for row in scored], expected)

    train_rows = [row for row in scored if row[2]]
    labels, probs = (np.array([row[i] for row in train_rows], float) for i in (3, 4))
    features = np.array([by_key[row[:2]][2] for row in train_rows])
    design = np.column_stack(
        [np.ones(len(features)), (features - features.mean(0)) / features.std(0)]
    )
    weights = np.zeros(7)
    for _ in range(200):
        reference_probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (reference_probs * (1 - reference_probs)) @ design
        weights += (
            0.25 * np.linalg.lstsq(hessian, design.T @ (labels - reference_probs))[0]
        )

    def log_loss(predicted: np.ndarray) -> float:
        return -np.log(np.where(labels, predicted, 1 - predicted)).mean()

    assert log_loss(probs) <= log_loss(reference_probs) + 1e-4


def test_direction_is_null_for_single_class_training_data(spark, tmp_path):
    uptrend_dir = write_hourly_bars(
        tmp_path, "2020-12-31 18:00", EURUSD=[1, 2, 3, 4, 5, 6, 7, 3, 2]
    )
    probs = forecasts.forecast_direction(spark, uptrend_dir).select("up_probability")
    assert as_tuples(probs) == [(None,)] * 7


def test_walk_forward_matches_monthly_refit(spark, folder):
    histories = models.read_pair_histories(
        folder, "hourly_bars", models.has_positive_close
    )
    expected = []
    for days in (1, 3, 28):
        rows = [
            (
                bar["bar_time"].date().replace(day=1),
                sum(b["close_price"] for b in frame) / len(frame) / bar["close_price"]
                - 1,
                bar["next"]["close_price"] / bar["close_price"] - 1,
            )
            for bars in histories.values()
            for bar, frame in models.iter_lookback_windows(
                with_next_close(bars), days * DAY
            )
            if "next" in bar
        ]
        months, x, y = map(np.array, zip(*rows))
        for month in set(months):
            train, test = months < month, months == month
            if train.sum() >= 30:
                intercept, (slope,) = fit_min_norm_least_squares(
                    x[train, None], y[train]
                )
                errors = [y[test] - intercept - slope * x[test], y[test]]
                sizes = int(train.sum()), int(test.sum())
                expected.append(
                    (days, month, *sizes, *[math.sqrt(np.mean(e**2)) for e in errors])
                )
    assert_same_rows(forecasts.walk_forward_errors(spark, folder), expected)


def test_next_swing_rows_and_baseline(spark, folder):
    expected = [
        (
            pair,
            bar["bar_time"],
            models.swing(bar["next"]),
            np.mean(list(map(models.swing, frame))),
        )
        for pair, bars in models.read_pair_histories(
            folder, "hourly_bars", models.has_sound_range
        ).items()
        for bar, frame in models.iter_lookback_windows(with_next_close(bars), 3 * DAY)
        if "next" in bar and bar["bar_time"] >= CUTOFF
    ]
    rows = as_tuples(forecasts.forecast_next_swing(spark, folder))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] <= 1 for row in rows)


def test_next_swing_beats_baseline_without_lookahead_bias(spark, typical):
    hourly = load(spark, typical, "hourly_bars")
    as_of = at("2021-01-12")
    rows = as_tuples(forecast_swings(hourly))
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert np.abs(predicted - actual).mean() < 0.9 * np.abs(baseline - actual).mean()
    truncated = forecast_swings(hourly.filter(col(TIME) <= lit(as_of)))
    assert_same_rows(truncated, [row for row in rows if row[1] < as_of])


def test_volatility_matches_garch_grid_search(spark, folder):
    def evaluate_garch(squared_returns: np.ndarray, alpha, beta) -> tuple:
        variance, loss = squared_returns.mean(), 0
        omega = variance * (1 - alpha - beta)
        for squared_return in squared_returns:
            loss += (np.log(variance) + squared_return / variance) / len(
                squared_returns
            )
            variance = omega + alpha * squared_return + beta * variance
        return loss, np.sqrt(variance)

    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    fits = {
        row[0]: row[1:]
        for row in as_tuples(forecasts.forecast_volatility(spark, folder))
    }
    for pair, bars in models.read_pair_histories(
        folder, "daily_bars", models.has_positive_close
    ).items():
        closes = np.array([bar["close_price"] for bar in bars])
        squared_returns = np.log(closes[1:] / closes[:-1]) ** 2
        if len(squared_returns) >= 20 and squared_returns.any():
            count, alpha, beta, *metrics = fits.pop(pair)
            assert (
                count == len(squared_returns)
                and min(alpha, beta) >= 0
                and alpha + beta < 1
            )
            assert metrics == pytest.approx(
                evaluate_garch(squared_returns, alpha, beta), rel=1e-9
            )
            assert metrics[0] <= evaluate_garch(squared_returns, *grid)[0].min() + 1e-9
    assert not fits


def assert_well_clustered(rows: list[tuple]) -> None:
    points, regimes = np.array([row[2:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)

    def inertia(labels: np.ndarray) -> float:
        return sum(
            points[labels == k].var(0).sum() * (labels == k).sum() for k in set(labels)
        )

    assert set(regimes) == {0, 1, 2, 3}
    centroids = np.array([points[regimes == regime].mean(0) for regime in range(4)])
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == regimes) >= 0.98
    assert inertia(regimes) <= inertia((points > 0) @ [2, 1])


def test_regimes(spark, folder):
    expected = []
    for pair, bars in models.read_pair_histories(
        folder, "hourly_bars", models.has_positive_close
    ).items():
        for (bar, short), (_, long) in zip(
            models.iter_lookback_windows(bars, DAY),
            models.iter_lookback_windows(bars, 3 * DAY),
        ):
            short, long = (
                np.array([b["close_price"] for b in frame]) for frame in (short, long)
            )
            if len(long) > 1:
                features = short.mean() / long.mean(), long.std(ddof=1) / long.mean()
                expected.append((pair, bar["bar_time"], *features))
    rows = as_tuples(forecasts.market_regimes(spark, folder))
    assert_same_rows([row[:4] for row in rows], expected)
    assert_well_clustered(rows)


def test_all_regimes_occur_even_if_quadrants_are_empty(spark, tmp_path):
    data_dir = write_hourly_bars(
        tmp_path, "2021-01-04", EURUSD=[1, 2, 4, 3, 9], PEGGED=[5] * 6
    )
    assert_well_clustered(as_tuples(forecasts.market_regimes(spark, data_dir)))


def test_trades_match_bar_by_bar_simulation(spark):
    bands = [(-1, -1), (-1, 0), (-1, 1), (0, 0), (0, 1), (1, 1)]
    rng = np.random.default_rng(5)
    rows = [
        (pair, at("2021-01-04") + step * 500 * HOUR, float(step + 1), int(state))
        for pair in "abcdef"
        for step, state in enumerate(
            rng.choice(6, 60, p=[0.1, 0.1, 0.55, 0.05, 0.1, 0.1])
        )
    ]
    expected = []
    for pair, bars in groupby(rows, key=lambda row: row[0]):
        position, entry = 0, None

        def close_trade(time, price, is_open):
            net_return = position * (price / entry[1] - 1) - 0.02
            return (
                pair,
                "buy" if position > 0 else "sell",
                *entry,
                time,
                price,
                net_return,
                is_open,
            )

        for _, time, price, state in bars:
            target_position = min(max(position, bands[state][0]), bands[state][1])
            if target_position != position:
                expected += [close_trade(time, price, False)] if position else []
                position, entry = target_position, (time, price)
        expected += [close_trade(time, price, True)] if position else []
    states = spark.createDataFrame(rows, [PAIR, TIME, "close_price", "state"])
    rule_rows = [(state, *band) for state, band in enumerate(bands)]
    rules = spark.createDataFrame(rule_rows, ["state", "lowest", "highest"])
    assert_same_rows(policy.simulate_trades(states, rules, cost=0.01), expected)


def test_policy_is_profitable_out_of_sample_on_periodic_prices(spark, tmp_path):
    prices = [1 + 0.02 * math.sin(step / 15) for step in range(3_000)]
    trades = forecasts.learn_trading_policy(
        spark, write_hourly_bars(tmp_path, "2020-10-01", EURUSD=prices)
    ).collect()
    assert {trade.side for trade in trades} == {"buy", "sell"}
    max_return = np.abs(np.diff(np.log(prices[92 * 24 :]))).sum()
    assert sum(trade.net_return for trade in trades) > 0.8 * max_return


def test_policy_states_have_no_lookahead_bias(spark, typical):
    hourly, daily = (
        load(spark, typical, name) for name in ("hourly_bars", "daily_bars")
    )
    as_of_filter = col(TIME) <= lit(at("2021-01-12"))
    full = policy.compute_market_states(hourly, daily).filter(as_of_filter)
    truncated = policy.compute_market_states(
        hourly.filter(as_of_filter), daily.filter(as_of_filter)
    )
    assert_same_rows(
        *[states.select(PAIR, TIME, "state") for states in (full, truncated)]
    )


def test_policy_drops_outliers_without_clipping_large_moves(spark):
    # State 0 loses 0.1% an hour but has one permanent 50% gain. State 1 precedes a synthetic outlier.
    closes = [0.999**hour * (1.5 if hour >= 50 else 1) for hour in range(100)]
    closes[80] *= 10
    rows = [
        (
            "EURUSD",
            at("2020-01-06") + hour * HOUR,
            close,
            closes[hour + 1],
            int(hour == 79),
        )
        for hour, close in enumerate(closes[:-1])
    ]
    train_df = spark.createDataFrame(
        rows, [PAIR, TIME, "close_price", "next_close", "state"]
    )
    assert_same_rows(policy.drop_outlier_quotes(train_df), rows[:80] + rows[81:])
    bands = (
        policy.learn_policy(train_df)
        .filter("state < 2")
        .select("state", "lowest", "highest")
    )
    assert_same_rows(bands, [(0, 1, 1), (1, 0, 0)])


def test_stage_params_can_be_set_individually_or_together():
    candle_builder = CandleBuilder().setResample(True).setParams(resolutionMinutes=60)
    with pytest.raises(ValueError):
        candle_builder.setParams(resample=False, resolutionMinutes=5)
    assert (candle_builder.getResolutionMinutes(), candle_builder.getResample()) == (
        60,
        True,
    )
    stage = (
        IndicatorBuilder()
        .setParams(days=[2], smoothing=3)
        .setSmoothing(4)
        .setBarMinutes(1)
    )
    assert (stage.getDays(), stage.getSmoothing(), stage.getBarMinutes()) == (
        [2],
        4.0,
        1,
    )


def test_best_pipeline_predictions_match_after_save_and_load(spark, typical, tmp_path):
    examples_df = tuning.build_swing_examples(load(spark, typical, "minute_bars"))
    trials, best_model = tuning.tune_resolution(examples_df, [15, 60])
    best_model.save(str(tmp_path / "chain"))
    loaded = type(best_model).load(str(tmp_path / "chain"))
    assert (
        loaded.stages[0].getResolutionMinutes() == trials.filter("is_best").first()[0]
    )
    predictions = [
        model.transform(examples_df)[[PAIR, TIME, "predicted_swing"]]
        for model in (best_model, loaded)
    ]
    assert_same_rows(*predictions)
