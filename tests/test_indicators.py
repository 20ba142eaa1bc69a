"""Test rolling-window indicators and full-history averages."""

from __future__ import annotations

import statistics
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests import models
from tests.comparing import as_tuples, assert_same_rows
from tests.samples import DAY, HOUR, MINUTE, at
from wickline.functions import windows
from wickline.operators import crowding, indicators
from wickline.operators.slices import with_lookback
from wickline.operators.trailing import with_trailing_highs
from wickline.plans.features import build_feature_table
from wickline.schema import DAILY, DELIVERED, PAIR, TIME, Series
from wickline.sources.tables import load

CLOSES_SCHEMA = "currency_pair string, bar_time timestamp, close_price float"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_indicators_match_known_values(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    by_day = {
        "01": (1.0, 1.0, None, None),
        "02": (2.0, 1.5, 1.6, 0.353553),
        "03": (3.0, 2.0, 2.428571, 0.333333),
        "04": (6.0, 3.666667, 4.571429, 0.693889),
        "05": (None, 4.5, 4.8, 1.060660),
        "10": (5.0, 5.0, None, None),
        "20": (None, None, None, None),
    }
    expected = [
        ("EURUSD", at(f"2024-01-{day}"), *values) for day, values in by_day.items()
    ]
    bars = spark.createDataFrame([row[:3] for row in expected], CLOSES_SCHEMA)
    for series in (DAILY, DAILY.deduplicated()):
        assert_same_rows(
            indicators.with_indicators(bars, [2], series), expected, absolute=1e-6
        )


@pytest.mark.parametrize("days, smoothing", [(0, 2), (3, 0.5), (10, 150)])
def test_operator_matches_window_expressions(spark, awkward, days, smoothing):
    bars = load(spark, awkward, "hourly_bars")

    def build_columns(window):
        ema = windows.ema(window, smoothing=smoothing)
        exprs = [windows.sma(window), ema, windows.volatility(window)]
        return dict(zip(indicators.indicator_names([days]), exprs))

    expected = bars.withColumns(
        build_columns(windows.lookback_window(days, "days"))
    ).toArrow()
    assert_same_rows(
        indicators.with_indicators(bars, [days], smoothing=smoothing), expected
    )
    assert_same_rows(with_lookback(bars, days, "days", build_columns), expected)


def test_outlier_has_no_effect_after_leaving_window(spark):
    prices = [3e38] + [14_000.1] * 40
    rows = [
        ("IDR", at("2021-01-04") + step * HOUR, price)
        for step, price in enumerate(prices)
    ]
    actual = indicators.with_indicators(
        spark.createDataFrame(rows + rows[::3], CLOSES_SCHEMA), [1]
    )
    later_rows = actual.filter(col(TIME) > lit(at("2021-01-05"))).collect()
    assert {row.volatility_1_day for row in later_rows} == {0.0}
    assert all(row.sma_1_day == row.close_price for row in later_rows)


def test_ema_includes_outlier_while_its_weight_is_nonzero(spark):
    prices = [2.0**127] + [1.25] * 72
    rows = [
        ("EURUSD", at("2021-01-04") + step * HOUR, price)
        for step, price in enumerate(prices)
    ]
    expected = [
        (*row, *models.indicators(prices[: step + 1])) for step, row in enumerate(rows)
    ]
    actual = indicators.with_indicators(spark.createDataFrame(rows, CLOSES_SCHEMA), [3])
    assert_same_rows(actual, expected, relative=1e-13)


@pytest.fixture(params=[False, True], ids=["plain", "crowded"])
def either_plan(request, monkeypatch):
    monkeypatch.setattr(crowding, "is_crowded", lambda *_: request.param)


@pytest.mark.usefixtures("either_plan")
def test_ema_aggregates_full_window_for_double_precision_prices(spark):
    outliers = {"near": (40, 1e72), "oldest": (72, 1e300)}
    rows = [
        (pair, at("2021-01-07") - lag * HOUR, price if lag == outlier_lag else 100.0)
        for pair, (outlier_lag, price) in outliers.items()
        for lag in range(73)
    ]
    bars = spark.createDataFrame(rows, CLOSES_SCHEMA.replace("float", "double"))
    actual = indicators.with_indicators(bars, [3]).filter(
        col(TIME) == lit(at("2021-01-07"))
    )
    oldest_ema = float(Fraction(1e300) * Fraction(1, 37) ** 72 * Fraction(36, 37))
    expected = [("near", 1819834264.75), ("oldest", oldest_ema)]
    assert_same_rows(actual.select(PAIR, "ema_3_day"), expected, relative=1e-11)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("restatements", [1, 3])
def test_pegged_rate_volatility_is_numerically_stable_with_duplicates(
    spark, restatements
):
    tick, start = 2.0**-10, at("2021-01-04 22:00")
    closes = [(minute, 15_000 + minute * 7 % 5 * tick) for minute in range(200)]
    closes += [(50, 15_000 + i % restatements * tick) for i in range(30_000)]
    rows = [
        (n, "IDR", start + minute * MINUTE, close)
        for n, (minute, close) in enumerate(closes)
    ]
    bars = spark.createDataFrame(rows, f"bar_id long, {CLOSES_SCHEMA}")
    frames = {
        end: [close for minute, close in closes if minute <= end]
        for end in (50, 51, 119, 199)
    }
    actual = indicators.with_indicators(bars, [1], DELIVERED).filter(
        col("bar_id").isin(*frames)
    )
    expected = [
        (end, statistics.stdev(frame) / len(frame)) for end, frame in frames.items()
    ]
    assert_same_rows(
        actual.select("bar_id", "volatility_1_day"), expected, 1e-10, absolute=0
    )


def test_key_time_and_value_columns_are_configurable(spark):
    start = at("2021-01-04")
    rows = [
        ("a", 1, start, 5.0),
        ("a", 1, start + HOUR, 3.0),
        ("a", 2, start + HOUR, 4.0),
    ]
    quotes = spark.createDataFrame(
        rows, "venue string, book int, quoted timestamp, ask double"
    )
    series = Series(keys=("venue", "book"), time="quoted")
    highs = with_trailing_highs(quotes, [(1, "hours")], series, "ask")
    assert_same_rows(
        highs, [(*rows[0], 1, 5.0), (*rows[1], 2, 5.0), (*rows[2], 1, 4.0)]
    )
    averages = indicators.with_indicators(quotes, [1], series, "ask").select(
        "book", "sma_1_day"
    )
    assert_same_rows(averages, [(1, 5.0), (1, 4.0), (2, 4.0)])


@pytest.mark.usefixtures("either_plan")
def test_feature_table_is_sorted_by_pair_and_time(spark, awkward, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = build_feature_table(load(spark, awkward, "hourly_bars"))
    rows = as_tuples(table.select("row_position", PAIR, TIME))
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert [row[1:] for row in rows] == sorted(row[1:] for row in rows)


@pytest.mark.parametrize("span", [1441, 3])
def test_recursive_ema_matches_recurrence(spark, folder, span):
    alpha, expected = 2 / (span + 1), []
    for pair, bars in models.read_pair_histories(
        folder, "minute_bars", models.has_positive_close
    ).items():
        ema = bars[0]["close_price"]
        for bar in bars:
            ema = alpha * bar["close_price"] + (1 - alpha) * ema
            expected.append((pair, bar["bar_time"], bar["close_price"], ema))
    assert_same_rows(
        indicators.recursive_ema(load(spark, folder, "minute_bars"), span), expected
    )


def test_rejects_invalid_parameters(spark):
    bars = spark.createDataFrame(
        [("EURUSD", at("2021-01-04") + DAY, 1.0)], CLOSES_SCHEMA
    )
    with pytest.raises(ValueError):
        indicators.with_indicators(bars, [-1])
    with pytest.raises(ValueError):
        indicators.with_indicators(bars, [1], smoothing=0)
    with pytest.raises(ValueError):
        indicators.recursive_ema(bars, span=1)
