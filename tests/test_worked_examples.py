"""Tests that compare reports with hand-calculated results on small, synthetic tables."""

from __future__ import annotations

import math
from datetime import date

from tests.comparing import assert_same_rows
from tests.samples import DAY, HOUR, MINUTE, at, write_tables
from wickline.queries import indicators

MONDAY = at("2021-01-04")


def make_stored_bars(
    pair: str, closes: dict[int, float | None], step=HOUR
) -> list[tuple]:
    return [
        (pair, MONDAY + offset * step, *[close] * 4, 1.0)
        for offset, close in closes.items()
    ]


def make_minute_bars(*bars: tuple) -> list[tuple]:
    """Build minute bars from ``(minute, close)`` tuples with optional high, low and arrival minute."""

    def make_row(bar_id, minute, close, high=None, low=None, arrival=None):
        times = [MONDAY + offset * MINUTE for offset in (minute, arrival or minute + 1)]
        return (
            bar_id,
            "EURUSD",
            times[0],
            close,
            high or close,
            low or close,
            close,
            1.0,
            times[1],
        )

    return [make_row(bar_id, *bar) for bar_id, bar in enumerate(bars)]


def test_event_bar_features(spark, tmp_path):
    start = MONDAY.replace(tzinfo=None)
    ticks = [
        (0, 1.0),
        (0.5, 0.125),
        (30, 9.0),
        (60, 2.0),
        (60, 4.0),
        (61, 7.0),
        (120, math.nan),
    ]
    events = [
        (n, start + step * MINUTE, "click", value)
        for n, (step, value) in enumerate(ticks)
    ]
    averages = (13 + 400) / 2, (13 * 2 / 3 + 400) / (5 / 3), 387 / math.sqrt(2) / 2
    expected = [
        ("click", start, 100.0, 100.0, 13.0, 13.0, 2.0, *[13.0, None, None] * 2),
        ("click", start + HOUR, 100.0, 900.0, 13.0, 400.0, 5.0, *averages * 2),
    ]
    folder = write_tables(tmp_path, {"events": events})
    assert_same_rows(indicators.event_bar_features(spark, folder), expected)


def test_sma_crossovers_and_backtest(spark, tmp_path):
    # With bars two days apart, the short SMA equals the close and the long SMA averages the last two.
    bars = make_stored_bars(
        "EURUSD", {0: 2.0, 2: 4.0, 4: 1.0, 6: 1.0, 8: 3.0, 10: 6.0, 11: -1.0}, DAY
    )
    folder = write_tables(tmp_path, {"hourly_bars": bars + bars[:2]})
    crossovers = [(4, "down", 1.0, 1.0, 2.5), (8, "up", 3.0, 3.0, 2.0)]
    expected = [("EURUSD", MONDAY + day * DAY, *rest) for day, *rest in crossovers]
    assert_same_rows(indicators.sma_crossovers(spark, folder), expected)
    # Trend signals 0, +1, -1, 0, +1, +1 give an equity curve of 1, 1, 1/4, 1/4, 1/4, 1/2.
    backtest_df = indicators.crossover_backtest(spark, folder)
    assert_same_rows(backtest_df, [("EURUSD", 6, 4, 0.5, 3.0, 0.25)])


def test_major_correlations(spark, tmp_path):
    bars = [
        *make_stored_bars("EURUSD", {0: 1.0, 1: 1.0, 2: 2.0, 3: 6.0}),
        *make_stored_bars("UNEVEN", {0: 1.0, 1: 1.0, 2: 3.0, 3: 6.0}),
        *make_stored_bars("PEGGED", {0: 5.0, 1: 5.0, 2: 5.0}),
        *make_stored_bars("SPARSE", {0: 1.0, 2: 2.0}),
    ]
    # Returns of 0, 1, 2 and of 0, 2, 1 have a covariance of 1/3 and variances of 2/3.
    expected = [("UNEVEN", "EURUSD", 3, 0.5), ("PEGGED", "EURUSD", 2, None)]
    folder = write_tables(tmp_path, {"hourly_bars": bars})
    assert_same_rows(indicators.major_correlations(spark, folder), expected)


def test_fill_hourly_gaps(spark, tmp_path):
    bars = make_stored_bars("EURUSD", {0: None, 1: 2.0, 2: math.nan, 4: 3.0, 5: None})
    bars += make_stored_bars("UNPRICED", {0: None})
    expected = [(1, 2.0, 0), (2, 2.0, 1), (3, 2.0, 2), (4, 3.0, 0)]
    actual_df = indicators.fill_hourly_gaps(
        spark, write_tables(tmp_path, {"hourly_bars": bars})
    )
    assert_same_rows(
        actual_df, [("EURUSD", MONDAY + hour * HOUR, *rest) for hour, *rest in expected]
    )


def test_implied_cross_rates(spark, tmp_path):
    closes = {
        "EURUSD": 1.25,
        "USDEUR": 9.0,
        "USDJPY": 100.0,
        "NZDUSD": 0.5,
        "EURJPY": 250.0,
    }
    closes |= {"gbpusd": 2.0, "AUDUSD": 0.0, "USDUSD": 1.0, "CHFEUR": 1.0}
    bars = [
        row
        for pair, close in closes.items()
        for row in make_stored_bars(pair, {0: close})
    ]
    rates = [
        ("EUR", "JPY", 125.0, 250.0, 2.0),
        ("JPY", "EUR", 0.008, None, None),
        ("NZD", "EUR", 0.4, None, None),
        ("NZD", "JPY", 50.0, None, None),
    ]
    folder = write_tables(
        tmp_path, {"hourly_bars": bars * 2 + make_stored_bars("NZDUSD", {1: 0.5})}
    )
    expected = [(*rate[:2], MONDAY, *rate[2:]) for rate in rates]
    assert_same_rows(indicators.implied_cross_rates(spark, folder), expected)


def test_momentum_portfolio(spark, tmp_path):
    later_closes = {
        "A": (4.0, 8.0),
        "B": (4.0, 1.0),
        "C": (2.0, 2.0),
        "D": (2.0, 2.0),
        "E": (1.0, 4.0),
    }
    bars = [
        row
        for pair, (week5_close, week6_close) in later_closes.items()
        for row in make_stored_bars(
            pair, {0: 7.0, 6: 1.0, 7: 1.0, 28: week5_close, 35: week6_close}, DAY
        )
    ]
    # Long A and short E, then long A and short B. Only A has a price after that.
    first_return = math.log(2) / 2 - math.log(4) / 2
    second_return = math.log(3) / 2
    expected = [
        (
            date(2021, 2, 1),
            5,
            first_return,
            1.0,
            first_return - 1e-4,
            first_return - 1e-4,
        ),
        (
            date(2021, 2, 8),
            5,
            second_return,
            1.0,
            second_return - 1e-4,
            first_return + second_return - 2e-4,
        ),
    ]
    folder = write_tables(
        tmp_path, {"daily_bars": bars + make_stored_bars("A", {63: 24.0}, DAY)}
    )
    assert_same_rows(indicators.momentum_portfolio(spark, folder), expected)


def test_stop_target_outcomes(spark, tmp_path):
    bars = make_minute_bars(
        (0, 100.0), (1, 200.0), (2, 200.0, 300.0, 199.0), (9, 200.5), (1_443, 200.0)
    )
    exits = [
        (0, 100.0, "target", 1, 100.5),
        (1, 200.0, "stop", 2, 199.0),
        (2, 200.0, "timeout", 9, 200.5),
        (9, 200.5, "open", 1_443, 200.0),
        (1_443, 200.0, "open", 1_443, 200.0),
    ]
    expected = [
        (
            "EURUSD",
            MONDAY + start * MINUTE,
            entry,
            outcome,
            MONDAY + end * MINUTE,
            price,
        )
        for start, entry, outcome, end, price in exits
    ]
    folder = write_tables(tmp_path, {"minute_bars": bars})
    assert_same_rows(indicators.stop_target_outcomes(spark, folder), expected)
