"""Test per-window peak detection and zigzag pivots against reference implementations."""

from __future__ import annotations

import random

import pytest

from tests import models
from tests.comparing import assert_same_rows
from tests.samples import DAY, HOUR, at, write_tables
from wickline.functions.windows import level_positions
from wickline.operators import crowding
from wickline.operators.levels import level_breakouts, turning_points
from wickline.operators.peak_criteria import PeakCriteria
from wickline.operators.peaks import with_support_resistance
from wickline.operators.slices import with_lookback
from wickline.operators.zigzag import zigzag
from wickline.queries import load_sql_definition, levels
from wickline.schema import PAIR, TIME, Series
from wickline.sources.tables import load


def expected_window_peaks(
    folder: str, days: int, criteria: PeakCriteria, signs=(1, -1)
) -> list[tuple]:
    rows = []
    for pair, bars in models.read_pair_histories(
        folder, "hourly_bars", distinct=False
    ).items():
        for bar in bars:
            body = [
                bar[name]
                for name in ("open_price", "close_price")
                if models.is_finite_value(bar[name])
            ]
            bar["tops"] = body and {
                sign: max(sign * price for price in body) for sign in signs
            }
        for bar, frame in models.iter_lookback_windows(bars, days * DAY):
            signals = [[b["tops"][sign] for b in frame if b["tops"]] for sign in signs]
            rows.append(
                (
                    pair,
                    bar["bar_time"],
                    *[models.find_peaks(x, criteria) for x in signals],
                )
            )
    return rows


def test_spaced_peaks(spark, folder):
    expected = expected_window_peaks(folder, 28, levels.SPACED_CRITERIA, signs=[1])
    assert_same_rows(levels.spaced_peaks(spark, folder), expected)


def test_wide_peaks(spark, folder):
    assert_same_rows(
        levels.wide_peaks(spark, folder),
        expected_window_peaks(folder, 28, levels.WIDE_CRITERIA),
    )


@pytest.mark.parametrize(
    "criteria",
    [
        PeakCriteria(plateau_size=(2, 4), height=(-100, 115)),
        PeakCriteria(threshold=(None, 0.004)),
        PeakCriteria(distance=3.5),
        PeakCriteria(prominence=(0.004, 1.0), wlen=6.5),
        PeakCriteria(width=(2, 9), rel_height=1.0),
        PeakCriteria(width=(None, 5), rel_height=1.5, wlen=3),
        PeakCriteria(
            plateau_size=2, distance=5, prominence=0.002, width=2.5, rel_height=0.75
        ),
    ],
)
def test_individual_and_combined_criteria(spark, awkward, criteria):
    actual = with_support_resistance(load(spark, awkward, "hourly_bars"), 2, criteria)
    expected = expected_window_peaks(awkward, 2, criteria)
    assert any(row[2] for row in expected) and any(row[3] for row in expected)
    assert_same_rows(actual.select(PAIR, TIME, "peak_indices", "dip_indices"), expected)


@pytest.mark.parametrize("criteria", [PeakCriteria(), levels.WIDE_CRITERIA])
def test_skew_handling_emits_each_duplicate_row_once(
    spark, awkward, monkeypatch, criteria
):
    monkeypatch.setattr(crowding, "CROWD", 100)
    actual = with_support_resistance(load(spark, awkward, "hourly_bars"), 2, criteria)
    indices_df = actual.select(PAIR, TIME, "peak_indices", "dip_indices")
    assert_same_rows(indices_df, expected_window_peaks(awkward, 2, criteria))


def test_window_expressions_match_reference_levels(spark, awkward):
    actual = with_lookback(
        load(spark, awkward, "hourly_bars"), 2, "days", level_positions
    )
    indices_df = actual.select(PAIR, TIME, "peak_indices", "dip_indices")
    assert_same_rows(indices_df, expected_window_peaks(awkward, 2, PeakCriteria()))


@pytest.mark.parametrize(
    "options", [{"distance": 0.5}, {"wlen": 1}, {"rel_height": -0.1}]
)
def test_rejects_invalid_criteria(options):
    with pytest.raises(ValueError):
        PeakCriteria(**options)


@pytest.mark.parametrize(
    "reversal, step", [(0.01, 3_600), (0.01, 20), (0.002, 5), (0.3, 100)]
)
def test_zigzag_matches_sequential_scan_for_any_slice_size(
    spark, folder, reversal, step
):
    histories = models.read_pair_histories(
        folder, "hourly_bars", models.has_positive_close
    )
    expected = [
        (pair, *pivot)
        for pair, bars in histories.items()
        for pivot in models.find_zigzag_pivots(bars, reversal)
    ]
    actual = zigzag(load(spark, folder, "hourly_bars"), reversal, Series(step=step))
    assert_same_rows(actual, expected)


def test_zigzag_handles_prices_exactly_at_reversal_thresholds(spark, tmp_path):
    rng = random.Random(11)
    prices = [2, 3, 3.5, 4, 4.5, 5, 6, 7, 8, 9]
    rows = [
        (f"P{pair}", at("2021-01-04") + step * HOUR, *[rng.choice(prices)] * 5)
        for pair in range(10)
        for step in range(400)
    ]
    folder = write_tables(tmp_path, {"hourly_bars": rows})
    expected = [
        (pair, *pivot)
        for pair, bars in models.read_pair_histories(folder, "hourly_bars").items()
        for pivot in models.find_zigzag_pivots(bars, 0.5)
    ]
    assert_same_rows(
        zigzag(load(spark, folder, "hourly_bars"), 0.5, Series(step=8)), expected
    )
