"""Tests for rankings, sigma clipping and the accuracy of approximate aggregates."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import models
from tests.comparing import as_tuples, assert_same_rows
from wickline.operators.clipping import clipped_swing_stats
from wickline.queries import profiles
from wickline.sources.tables import load


def assert_quantiles(
    values: list[float], estimates: dict[float, float], tolerance: float
) -> None:
    values = np.array(values)
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert np.mean(values < estimate) <= quantile + tolerance
        assert np.mean(values <= estimate) >= quantile - tolerance


@pytest.mark.parametrize("largest_per_scan", [1_000, 3])
def test_sigma_clipping_matches_iterative_reference(spark, folder, largest_per_scan):
    expected = []
    for pair, bars in models.read_pair_histories(
        folder, "daily_bars", models.has_sound_range
    ).items():
        inliers, passes = [models.swing(bar) for bar in bars], 0
        while len(set(inliers)) > 1:
            threshold = statistics.fmean(inliers) + 3 * statistics.stdev(inliers)
            if max(inliers) <= threshold:
                break
            inliers, passes = [
                swing for swing in inliers if swing <= threshold
            ], passes + 1
        expected.append(
            (
                pair,
                len(bars),
                len(inliers),
                passes,
                statistics.fmean(inliers),
                max(inliers),
            )
        )
    daily_df = load(spark, folder, "daily_bars")
    assert_same_rows(
        clipped_swing_stats(daily_df, largest_per_scan=largest_per_scan), expected
    )


def test_swing_quantiles(spark, folder):
    by_pair = defaultdict(list)
    for bar in filter(models.has_sound_range, models.table(folder, "minute_bars")):
        by_pair[bar["currency_pair"]].append(models.swing(bar))
    rows = as_tuples(profiles.approx_swing_quantiles(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        (p, len(x)) for p, x in by_pair.items()
    )
    for pair, _, *estimates in rows:
        assert_quantiles(by_pair[pair], dict(zip((0.5, 0.9, 0.99), estimates)), 0.002)


def test_price_bands(spark, folder):
    by_date = defaultdict(list)
    for bar in models.table(folder, "minute_bars"):
        if bar["bar_time"] and models.is_finite_value(bar["close_price"]):
            by_date[bar["currency_pair"], bar["bar_time"].toordinal()].append(
                bar["close_price"]
            )
    rows = as_tuples(profiles.approx_price_bands(spark, folder))
    assert sorted((row[0], row[1].toordinal()) for row in rows) == sorted(by_date)
    for pair, date, count, *estimates in rows:
        frame = [
            x
            for lag in range(28)
            for x in by_date.get((pair, date.toordinal() - lag), [])
        ]
        assert count == len(frame)
        assert_quantiles(frame, dict(zip((0.05, 0.5, 0.95), estimates)), 0.01)


def test_frequent_closes(spark, folder):
    bars = filter(models.has_positive_close, models.table(folder, "minute_bars"))
    counts = Counter((bar["currency_pair"], bar["close_price"]) for bar in bars)
    totals = Counter(pair for pair, _ in counts.elements())
    rows = as_tuples(profiles.approx_frequent_closes(spark, folder))
    frequent = {key for key, count in counts.items() if count >= totals[key[0]] / 200}
    assert frequent <= {row[:2] for row in rows}
    for pair, close, estimate, total in rows:
        assert total == totals[pair]
        assert counts[pair, close] >= total / 400 >= abs(estimate - counts[pair, close])
