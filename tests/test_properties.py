"""Generated cases for the searches that run inside a task."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import models
from wickline.operators.peak_criteria import FramePeakFilter, PeakCriteria
from wickline.operators.range_search import RangeMax

thorough_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)

prices = st.integers(0, 5).map(float)
bounds_strategy = st.none() | st.tuples(
    st.sampled_from([None, 1, 2.5]), st.sampled_from([None, 3, 4.5])
)
criteria = st.builds(
    PeakCriteria,
    distance=st.sampled_from([None, 1, 2.5, 6]),
    prominence=bounds_strategy,
    wlen=st.sampled_from([None, 2, 4.5, 9]),
    width=bounds_strategy,
    rel_height=st.sampled_from([0, 0.5, 1, 2]),
)


@thorough_settings
@given(st.lists(prices, max_size=40), prices)
def test_range_searches(values, limit):
    table = RangeMax(np.array(values))
    size = len(values)
    places = np.arange(size + 1)
    limits = np.full(size + 1, limit)
    above = [place for place, value in enumerate(values) if value > limit]
    following = [
        min((at for at in above if at >= place), default=size) for place in places
    ]
    preceding = [
        max((at for at in above if at < place), default=-1) for place in places
    ]
    assert table.first_above(places, limits).tolist() == following
    assert table.last_above(places, limits).tolist() == preceding
    starts, stops = np.triu_indices(size + 1)
    highest = [
        max(values[start:stop], default=-np.inf) for start, stop in zip(starts, stops)
    ]
    assert table.highest(starts, stops).tolist() == highest


@thorough_settings
@given(
    st.lists(st.tuples(prices, st.integers(1, 3)), min_size=5, max_size=18), criteria
)
def test_judging_all_frames_at_once_equals_searching_each(bars, wanted):
    values, copies = map(np.array, zip(*bars))
    spelled_out = np.repeat(values, copies).tolist()
    ends = np.cumsum(copies)
    candidates = models.find_peaks(spelled_out)
    frames, expected = [], []
    for start in [0, *ends]:
        for stop in ends[ends >= start]:
            seen = [start + at for at in models.find_peaks(spelled_out[start:stop])]
            first = candidates.index(seen[0]) if seen else 0
            frames.append((start, stop, first, first + len(seen)))
            expected.append(models.find_peaks(spelled_out[start:stop], wanted))

    judge = FramePeakFilter(wanted, values, ends, np.array(candidates, np.int64))
    counts, positions = judge.select(*np.array(frames).T)
    assert [
        part.tolist() for part in np.split(positions, np.cumsum(counts)[:-1])
    ] == expected
