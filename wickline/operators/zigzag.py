"""ZigZag indicator: reduce a price series to alternating pivot highs and lows.

The algorithm is sequential: a candidate high is replaced by any higher close and confirmed by a
close far enough below it, which becomes the candidate low, and so on. Slices can still be processed
in parallel, because earlier history is irrelevant once a slice confirms its carry-in candidate:

1. Each slice builds a transition table from any carry-in candidate to its carry-out candidate.
2. These small tables are applied in order per series to resolve each slice's carry-in candidate.
3. Each slice is traversed from its actual carry-in candidate to find its pivots.

Within a slice, the successor search is vectorized over all possible candidates, and paths are
followed by binary lifting (pointer doubling), so no step loops over the bars.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wickline.cluster import pickle_module_by_value
from wickline.operators.instants import select_positive_closes
from wickline.operators.range_search import RangeMax
from wickline.operators.slices import SECOND, SLICE, cut
from wickline.schema import CLOSE, HOURLY, Series

pickle_module_by_value(__name__)

_HIGH, _LOW = 1, -1

_CANDIDATE_FIELDS = [
    ("side", pa.int64()),
    ("price", pa.float64()),
    ("second", pa.int64()),
]
_TRANSITION_SCHEMA = pa.schema(
    [
        (SLICE, pa.int64()),
        ("handed", pa.int64()),
        ("trigger", pa.float64()),
        *_CANDIDATE_FIELDS,
    ]
)
_CARRY_IN_SCHEMA = pa.schema([(SLICE, pa.int64()), *_CANDIDATE_FIELDS])
_PIVOT_SCHEMA = pa.schema([*_CANDIDATE_FIELDS, ("confirmed", pa.int64())])


class _Candidate(NamedTuple):
    side: int
    price: float
    second: int

    def is_replaced_by(self, close: float) -> bool:
        return self.side * close > self.side * self.price

    def is_confirmed_by(self, close: float, reversal: float) -> bool:
        return self.side * close <= self.side * (1 - self.side * reversal) * self.price


def zigzag(
    bars: DataFrame, reversal: float = 0.01, series: Series = HOURLY
) -> DataFrame:
    """Return the highs and lows from which the close reversed by at least the fraction ``reversal``.

    Uses deduplicated bars with a positive close. A series' first bar is its initial candidate high.
    Each pivot has a time, kind and price, plus its confirmation time in ``confirmed_at``.
    """
    if not 0 < reversal < 1:
        raise ValueError(f"The reversal must lie between 0 and 1, got {reversal!r}.")
    keys = list(series.keys)
    closes = cut(select_positive_closes(bars, series), series).select(
        *keys, SLICE, SECOND, CLOSE
    )
    slices = closes.groupBy(*keys, SLICE)

    def build_keyed_schema(arrow_schema: pa.Schema) -> StructType:
        return StructType(
            [*closes.select(*keys).schema, *from_arrow_schema(arrow_schema)]
        )

    def build_keyed_table(
        group: pa.Table, columns: Sequence[Sequence], arrow_schema: pa.Schema
    ) -> pa.Table:
        result = (
            pa.table(list(columns), schema=arrow_schema)
            if columns
            else arrow_schema.empty_table()
        )
        key_table = group.select(keys).take(pa.repeat(0, result.num_rows))
        return pa.table(
            [*key_table.columns, *result.columns], names=[*keys, *arrow_schema.names]
        )

    transitions = slices.applyInArrow(
        lambda rows: build_keyed_table(
            rows, _compute_slice_transitions(rows, reversal), _TRANSITION_SCHEMA
        ),
        build_keyed_schema(_TRANSITION_SCHEMA),
    )
    carry_ins = transitions.groupBy(*keys).applyInArrow(
        lambda rows: build_keyed_table(
            rows, list(zip(*_propagate_candidates(rows, reversal))), _CARRY_IN_SCHEMA
        ),
        build_keyed_schema(_CARRY_IN_SCHEMA),
    )
    pivots = slices.cogroup(carry_ins.groupBy(*keys, SLICE)).applyInArrow(
        lambda rows, carry_in: build_keyed_table(
            rows, _find_pivots(rows, carry_in, reversal), _PIVOT_SCHEMA
        ),
        build_keyed_schema(_PIVOT_SCHEMA),
    )
    return pivots.select(
        *keys,
        timestamp_seconds("second").alias("pivot_time"),
        when(col("side") == _HIGH, "high").otherwise("low").alias("pivot_kind"),
        col("price").cast(bars.schema[CLOSE].dataType).alias("pivot_price"),
        timestamp_seconds("confirmed").alias("confirmed_at"),
    )


class _SliceStateMachine:
    """State transitions for one slice. State ``i`` is bar ``i`` as a high, ``size + i`` as a low."""

    def __init__(self, rows: pa.Table, reversal: float):
        rows = rows.sort_by(SECOND)
        self.closes = rows[CLOSE].to_numpy().astype(float)
        self._seconds = rows[SECOND].to_numpy()
        self.size, self._reversal = len(rows), reversal
        self._extremes = {side: RangeMax(side * self.closes) for side in (_HIGH, _LOW)}
        next_indices = np.arange(self.size) + 1
        next_states = np.append(
            *(
                self.successors(side, self.closes, next_indices)
                for side in (_HIGH, _LOW)
            )
        )
        # Jump table: entry k advances 2 ** k transitions. A state with no successor maps to itself.
        self._leaps = [np.where(next_states < 0, np.arange(2 * self.size), next_states)]
        for _ in range(self.size.bit_length()):
            self._leaps.append(self._leaps[-1][self._leaps[-1]])

    def state(self, side: int, bar_indices: np.ndarray) -> np.ndarray:
        return bar_indices + self.size * (side == _LOW)

    def candidates(self, states: np.ndarray) -> list[np.ndarray]:
        """Return the side, price and epoch second of each state."""
        bar_indices = states % self.size
        return [
            np.where(states < self.size, _HIGH, _LOW),
            self.closes[bar_indices],
            self._seconds[bar_indices],
        ]

    def successors(
        self, side: int, prices: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Return the first state from ``start`` that replaces or confirms each candidate, or -1."""
        replaced_at = self._extremes[side].first_above(start, side * prices)
        threshold = np.nextafter(-side * (1 - side * self._reversal) * prices, -np.inf)
        confirmed_at = self._extremes[-side].first_above(start, threshold)
        states = [self.state(side, replaced_at), self.state(-side, confirmed_at)]
        return np.select(
            [replaced_at < confirmed_at, confirmed_at < replaced_at], states, -1
        )

    def ends(self, states: np.ndarray) -> np.ndarray:
        return self._leaps[-1][states]

    def path(self, state: int) -> np.ndarray:
        """Return ``state`` and all subsequent states in order."""
        states = np.array([state])
        for jump in self._leaps[:-1]:
            states = np.append(states, jump[states])
        return states[np.diff(states, prepend=-1) != 0]


def _compute_slice_transitions(rows: pa.Table, reversal: float) -> list:
    """Compute a slice's carry-out candidates per carry-in side (``handed``; 0 at the series start).

    A carry-in high is first confirmed at one of the slice's running minima. Each of these is a
    ``trigger``, and only the last of consecutive triggers with the same outcome is kept. The row
    with a null trigger holds the slice's extreme close, which may replace an unconfirmed candidate.
    """
    machine = _SliceStateMachine(rows, reversal)
    carry_in_sides = [[0]]
    triggers = [[np.nan]]
    states = [machine.ends(np.array([0]))]
    for side in (_HIGH, _LOW):
        signed_closes = side * machine.closes
        running_max = np.maximum.accumulate(signed_closes)
        # Once the slice confirms its own extreme close, any carry-in candidate is confirmed too.
        first_reversal = np.flatnonzero(
            signed_closes <= (1 - side * reversal) * running_max
        )[:1]
        pre_reversal = (
            signed_closes[: first_reversal[0]] if len(first_reversal) else signed_closes
        )
        pullbacks = np.where(
            np.diff(running_max, prepend=running_max[0]) > 0, np.inf, signed_closes
        )[: len(pre_reversal)]
        trigger_indices = np.flatnonzero(
            np.diff(np.minimum.accumulate(pullbacks), prepend=np.inf) < 0
        )
        trigger_prices = np.append(
            machine.closes[trigger_indices],
            np.full(len(first_reversal), -side * np.inf),
        )
        end_states = machine.ends(
            machine.state(-side, np.append(trigger_indices, first_reversal))
        )
        is_run_end = np.diff(end_states, append=-1) != 0
        carry_in_sides.append(np.full(is_run_end.sum() + 1, side))
        triggers += [trigger_prices[is_run_end], [np.nan]]
        states += [end_states[is_run_end], [machine.state(side, pre_reversal.argmax())]]
    carry_in_sides, triggers, states = map(
        np.concatenate, (carry_in_sides, triggers, states)
    )
    slice_ids = np.full(len(carry_in_sides), rows[SLICE][0].as_py())
    return [
        slice_ids,
        carry_in_sides,
        pa.array(triggers, from_pandas=True),
        *machine.candidates(states),
    ]


def _propagate_candidates(transitions: pa.Table, reversal: float) -> Iterator[tuple]:
    """Yield the carry-in candidate for each slice after the first."""
    candidate = None
    for slice_id, rows in groupby(
        transitions.sort_by(SLICE).to_pylist(), key=lambda row: row[SLICE]
    ):
        side = candidate.side if candidate else 0
        candidates_by_trigger = {
            row["trigger"]: _candidate_from_row(row)
            for row in rows
            if row["handed"] == side
        }
        fallback = candidates_by_trigger.pop(None)
        if candidate:
            yield slice_id, *candidate
        fired_triggers = [
            trigger
            for trigger in candidates_by_trigger
            if candidate.is_confirmed_by(trigger, reversal)
        ]
        if fired_triggers:
            candidate = candidates_by_trigger[
                max(fired_triggers, key=lambda trigger: side * trigger)
            ]
        elif candidate is None or candidate.is_replaced_by(fallback.price):
            candidate = fallback


def _find_pivots(
    rows: pa.Table, carry_in: pa.Table, reversal: float
) -> list[np.ndarray]:
    machine = _SliceStateMachine(rows, reversal)
    initial_candidate = machine.candidates(np.array([0]))
    if carry_in:
        initial_candidate = [carry_in[name].to_numpy() for name in _Candidate._fields]
    (first_state,) = machine.successors(
        initial_candidate[0][0], initial_candidate[1], np.array([0])
    )
    if first_state < 0:
        return []
    sides, prices, seconds = map(
        np.append, initial_candidate, machine.candidates(machine.path(first_state))
    )
    pivot_indices = np.flatnonzero(np.diff(sides))
    return [
        sides[pivot_indices],
        prices[pivot_indices],
        seconds[pivot_indices],
        seconds[pivot_indices + 1],
    ]


def _candidate_from_row(row: dict) -> _Candidate:
    return _Candidate(*(row[name] for name in _Candidate._fields))
