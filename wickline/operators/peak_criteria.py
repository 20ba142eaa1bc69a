"""Peak selection criteria, and filtering by the criteria that depend on the window frame."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from wickline.cluster import pickle_module_by_value
from wickline.operators.range_search import RangeMax

pickle_module_by_value(__name__)

Bounds = float | tuple[float | None, float | None] | None


@dataclass(frozen=True)
class PeakCriteria:
    """Peak criteria, applied in the order listed. For dips they apply to the negated prices.

    Bounds are a minimum or an inclusive ``(minimum, maximum)``. Lengths are measured in samples.

    Attributes:
        plateau_size: Bounds on the length of the peak's run of equal values.
        height: Bounds on the peak's value.
        threshold: Bounds on the peak's height above each of its two adjacent samples.
        distance: Minimum distance to any higher retained peak. Ties keep the later peak.
        prominence: Bounds on the peak's height above the higher of its two bases. A base is the
            lowest value on one side before a value above the peak or the end of the frame.
        wlen: Limits the search for bases to a window of this length centred on the peak.
        width: Bounds on the peak's interpolated width, rounded to six decimals.
        rel_height: How far below the peak the width is measured, as a fraction of the prominence.
    """

    plateau_size: Bounds = None
    height: Bounds = None
    threshold: Bounds = None
    distance: float | None = None
    prominence: Bounds = None
    wlen: float | None = None
    width: Bounds = None
    rel_height: float = 0.5

    def __post_init__(self) -> None:
        if self.distance is not None and self.distance < 1:
            raise ValueError(f"distance must be at least 1, got {self.distance}.")
        if self.wlen is not None and self.wlen <= 1:
            raise ValueError(f"wlen must be above 1, got {self.wlen}.")
        if self.rel_height < 0:
            raise ValueError(f"rel_height must not be negative, got {self.rel_height}.")

    @property
    def tests_shape(self) -> bool:
        """Whether prominence needs to be computed."""
        return self.prominence is not None or self.width is not None

    @property
    def depends_on_frame(self) -> bool:
        """Whether the same peak can pass in one frame and fail in another."""
        return self.tests_shape or self.distance is not None


def normalize_bounds(bounds: Bounds) -> tuple[float, float]:
    """Convert bounds to an inclusive ``(lower, upper)`` tuple."""
    lower, upper = bounds if isinstance(bounds, tuple | list) else (bounds, None)
    return -math.inf if lower is None else lower, math.inf if upper is None else upper


class FramePeakFilter:
    """Filters one slice's candidate peaks by distance, prominence and width within each frame.

    Args:
        values: The slice's prices in order, one per distinct bar.
        ends: The exclusive end position of each bar, counting its duplicates.
        positions: The positions of the candidate peaks, in ascending order.
    """

    def __init__(
        self,
        criteria: PeakCriteria,
        values: np.ndarray,
        ends: np.ndarray,
        positions: np.ndarray,
    ):
        self.criteria = criteria
        self.values = values
        self.ends = ends
        self.positions = positions
        self.bars = self._bar_at(positions)
        self.heights = values[self.bars]
        if criteria.tests_shape:
            self.depths = RangeMax(-values)
            self.reach_start, self.reach_stop = self._reach()
            all_peaks = np.arange(len(positions))
            self.passes_whole = self._shape_passes(
                all_peaks, self.reach_start, self.reach_stop
            )

    def select(
        self,
        start: np.ndarray,
        stop: np.ndarray,
        peak_start: np.ndarray,
        peak_stop: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter candidates ``[peak_start, peak_stop)`` in frames of positions ``[start, stop)``.

        Returns the passing peaks' count per frame and their flattened frame-relative positions.
        """
        counts = peak_stop - peak_start
        frame_idx = np.repeat(np.arange(len(counts)), counts)
        peak_idx = np.arange(len(frame_idx)) - np.repeat(
            np.cumsum(counts) - peak_stop, counts
        )
        if self.criteria.distance is not None:
            distance_mask = self._spaced(peak_start, peak_stop)[
                peak_idx - peak_start.min(), frame_idx
            ]
            frame_idx = frame_idx[distance_mask]
            peak_idx = peak_idx[distance_mask]
        if self.criteria.tests_shape:
            # Reuse the precomputed result unless the frame clips the peak's base search range.
            first_bar = np.maximum(
                self._bar_at(start)[frame_idx], self.reach_start[peak_idx]
            )
            stop_bar = np.minimum(
                self._bar_at(stop)[frame_idx], self.reach_stop[peak_idx]
            )
            is_clipped = (
                stop_bar - first_bar < (self.reach_stop - self.reach_start)[peak_idx]
            )
            shape_mask = self.passes_whole[peak_idx]
            shape_mask[is_clipped] = self._shape_passes(
                peak_idx[is_clipped], first_bar[is_clipped], stop_bar[is_clipped]
            )
            frame_idx = frame_idx[shape_mask]
            peak_idx = peak_idx[shape_mask]
        return (
            np.bincount(frame_idx, minlength=len(counts)),
            self.positions[peak_idx] - start[frame_idx],
        )

    def _bar_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, side="right")

    def _reach(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bar range ``[start, stop)`` to search for each candidate's bases."""
        range_max = RangeMax(self.values)
        start = range_max.last_above(self.bars, self.heights) + 1
        stop = range_max.first_above(self.bars, self.heights)
        if self.criteria.wlen is not None:
            half_window = math.ceil(self.criteria.wlen) // 2
            start = np.maximum(start, self._bar_at(self.positions - half_window))
            stop = np.minimum(stop, self._bar_at(self.positions + half_window) + 1)
        return start, stop

    def _spaced(self, peak_start: np.ndarray, peak_stop: np.ndarray) -> np.ndarray:
        """Return the distance filter's candidates-by-frames keep mask, vectorized over frames."""
        peaks = np.arange(peak_start.min(), peak_stop.max())
        keep_mask = (peaks[:, None] >= peak_start) & (peaks[:, None] < peak_stop)
        positions = self.positions[peaks]
        neighbor_start = np.searchsorted(
            positions, positions - self.criteria.distance, side="right"
        )
        neighbor_stop = np.searchsorted(
            positions, positions + self.criteria.distance, side="left"
        )
        for peak_idx in np.argsort(self.heights[peaks], kind="stable")[::-1]:
            is_excluded = ~keep_mask[peak_idx]
            keep_mask[neighbor_start[peak_idx] : peak_idx] &= is_excluded
            keep_mask[peak_idx + 1 : neighbor_stop[peak_idx]] &= is_excluded
        return keep_mask

    def _shape_passes(
        self, peak_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Check each peak's prominence and width using only bars ``[start, stop)``."""
        bar_idx = self.bars[peak_idx]
        height = self.heights[peak_idx]
        left_base = -self.depths.highest(start, bar_idx + 1)
        right_base = -self.depths.highest(bar_idx, stop)
        prominence = height - np.maximum(left_base, right_base)
        shape_mask = _within_bounds(prominence, self.criteria.prominence)
        if self.criteria.width is not None:
            level = height - prominence * self.criteria.rel_height
            left = self._crossing(peak_idx, np.maximum(level, left_base), side=-1)
            right = self._crossing(peak_idx, np.maximum(level, right_base), side=1)
            shape_mask &= _within_bounds(np.round(right - left, 6), self.criteria.width)
        return shape_mask

    def _crossing(
        self, peak_idx: np.ndarray, level: np.ndarray, side: int
    ) -> np.ndarray:
        """Return the signed distance from each peak to its first ``level`` crossing on ``side``."""
        search = self.depths.first_above if side > 0 else self.depths.last_above
        is_below_peak = level < self.heights[peak_idx]
        peak_idx = peak_idx[is_below_peak]
        level = level[is_below_peak]
        outer = search(self.bars[peak_idx], np.nextafter(-level, -np.inf))
        inner = outer - side
        outer_position = self.ends[inner] if side > 0 else self.ends[outer] - 1
        overshoot = (level - self.values[outer]) / (
            self.values[inner] - self.values[outer]
        )
        distance = np.zeros(len(is_below_peak))
        distance[is_below_peak] = (
            outer_position - self.positions[peak_idx] - side * overshoot
        )
        return distance


def _within_bounds(values: np.ndarray, bounds: Bounds) -> np.ndarray:
    lower, upper = normalize_bounds(bounds)
    return (values >= lower) & (values <= upper)
