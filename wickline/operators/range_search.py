"""Batched range questions about the prices of one slice, for use inside a task."""

from __future__ import annotations

import numpy as np

from wickline.cluster import pickle_module_by_value

pickle_module_by_value(__name__)


class RangeMax:
    """A sparse table: row k holds the maximum of the ``2 ** k`` values from each index on."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self._table = np.full((max(self.size.bit_length(), 1), self.size + 1), np.inf)
        self._table[0, : self.size] = values
        for level in range(1, len(self._table)):
            half = 1 << (level - 1)
            below = self._table[level - 1]
            self._table[level, :-half] = np.maximum(below[:-half], below[half:])

    def highest(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The maximum of each range ``[start, stop)``; minus infinity for an empty one."""
        level = np.log2(np.maximum(stop - start, 1)).astype(np.int64)
        found = np.maximum(
            self._table[level, start], self._table[level, stop - (1 << level)]
        )
        return np.where(stop > start, found, -np.inf)

    def first_above(self, start: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The first index from ``start`` on whose value exceeds ``limit``; ``size`` if none."""
        at = start.astype(np.int64)
        for level in reversed(range(len(self._table))):
            at += (self._table[level][at] <= limit) * (1 << level)
        return at

    def last_above(self, stop: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The last index before ``stop`` whose value exceeds ``limit``; -1 if none."""
        at = stop.astype(np.int64)
        for level in reversed(range(len(self._table))):
            back = at - (1 << level)
            at = np.where((back >= 0) & (self._table[level][back] <= limit), back, at)
        return at - 1
