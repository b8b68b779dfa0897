"""A sparse table for vectorized range minimum queries (RMQ)."""

from __future__ import annotations

import numpy as np


class RangeMinimum:
    """Sparse table whose row k holds the minimum of the 2 ** k values starting at each index."""

    def __init__(self, values: np.ndarray):
        self._table = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._table)):
            half_span = 1 << level - 1
            prev_row = self._table[level - 1]
            self._table[level, :-half_span] = np.minimum(
                prev_row[:-half_span], prev_row[half_span:]
            )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range [start, end), which must be non-empty."""
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[levels, starts], self._table[levels, ends - (1 << levels)]
        )

    def run_ends(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each start, return the largest end with all values in [start, end) >= its threshold."""
        ends = starts.copy()
        for level, minima in reversed(list(enumerate(self._table))):
            span = 1 << level
            meets_threshold = minima.take(ends, mode="clip") >= thresholds
            ends += span * (meets_threshold & (ends + span <= len(minima)))
        return ends

    def run_starts(self, ends: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each end, return the smallest start with all values in [start, end) >= its threshold."""
        starts = ends.copy()
        for level, minima in reversed(list(enumerate(self._table))):
            span = 1 << level
            meets_threshold = minima.take(starts - span, mode="clip") >= thresholds
            starts -= span * (meets_threshold & (starts >= span))
        return starts
