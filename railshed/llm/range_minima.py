"""Sparse table for vectorised range minimum queries (RMQ) and binary searches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseTable:
    """Range minimum index where ``minima[k, i]`` is the minimum of ``values[i : i + 2**k]``."""

    minima: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> SparseTable:
        """Build the table from a non-empty array. Ranges are truncated at the end of the array."""
        minima = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(minima)):
            half = 1 << (level - 1)
            previous = minima[level - 1]
            minima[level] = np.append(
                np.minimum(previous[:-half], previous[half:]), previous[-half:]
            )
        return cls(minima)

    @property
    def values(self) -> np.ndarray:
        """The original array."""
        return self.minima[0]

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range ``[start, end]``."""
        levels = np.frexp(ends - starts + 1)[1] - 1
        return np.minimum(
            self.minima[levels, starts], self.minima[levels, ends + 1 - (1 << levels)]
        )

    def left_extent(
        self, positions: np.ndarray | int, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the last index at or before each position whose value is below the corresponding threshold.

        The first value in the array must be below all thresholds.
        """
        for level in reversed(range(len(self.minima))):
            can_extend = (
                self.minima[level, np.maximum(positions + 1 - (1 << level), 0)]
                >= thresholds
            )
            positions = positions - can_extend * (1 << level)
        return positions

    def right_extent(
        self, positions: np.ndarray | int, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the first index at or after each position whose next value is below the corresponding threshold.

        The last value in the array must be below all thresholds.
        """
        for level in reversed(range(len(self.minima))):
            can_extend = self.minima[level, positions + 1] >= thresholds
            positions = positions + can_extend * (1 << level)
        return positions
