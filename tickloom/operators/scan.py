"""Exponential moving averages as an affine scan: vectorized over all bars, with one scalar step per day.

The average's offset from its input follows ``lead = keep * (lead - delta)``, where ``keep`` is the decay factor and
``delta`` the change in the input. Within a segment of bars with the same ``keep``, this is a cumulative sum of the
deltas, each scaled by a power of ``keep``. All segments are summed at once, and only the offset at each segment's
first bar is carried forward in a loop. A constant input adds exact zeros, so a flat market returns exactly its price.

A new segment starts each day, after a gap, and before the powers would underflow. Segment boundaries do not depend on
how a series is split into blocks or batches, so neither does floating-point rounding.
"""

from math import isnan, log, nan
from typing import NamedTuple

import numpy as np

# Maximum bars per segment, and the minimum weight of a segment's first bar; a segment ends before passing either.
LONGEST_STRETCH, _LEAST_WEIGHT = 512, 1e-100


class ScanState(NamedTuple):
    """Scan state after a bar with ``value`` on ``day``, located ``age`` bars into its segment.

    ``lead`` is the offset at the segment's first bar, and ``total`` is the sum of the scaled deltas since then.
    """

    lead: float = 0.0
    value: float = nan
    day: float = nan
    age: float = 0.0
    total: float = 0.0


class AffineScan:
    """Exponential moving average with smoothing factor ``alpha``, seeded with the first value."""

    def __init__(self, alpha: float):
        self.alpha, self.keep = alpha, 1 - alpha
        max_exponent = int(log(_LEAST_WEIGHT, self.keep)) if self.keep else 0
        self._weights = self.keep ** np.arange(min(max_exponent + 1, LONGEST_STRETCH))

    def run(
        self,
        state: ScanState,
        values: np.ndarray,
        days: np.ndarray,
        distances: np.ndarray | None = None,
    ) -> tuple[ScanState, np.ndarray]:
        """Resume the scan over non-missing values. Return the new state and the average before them and after each.

        ``distances`` is the number of bars since the previous value (default 1). The previous average's weight
        decays once per bar.
        """
        distances = np.concatenate(
            [[1.0], np.ones(len(values)) if distances is None else distances]
        )
        values, days = np.concatenate([[state.value], values]), np.concatenate(
            [[state.day], days]
        )
        starts, lengths = self._stretches(
            np.append(True, days[1:] != days[:-1]) | (distances > 1), int(state.age)
        )
        ages = np.arange(len(values)) - starts.repeat(lengths)
        weights = self._weights[ages]

        # Use one matrix row per segment so that each sum is rounded independently of the others.
        terms = np.append(state.total, (values[:-1] - values[1:]) / weights[:-1])
        terms[starts[1:]] = 0
        matrix = np.zeros((len(starts), ages.max() + 1))
        flat_indices = np.arange(0, matrix.size, matrix.shape[1]).repeat(lengths) + ages
        matrix.ravel()[flat_indices] = terms
        totals = matrix.cumsum(axis=1).ravel()[flat_indices]

        leads = [state.lead]
        ends = starts[1:] - 1
        decay = self.keep ** distances[starts[1:]]
        boundaries = (
            values[ends],
            weights[ends],
            totals[ends],
            values[starts[1:]],
            decay / (decay + self.alpha),
        )
        for value, weight, total, next_value, keep in zip(
            *(array.tolist() for array in boundaries)
        ):
            average = value + weight * (leads[-1] + total)
            leads.append(0.0 if isnan(average) else (average - next_value) * keep)
        end_state = ScanState(
            leads[-1], *(float(array[-1]) for array in (values, days, ages, totals))
        )
        return end_state, values + weights * (np.repeat(leads, lengths) + totals)

    def _stretches(
        self, is_boundary: np.ndarray, age: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's start index and row count. The first segment starts ``age`` bars before row 0."""
        boundaries = np.append(np.flatnonzero(is_boundary), len(is_boundary))
        max_length = len(self._weights)
        boundaries[0] = -age
        counts = (boundaries[1:] - boundaries[:-1] - 1) // max_length + 1
        starts = (boundaries[:-1] - max_length * (counts.cumsum() - counts)).repeat(
            counts
        ) + max_length * np.arange(counts.sum())
        return starts, np.append(starts[1:], len(is_boundary)) - np.maximum(starts, 0)
