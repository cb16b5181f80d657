"""Vectorised sliding-window statistics over an array, at logarithmic cost per window.

These implement the per-task computation for `long_windows`. Each window contains one value and up
to `radius` neighbours on either side.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class OrderStatistics:
    """A wavelet matrix over value ranks, used to find the k-th smallest value in any index range.

    Each level stably sorts the ranks by one bit, most significant first, and stores prefix counts
    of the zeros. Two prefix counts determine whether the target rank has that bit set, and which
    range to search at the next level.
    """

    def __init__(self, values: np.ndarray) -> None:
        order = np.argsort(values, kind="stable")
        self.ascending = values[order]
        ranks = np.argsort(order)
        self.levels = []
        for bit in reversed(range((len(values) - 1).bit_length())):
            is_zero = ranks >> bit & 1 == 0
            self.levels.append(np.append(0, np.cumsum(is_zero)))
            ranks = np.append(ranks[is_zero], ranks[~is_zero])

    def select(self, start: np.ndarray, stop: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Return the `k`-th smallest value (0-based) in each range `[start, stop)`."""
        rank = np.zeros_like(k)
        for zero_counts in self.levels:
            low, high = zero_counts[start], zero_counts[stop]
            has_bit = k >= high - low
            rank = 2 * rank + has_bit
            k = k - has_bit * (high - low)
            start = np.where(has_bit, zero_counts[-1] + start - low, low)
            stop = np.where(has_bit, zero_counts[-1] + stop - high, high)
        return self.ascending[rank]

    def percentile(self, radius: int, quantile: float) -> np.ndarray:
        """Return each window's percentile, linearly interpolated between the two nearest ranks."""
        indices = np.arange(len(self.ascending))
        start = np.maximum(indices - radius, 0)
        stop = np.minimum(indices + radius + 1, len(indices))
        position = quantile * (stop - start - 1)
        low, high = (
            self.select(start, stop, f(position).astype(int))
            for f in (np.floor, np.ceil)
        )
        return low + (high - low) * (position % 1)


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the count, mean and sum of squared deviations of two sets (Chan et al., 1979)."""
    count = left[0] + right[0]
    delta = right[1] - left[1]
    right_weight = right[0] / np.maximum(count, 1)
    sum_squares = left[2] + right[2] + left[0] * right_weight * delta * delta
    return np.stack([count, left[1] + right_weight * delta, sum_squares])


def mean_and_deviation(
    values: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's mean and population standard deviation.

    Each window is built by merging segments with power-of-two lengths. Unlike with running sums,
    values are never subtracted back out, so an outlier only affects the windows that contain it.
    """
    point_moments = np.stack([np.ones(len(values)), values, np.zeros(len(values))])
    segments = np.pad(point_moments, ((0, 0), (radius, radius)))
    windows = np.zeros_like(point_moments)
    window_size, length, offset = 2 * radius + 1, 1, 0
    while length <= window_size:
        if window_size & length:
            windows = _merge_moments(
                windows, segments[:, offset : offset + len(values)]
            )
            offset += length
        segments = _merge_moments(segments[:, :-length], segments[:, length:])
        length = 2 * length
    return windows[1], np.sqrt(windows[2] / windows[0])
