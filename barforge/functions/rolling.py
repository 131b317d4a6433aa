"""Rolling statistics of an array at a cost that doesn't grow with the window.

An array is cut into segments as long as the window. A window then is the tail
of one segment and the head of the next, so running sums from each boundary,
backwards and forwards, give every window by one addition. The sums are of
distances to the value at the boundary, which lies in the window itself: no
large numbers cancel out, and windows of equal values spread by exactly 0.

Segments start at multiples of their length in the whole series. ``first`` is
the position there of an array's first value, so pieces of a series give the same
numbers to the last digit, wherever it is cut.

A window that is not full or holds a missing value (NaN) gives NaN.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np


def _segments(x: np.ndarray, n: int, first: int) -> np.ndarray:
    """``x`` as rows of ``n`` values, with NaN before its first and after its last."""
    before = first % n
    return np.pad(x, (before, -(before + len(x)) % n), constant_values=np.nan).reshape(-1, n)


def _windows(x: np.ndarray, n: int, first: int, running: Callable[[np.ndarray], np.ndarray], join: Callable) -> np.ndarray:
    """``running`` over the head and tail that make up each window of ``n`` values, joined."""
    segments = _segments(x, n, first)
    return _joined(running(segments), running(segments[:-1, ::-1]), n, first, len(x), join)


def _joined(heads: np.ndarray, tails: np.ndarray, n: int, first: int, size: int, join: Callable) -> np.ndarray:
    """Each window's value from what runs forwards in its last segment and backwards in the one before."""
    heads[:1, :-1] = np.nan
    heads[1:, :-1] = join(tails[:, -2::-1], heads[1:, :-1])
    return heads.reshape(-1)[first % n :][:size]


def _products(arrays: Sequence[np.ndarray], n: int, first: int, factors: Sequence[Sequence[int]]) -> list[np.ndarray]:
    """Means over each window of products of distances to the boundary; a product is given by its arrays' places."""
    size = len(arrays[0])
    segments = [_segments(x, n, first) for x in arrays]
    heads = [s - s[:, :1] for s in segments]
    tails = [s[:-1, ::-1] - s[1:, :1] for s in segments]

    def running(parts: list[np.ndarray], places: Sequence[int]) -> np.ndarray:
        return np.cumsum(reduce(np.multiply, [parts[i] for i in places]), axis=1)

    return [_joined(running(heads, places), running(tails, places), n, first, size, np.add) / n for places in factors]


def _boundary(x: np.ndarray, n: int, first: int) -> np.ndarray:
    """For each window, the value at the segment boundary that lies in it."""
    return np.repeat(_segments(x, n, first)[:, 0], n)[first % n :][: len(x)]


def rolling_min(x: np.ndarray, n: int, first: int = 0) -> np.ndarray:
    return _windows(x, n, first, lambda part: np.minimum.accumulate(part, axis=1), np.minimum)


def rolling_max(x: np.ndarray, n: int, first: int = 0) -> np.ndarray:
    return _windows(x, n, first, lambda part: np.maximum.accumulate(part, axis=1), np.maximum)


def _std(spread: np.ndarray, n: int) -> np.ndarray:
    return np.sqrt(np.maximum(spread, 0.0) * n / (n - 1)) if n > 1 else np.full(len(spread), np.nan)


def rolling_mean_std(x: np.ndarray, n: int, first: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample standard deviation; a window of one value has no deviation."""
    e1, e2 = _products([x], n, first, [[0], [0, 0]])
    return _boundary(x, n, first) + e1, _std(e2 - e1**2, n)


def rolling_correlation(x: np.ndarray, y: np.ndarray, n: int, first: int = 0) -> np.ndarray:
    """Pearson correlation; NaN where either side is constant."""
    ex, ey, exx, eyy, exy = _products([x, y], n, first, [[0], [1], [0, 0], [1, 1], [0, 1]])
    spread = np.sqrt(np.maximum(exx - ex**2, 0.0)) * np.sqrt(np.maximum(eyy - ey**2, 0.0))
    return (exy - ex * ey) / np.where(spread == 0, np.nan, spread)


def rolling_moments(x: np.ndarray, n: int, first: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mean, sample standard deviation, bias-corrected skewness G1 and excess kurtosis G2; equal values give 0 and -3.

    From the population ratios g1 and g2: ``G1 = g1 sqrt(n(n-1)) / (n-2)`` and
    ``G2 = ((n+1) g2 + 6)(n-1) / ((n-2)(n-3))``. Windows below three (four)
    values have no skewness (kurtosis).
    """
    e1, e2, e3, e4 = _products([x], n, first, [[0], [0] * 2, [0] * 3, [0] * 4])
    square = e1 * e1
    m2 = e2 - square
    flat = m2 <= 0
    with np.errstate(divide="ignore", invalid="ignore"):
        g1 = (e3 - 3 * e1 * e2 + 2 * square * e1) / (m2 * np.sqrt(m2))
        g2 = (e4 - 4 * e1 * e3 + 6 * square * e2 - 3 * square * square) / (m2 * m2) - 3
    none = np.full(len(x), np.nan)
    skew = np.where(flat, 0.0, g1 * np.sqrt(n * (n - 1)) / (n - 2)) if n > 2 else none
    kurtosis = np.where(flat, -3.0, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))) if n > 3 else none
    return _boundary(x, n, first) + e1, _std(m2, n), skew, kurtosis


def rolling_skew_kurtosis(x: np.ndarray, n: int, first: int = 0) -> tuple[np.ndarray, np.ndarray]:
    return rolling_moments(x, n, first)[2:]
