"""Rolling statistics of arrays against one plain computation per window."""

import numpy as np
import pandas as pd
import pytest

from barforge.functions.rolling import rolling_max, rolling_mean_std, rolling_min, rolling_skew_kurtosis


def series(size: int) -> np.ndarray:
    """Prices near 2,000 with a missing value, a run of equal values and a jump."""
    x = 2000 + np.cumsum(np.random.default_rng(5).normal(0, 0.1, size))
    x[20:34], x[60:61], x[90:] = x[20:21], np.nan, x[90:] * 50
    return x


@pytest.mark.parametrize("size", [0, 1, 4, 150])
@pytest.mark.parametrize("n", [1, 2, 5, 7, 50])
def test_each_window_equals_a_plain_computation(size, n):
    x = series(size)
    windows = [x[i - n + 1 : i + 1] if i >= n - 1 else np.full(n, np.nan) for i in range(size)]
    mean, std = rolling_mean_std(x, n)
    np.testing.assert_allclose(mean, [w.mean() for w in windows], rtol=1e-14)
    np.testing.assert_allclose(std, [w.std(ddof=1) if n > 1 else np.nan for w in windows], rtol=1e-9, atol=1e-11)
    np.testing.assert_array_equal(rolling_min(x, n), [w.min() for w in windows])
    np.testing.assert_array_equal(rolling_max(x, n), [w.max() for w in windows])


def test_skewness_and_kurtosis():
    skew, kurtosis = rolling_skew_kurtosis(np.array([1.0, 2, 3, 4, 10]), 5)
    assert skew[-1] == pytest.approx(1.697056, abs=1e-6) and kurtosis[-1] == pytest.approx(3.152)
    x = series(85)
    skew, kurtosis = rolling_skew_kurtosis(x, 10)
    flat = np.arange(29, 34)
    assert (skew[flat] == 0).all() and (kurtosis[flat] == -3).all()
    rest = np.setdiff1d(np.arange(85), flat)
    np.testing.assert_allclose(skew[rest], pd.Series([pd.Series(x[max(i - 9, 0) : i + 1]).skew(skipna=False) if i > 8 else np.nan for i in rest]), rtol=1e-6)
    np.testing.assert_allclose(kurtosis[rest], pd.Series([pd.Series(x[max(i - 9, 0) : i + 1]).kurt(skipna=False) if i > 8 else np.nan for i in rest]), rtol=1e-6)
    assert np.isnan(rolling_skew_kurtosis(x, 2)[0]).all() and np.isnan(rolling_skew_kurtosis(x, 3)[1]).all()


def test_a_piece_of_a_series_gives_the_same_digits():
    x = series(150)
    for n in (3, 7, 50):
        for whole, piece in zip(rolling_mean_std(x, n), rolling_mean_std(x[23:], n, first=23)):
            np.testing.assert_array_equal(piece[n - 1 :], whole[23 + n - 1 :])
