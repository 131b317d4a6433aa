"""Features against a brute-force numpy computation on small generated bars.

The bars are a seeded random walk for two symbols with odd rows mixed in: a
flat stretch (constant price and volume), a zero-range bar and a bar with high
and low swapped.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from barforge.operators import features as FE

N = 420


def make_bars(n: int = N, seed: int = 3) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    frames = []
    for s, sym in enumerate(["AAA", "BBB"]):
        close = 100 * np.exp(np.cumsum(rng.normal(0, 0.002, n)))
        open_ = close * np.exp(rng.normal(0, 0.001, n))
        high = np.maximum(open_, close) * (1 + np.abs(rng.normal(0, 0.001, n)))
        low = np.minimum(open_, close) * (1 - np.abs(rng.normal(0, 0.001, n)))
        vol = rng.integers(1, 500, n).astype("int64")
        # A flat stretch: constant price and volume.
        close[200:215] = open_[200:215] = high[200:215] = low[200:215] = close[199]
        vol[200:215] = 7
        # A zero-range bar and a bar with high and low swapped.
        high[250] = low[250] = open_[250] = close[250]
        high[260], low[260] = low[260], high[260]
        t0 = dt.datetime(2024, 1, 5, 20, 0) + dt.timedelta(minutes=7 * s)
        ts = [t0 + dt.timedelta(minutes=5 * i) for i in range(n)]
        frames.append(pd.DataFrame({"symbol": sym, "timestamp": ts, "open": open_, "high": high, "low": low, "close": close, "volume": vol}))
    return pd.concat(frames, ignore_index=True)


def rolling(x: np.ndarray, n: int, fn) -> np.ndarray:
    out = np.full(len(x), np.nan)
    for i in range(n - 1, len(x)):
        w = x[i - n + 1 : i + 1]
        if not np.isnan(w).any():
            out[i] = fn(w)
    return out


def regime(x: np.ndarray) -> list[int]:
    """0 below the low quantile of the last 100 values, 2 above the high one, else 1."""
    low, high = (rolling(x, 100, lambda w, q=q: quantile7(w, q)) for q in (0.2, 0.8))
    known = ~(np.isnan(x) | np.isnan(low) | np.isnan(high))
    return [(0 if sig(v, 12) < sig(a, 12) else 2 if sig(v, 12) > sig(b, 12) else 1) if k else 1 for v, a, b, k in zip(x, low, high, known)]


def skew_g1(w: np.ndarray) -> float:
    n = len(w)
    if np.all(w == w[0]):
        return 0.0
    d = w - w.mean()
    m2, m3 = (d**2).mean(), (d**3).mean()
    return m3 / m2**1.5 * math.sqrt(n * (n - 1)) / (n - 2)


def kurt_g2(w: np.ndarray) -> float:
    n = len(w)
    if np.all(w == w[0]):
        return -3.0
    d = w - w.mean()
    m2, m4 = (d**2).mean(), (d**4).mean()
    g2 = m4 / m2**2 - 3
    return ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))


def quantile7(w: np.ndarray, p: float) -> float:
    s = np.sort(w)
    h = (len(s) - 1) * p
    lo = math.floor(h)
    return s[lo] + (h - lo) * (s[min(lo + 1, len(s) - 1)] - s[lo])


def sig(x: float, d: int) -> float:
    return float(f"{x:.{d - 1}e}")


@pytest.fixture(scope="module")
def bars_pdf():
    return make_bars()


@pytest.fixture(scope="module")
def spark_wide(spark, bars_pdf):
    bars = spark.createDataFrame(bars_pdf)
    return FE.wide_features(bars, FE.FeatureConfig(block_rows=1000)).toPandas()


def _compare(got: pd.DataFrame, want: pd.DataFrame, cols, rel=1e-7, abs_=1e-10):
    g = got.sort_values(["symbol", "timestamp"]).reset_index(drop=True)
    w = want.sort_values(["symbol", "timestamp"]).reset_index(drop=True)
    assert len(g) == len(w)
    problems = []
    for c in cols:
        a = pd.to_numeric(g[c], errors="coerce").to_numpy(dtype=float)
        b = pd.to_numeric(w[c], errors="coerce").to_numpy(dtype=float)
        same_null = np.isnan(a) == np.isnan(b)
        close = np.isclose(a, b, rtol=rel, atol=abs_) | (np.isnan(a) & np.isnan(b))
        if not (same_null.all() and close.all()):
            i = int(np.argmin(close & same_null))
            problems.append((c, i, a[i], b[i]))
    assert not problems, problems


def test_feature_table_has_220_columns_in_order(spark_wide):
    cols = FE.feature_columns()
    assert len(cols) == 220
    assert list(spark_wide.columns) == ["symbol", "timestamp", *cols]
    assert cols[:5] == ["open", "high", "low", "close", "volume"]
    assert cols[-2:] == ["strong_break_up", "strong_break_down"]


def test_only_the_features_asked_for_leave_the_pass(spark, bars_pdf, spark_wide):
    bars = spark.createDataFrame(bars_pdf)
    asked = ["close", "trend_dir", "breakout_up", "hour"]
    got = FE.kept_wide_features(bars, FE.FeatureConfig(block_rows=1000), columns=asked)
    assert got.columns == ["symbol", "timestamp", *asked]
    passes = got._jdf.queryExecution().optimizedPlan().toString()
    assert "breakout_up" in passes and "return_lag_30" not in passes
    numbers = spark_wide[FE.feature_columns()].apply(pd.to_numeric).to_numpy(dtype=float)
    want = spark_wide[np.isfinite(numbers).all(axis=1)]
    assert 0 < len(want) < len(spark_wide)
    _compare(got.toPandas(), want, asked)


def test_single_features_equal_those_of_the_table(spark, bars_pdf, spark_wide):
    bars, cfg = spark.createDataFrame(bars_pdf), FE.FeatureConfig(block_rows=1000)
    for single in (FE.horizon_returns, FE.candle_shape, FE.volatility_regime, FE.trend_regime, FE.strong_breakout, FE.order_blocks):
        found = single(bars, cfg).toPandas()
        _compare(found, spark_wide, [c for c in found.columns if c not in ("symbol", "timestamp")])


def test_blocked_windows_equal_plain(spark, bars_pdf):
    bars = spark.createDataFrame(bars_pdf)
    cfg_small = FE.FeatureConfig(block_rows=230)
    cfg_big = FE.FeatureConfig(block_rows=100_000)
    small = FE.wide_features(bars, cfg_small, with_emas=False).toPandas()
    big = FE.wide_features(bars, cfg_big, with_emas=False).toPandas()
    cols = [c for c in small.columns if c not in ("symbol", "timestamp")]
    _compare(small, big, cols, rel=1e-12, abs_=1e-15)


def recurrence(x: np.ndarray, span: int) -> np.ndarray:
    a, out = 2 / (span + 1), [x[0]]
    for value in x[1:]:
        out.append((1 - a) * out[-1] + a * value)
    return np.array(out)


def test_a_bar_without_a_close_repeats_the_averages(spark):
    closes = [None, 10.0, 12.0, None, None, 11.0, 15.0]
    rows = [("S", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=5 * i), c) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "symbol string, timestamp timestamp, close double")
    for block_rows in (1, 2, 100):
        got = FE.ema(bars, FE.FeatureConfig(ema_fast_span=3, block_rows=block_rows)).orderBy("timestamp").collect()
        assert got[0]["ema_fast"] is None
        assert [r["ema_fast"] for r in got[1:]] == pytest.approx([10, 11, 11, 11, 11, 13])


def test_horizon_returns_look_back_whole_bars(spark):
    pdf = make_bars(n=300)
    got = FE.horizon_returns(spark.createDataFrame(pdf), FE.FeatureConfig(block_rows=25)).toPandas()
    closes = pdf.groupby("symbol")["close"]
    want = pdf[["symbol", "timestamp"]].assign(**{f"return_{h}": pdf["close"] / closes.shift(h) - 1 for h in (1, 3, 24)})
    _compare(got, want, ["return_1", "return_3", "return_24"])


def test_worked_cases(spark):
    def one(rows):
        return spark.createDataFrame(
            [("S", dt.datetime(2024, 1, 6, 13, 30) + dt.timedelta(minutes=5 * i), *r) for i, r in enumerate(rows)],
            "symbol string, timestamp timestamp, open double, high double, low double, close double, volume long",
        )

    shape = FE.candle_shape(one([(10.0, 14.0, 9.0, 13.0, 1), (10.0, 10.0, 10.0, 10.0, 1)])).orderBy("timestamp").collect()
    assert [shape[0][c] for c in FE.CANDLE_COLUMNS] == pytest.approx([5, 3, 1, 1, 0.6, 0.2, 0.2, 0.8])
    assert shape[1]["range"] is None and shape[1]["body_ratio"] is None and shape[1]["body"] == 0

    cal = FE.calendar_features(one([(1.0, 1.0, 1.0, 1.0, 1)])).collect()[0]
    assert (cal["hour"], cal["minute"], cal["day_of_week"], cal["is_weekend"]) == (13, 30, 5, 1)
    ses = FE.session_flags(one([(1.0, 1.0, 1.0, 1.0, 1)])).collect()[0]
    assert (ses["session_asia"], ses["session_europe"], ses["session_us"]) == (0, 1, 1)

    atr = FE.average_true_range(
        one([(9.0, 10.0, 8.0, 9.0, 1), (12.0, 13.0, 11.0, 12.0, 1), (8.0, 12.0, 7.0, 8.0, 1)]), FE.FeatureConfig(atr_window=2)
    ).orderBy("timestamp").collect()
    assert [r["true_range"] for r in atr] == [2, 4, 5]
    assert [r["atr"] for r in atr] == [None, 3, 4.5]

    e = FE.ema(one([(c, c, c, c, 1) for c in (10.0, 12.0, 11.0, 15.0)]), FE.FeatureConfig(ema_fast_span=3)).orderBy("timestamp")
    assert [r["ema_fast"] for r in e.collect()] == pytest.approx([10, 11, 11, 13])

    moments = FE.rolling_return_moments(
        one([(c, c, c, c, 1) for c in (1.0, 2.0, 3.0, 4.0, 10.0)]), FE.FeatureConfig(rolling_windows=(5,))
    )
    assert moments.count() == 5


def test_moment_example_window():
    w = np.array([1, 2, 3, 4, 10], dtype=float)
    assert skew_g1(w) == pytest.approx(1.697056, abs=1e-6)
    assert kurt_g2(w) == pytest.approx(3.152, abs=1e-6)
    assert quantile7(w, 0.2) == pytest.approx(1.8)
    assert quantile7(w, 0.8) == pytest.approx(5.2)


def test_moments_of_constant_and_gapped_return_windows(spark):
    # Doubling closes give a return of exactly 1.0 on every bar: a constant
    # nonzero window, whose skew is 0 and excess kurtosis -3. A missing close
    # leaves the windows that reach its returns NULL.
    closes = [1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0, None, 128.0, 256.0, 512.0, 1024.0, 2048.0, 4096.0]
    bars = spark.createDataFrame(
        [("S", dt.datetime(2024, 1, 8) + dt.timedelta(minutes=5 * i), c, c, c, c, 1) for i, c in enumerate(closes)],
        "symbol string, timestamp timestamp, open double, high double, low double, close double, volume long",
    )
    got = FE.rolling_return_moments(bars, FE.FeatureConfig(rolling_windows=(5,))).orderBy("timestamp").collect()
    skew = [r["return_skew_5"] for r in got]
    kurt = [r["return_kurt_5"] for r in got]
    # Returns exist from bar 1; bars 7 and 8 have none (missing close), so the
    # first complete windows end at bars 5 and 6, then again from bar 13.
    assert skew == [None] * 5 + [0.0, 0.0] + [None] * 6 + [0.0]
    assert kurt == [None] * 5 + [-3.0, -3.0] + [None] * 6 + [-3.0]


def test_session_returns_match_brute_force(spark, bars_pdf):
    got = FE.session_return_stats(spark.createDataFrame(bars_pdf)).toPandas()
    rows = []
    for sym, g in bars_pdf.groupby("symbol"):
        g = g.sort_values("timestamp")
        c = g["close"].to_numpy()
        r = np.full(len(c), np.nan)
        ok = (c[1:] > 0) & (c[:-1] > 0)
        r[1:][ok] = c[1:][ok] / c[:-1][ok] - 1
        hour = pd.to_datetime(g["timestamp"]).dt.hour.to_numpy()
        for name, lo, hi in (("asia", 0, 7), ("europe", 7, 15), ("us", 13, 21)):
            v = r[(hour >= lo) & (hour < hi) & ~np.isnan(r)]
            if len(v):
                rows.append((sym, name, len(v), v.mean(), v.std(ddof=1) if len(v) > 1 else np.nan))
    want = pd.DataFrame(rows, columns=["symbol", "session", "bars", "mean_return", "std_return"])
    g = got.sort_values(["symbol", "session"]).reset_index(drop=True)
    w = want.sort_values(["symbol", "session"]).reset_index(drop=True)
    assert list(g["bars"]) == list(w["bars"])
    assert np.allclose(g["mean_return"], w["mean_return"], rtol=1e-9, atol=1e-15)
    assert np.allclose(g["std_return"].astype(float), w["std_return"], rtol=1e-9, atol=1e-15, equal_nan=True)
