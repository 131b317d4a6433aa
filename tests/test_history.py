"""Macro levels, history import, trades, label balance and drift against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from barforge.functions import windows
from barforge.operators import splits as S
from barforge.operators.evaluation import trade_ledger
from barforge.operators.features import FeatureConfig, macro_correlation
from barforge.operators.labels import LabelConfig, macro_weight
from barforge.sources.history import fill_history, judge_history
from barforge.sources.macro import MACRO_SERIES, attach_levels, attach_macro, tick_changes

START = dt.datetime(2024, 1, 1)
QUOTES = "quote_id long, series string, quote_time timestamp, value double, published_at timestamp"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def known(quotes, series, now):
    """What is known of a series at a moment."""
    latest = {}
    for quote_id, s, quote_time, value, published in quotes:
        if s.strip().lower() == series and quote_time <= now and published <= now:
            latest[quote_time] = max(latest.get(quote_time, ()), (published, quote_id, value), key=lambda x: x[:2])
    found = {q: v[2] for q, v in latest.items() if v[2] is not None}
    return found[max(found)] if found else None


def test_no_bar_sees_the_future(spark):
    rng = random.Random(1)
    quotes = []
    for i in range(250):
        quote_time = at(1440 * rng.randint(0, 20))
        value = None if rng.random() < 0.3 else round(rng.random(), 3)
        quotes.append((i, rng.choice(["dxy", " VIX", "spx"]), quote_time, value, quote_time + dt.timedelta(minutes=rng.choice([-30, 0, 120, 2000, 9000]))))
    bars = spark.createDataFrame([(s, at(97 * i), float(i)) for i in range(400) for s in "AB"], "symbol string, timestamp timestamp, close double")
    found = attach_macro(bars, spark.createDataFrame(quotes, QUOTES)).collect()
    assert len(found) == 800
    for r in found:
        assert [r[f"{s}_close"] for s in MACRO_SERIES] == [known(quotes, s, r.timestamp) for s in MACRO_SERIES], r


def test_a_null_revision_erases_a_quote_only_once_it_is_published(spark):
    quotes = [(1, "dxy", at(0), 1.0, at(10)), (2, "dxy", at(100), 2.0, at(110)), (3, "dxy", at(100), None, at(200)), (4, "dxy", at(0), 5.0, at(300))]
    bars = spark.createDataFrame([("A", at(i)) for i in (5, 10, 109, 110, 199, 200, 299, 300)], "symbol string, timestamp timestamp")
    found = attach_macro(bars, spark.createDataFrame(quotes, QUOTES)).orderBy("timestamp").collect()
    assert [r.dxy_close for r in found] == [None, 1.0, 1.0, 2.0, 2.0, 1.0, 1.0, 5.0]


def test_ticks_after_a_bar_do_not_change_it(spark):
    ticks = [(1, "DXY ", at(0), 1.0), (2, "dxy", at(0), 2.0), (3, "dxy", at(7), None), (4, "dxy", at(8), float("nan")), (5, "vix", at(9), 3.0), (6, "dxy", None, 9.0), (7, "dxy", at(20), 4.0)]
    bars = spark.createDataFrame([("A", at(i)) for i in (-5, 0, 10, 20)], "symbol string, timestamp timestamp")
    ticks = spark.createDataFrame(ticks, "tick_id long, series string, quote_time timestamp, value double")
    found = attach_levels(bars, tick_changes(ticks)).orderBy("timestamp").collect()
    assert [(r.dxy_close, r.vix_close, r.spx_close) for r in found] == [(None, None, None), (2.0, None, None), (2.0, 3.0, None), (4.0, 3.0, None)]


def test_macro_correlation_and_weight(spark):
    rng = np.random.default_rng(0)
    close, level = rng.random(90) + 1, np.repeat(rng.random(30), 3)
    level[65:] = level[65]
    rows = [("A", at(5 * i), float(c), float(v), None, None, None) for i, (c, v) in enumerate(zip(close, level))]
    bars = spark.createDataFrame(rows, "symbol string, timestamp timestamp, close double, dxy_close double, vix_close double, us10y_close double, spx_close double")
    found = macro_correlation(bars, FeatureConfig(block_rows=70)).orderBy("timestamp").collect()
    expected = [None if i < 59 else np.corrcoef(close[i - 59 : i + 1], level[i - 59 : i + 1])[0, 1] for i in range(90)]
    assert [r.gold_dxy_cor for r in found] == [None if x is None else pytest.approx(x) for x in expected]
    assert found[59].gold_dxy_cor_diff is None and found[60].gold_dxy_cor_diff == pytest.approx(expected[60] - expected[59])
    assert {r.gold_vix_cor for r in found} == {None}
    table = spark.createDataFrame([(i, "A", at(i), w, v, c) for i, (w, v, c) in enumerate([(2.0, 1, -0.6), (2.0, -1, -0.5), (2.0, 0, 0.9), (2.0, 1, None)])], "i int, symbol string, timestamp timestamp, sample_weight double, vetoed_label int, gold_dxy_cor double")
    weights = macro_weight(table.select("symbol", "timestamp", "sample_weight"), table, table, LabelConfig()).orderBy("timestamp").collect()
    assert [r.sample_weight for r in weights] == pytest.approx([2.0, 1.2, 2.0, 1.2])


def test_history_is_judged_and_filled(spark):
    nan, inf = float("nan"), float("inf")
    good = (1.0, 1.0, 2.0, 1.5)
    rows = [
        (9, "abc ", at(0), *good, None), (3, "ABC", at(0), 5.0, 4.0, 6.0, 5.0, 7), (4, "ABC", at(15), *good, 1), (5, "ABC", at(3), *good, 1), (6, "ABC", None, *good, 1),
        (7, "ABC", at(5), 1.0, None, 1.0, 1.0, 1), (8, "ABC", at(5), 1.0, nan, 0.0, 1.0, 1), (10, "ABC", at(5), 1.0, inf, 1.0, 1.0, 1), (11, "ABC", at(5), 1.0, 1.0, 0.0, 1.0, 1), (1, "ABC", at(0), -1.0, 1.0, 1.0, 1.0, 1),
    ]
    judged = judge_history(spark.createDataFrame(rows, "bar_id long, symbol string, timestamp timestamp, open double, high double, low double, close double, volume long"))
    assert {r.bar_id: r.reason for r in judged.collect()} == {
        9: "repeated", 3: None, 4: None, 5: "bad_time", 6: "bad_time", 7: "missing_price", 8: "missing_price", 10: "bad_price", 11: "bad_price", 1: "bad_price",
    }
    filled = [tuple(r)[1:] for r in fill_history(judged).orderBy("timestamp").collect()]
    assert filled == [(at(5 * i), 5.0, 4.0, 6.0, 5.0, 0 if i else 7, int(i > 0)) for i in range(3)] + [(at(15), *good, 1, 0)]


@pytest.mark.parametrize("bucket", [windows.WEEK_MICROS, 3_600_000_000])
def test_trades_equal_a_plain_loop(spark, bucket, monkeypatch):
    monkeypatch.setattr("barforge.operators.evaluation.WEEK_MICROS", bucket)
    monkeypatch.setattr(windows, "WEEK_MICROS", bucket)
    rng, rows, expected = random.Random(4), [], []
    for symbol in "ABC":
        steps = [(at(5 * i), rng.random() + 1, p) for i, p in enumerate(p for _ in range(60) for p in [rng.choice([-1, 0, 1])] * rng.randint(1, 9))]
        rows += [(symbol, "m", "rolling", *s) for s in steps]
        start = 0
        for i in range(1, len(steps) + 1):
            if i == len(steps) or steps[i][2] != steps[start][2]:
                (entry, price, side), exit_ = steps[start], steps[i] if i < len(steps) else (None, None)
                net = None if exit_[0] is None else side * (exit_[1] / price - 1) - 0.0004
                expected += [(symbol, entry, side, price, exit_[0], exit_[1], i - start, net and pytest.approx(net))] if side else []
                start = i
    table = spark.createDataFrame(rows, "symbol string, model string, strategy string, timestamp timestamp, close double, y_pred int")
    found = trade_ledger(table).orderBy("symbol", "entry_time").drop("model", "strategy").collect()
    assert [tuple(r) for r in found] == expected


def test_label_balance_has_all_labels(spark):
    labels = [0] * 4 + [1, 1, -1, 1, 1]
    rows = spark.createDataFrame([("A", i, v) for i, v in enumerate(labels)], "symbol string, row_index long, label int")
    folds = S.fold_bounds(S.row_counts(rows), S.SplitConfig(test_splits=2, rolling_window=4, expanding_window=4))
    found = S.label_balance(rows, folds).collect()
    assert len(found) == folds.count() * 6
    for f in folds.collect():
        for part in ("train", "test"):
            own = Counter(labels[f[f"{part}_start"] : f[f"{part}_end"]])
            mine = {r.label: (r["count"], r.total, r.share) for r in found if (r.strategy, r.fold, r.part) == (f.strategy, f.fold, part)}
            assert mine == {x: (own[x], own.total(), own[x] / own.total()) for x in (-1, 0, 1)}


def plain_psi(train, test):
    train, test = (np.round(x, 9) + 0.0 for x in (train, test))
    ordered = np.sort(train)
    edges = sorted({ordered[math.ceil(k * len(train) / 10) - 1] for k in range(1, 10)})
    p, q = (np.bincount(np.searchsorted(edges, x), minlength=len(edges) + 1) / len(x) for x in (train, test))
    p, q = np.where(p > 0, p, 1e-4), np.where(q > 0, q, 1e-4)
    return float(((q - p) * np.log(q / p)).sum())

