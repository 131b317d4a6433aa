"""Labels, folds, class weights and evaluation metrics on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from barforge.operators import evaluation as E
from barforge.operators import labels as L
from barforge.operators import splits as S


def ts(i: int) -> dt.datetime:
    return dt.datetime(2024, 1, 2) + dt.timedelta(minutes=5 * i)


def test_context_weight_and_veto(spark):
    cfg = L.LabelConfig(horizon=1)
    row = spark.createDataFrame(
        [("X", ts(0), 100.0, 1, 0, 1, 0), ("X", ts(1), 101.0, 0, 0, 0, 0)],
        "symbol string, timestamp timestamp, close double, bull_fvg int, bear_fvg int, breakout_up int, breakout_down int",
    )
    w = L.context_weights(row, cfg).orderBy("timestamp").collect()
    assert w[0]["sample_weight"] == pytest.approx(2.52)
    assert w[1]["sample_weight"] == 1.0

    closes = [100.0, 101.0, 102.0, 103.0, 104.0]
    dirs = [1, 1, 1, -1, 0]
    rows = spark.createDataFrame(
        [("X", ts(i), c, d) for i, (c, d) in enumerate(zip(closes, dirs))], "symbol string, timestamp timestamp, close double, trend_dir int"
    )
    v = L.trend_veto(rows, L.LabelConfig(horizon=1, threshold=0.0)).orderBy("timestamp").collect()
    assert [r["label"] for r in v] == [1, 1, 1, 1, None]
    assert [r["vetoed_label"] for r in v] == [0, 0, 1, 0, None]


def test_fold_bounds_example(spark):
    counts = spark.createDataFrame([("X", 23)], "symbol string, n_rows long")
    cfg = S.SplitConfig(test_splits=3, rolling_window=10, expanding_window=10)
    b = S.fold_bounds(counts, cfg).orderBy("strategy", "fold").collect()
    roll = [(r["train_start"], r["train_end"], r["test_start"], r["test_end"]) for r in b if r["strategy"] == "rolling"]
    exp = [(r["train_start"], r["train_end"], r["test_start"], r["test_end"]) for r in b if r["strategy"] == "expanding"]
    assert roll == [(0, 10, 10, 14), (4, 14, 14, 18), (8, 18, 18, 22)]
    assert exp == [(0, 10, 10, 14), (0, 14, 14, 18), (0, 18, 18, 22)]
    assert S.fold_bounds(spark.createDataFrame([("X", 10)], "symbol string, n_rows long"), cfg).count() == 0


def preds_df(spark, y_true, y_pred, returns, fold=1):
    return spark.createDataFrame(
        [("X", "m", "rolling", fold, i, ts(i), t_, p, r) for i, (t_, p, r) in enumerate(zip(y_true, y_pred, returns))],
        "symbol string, model string, strategy string, fold int, row_index long, timestamp timestamp, y_true int, y_pred int, future_return double",
    )


def test_classification_metrics_example(spark):
    m = E.classification_metrics(preds_df(spark, [1, 1, 0, 0], [1, -1, 0, 0], [0.0] * 4)).collect()[0]
    assert (m["accuracy"], m["precision_macro"], m["recall_macro"], m["f1_macro"]) == pytest.approx((0.75, 2 / 3, 0.5, 5 / 9))


def test_stitching_carries_position_and_top_folds(spark):
    a = preds_df(spark, [1, 1], [1, 1], [0.01, 0.01], fold=1)
    b = spark.createDataFrame(
        [("X", "m", "rolling", 2, 2 + i, ts(2 + i), 0, 1, 0.01) for i in range(2)],
        a.schema,
    )
    both = a.unionByName(b)
    s = E.stitched_equity(both).orderBy("timestamp").collect()
    # Only the very first row pays to open the position.
    assert [r["net_return"] for r in s] == pytest.approx([0.0098, 0.01, 0.01, 0.01])
    top = E.top_folds_equity(both, E.EvalConfig(top_k=1)).count()
    assert top == 0
    top2 = E.top_folds_equity(both, E.EvalConfig(top_k=2)).count()
    assert top2 == 4


def test_model_summary_single_fold_std_is_null(spark):
    report = E.fold_report(preds_df(spark, [1, 0], [1, 0], [0.01, 0.0]))
    s = E.model_summary(report).collect()[0]
    assert s["f1_std"] is None and s["stability_score"] == 0.0


def test_label_settings_equal_plain_counts(spark):
    closes = [100 + (i * 37 % 23) / 50 for i in range(60)]
    rows = spark.createDataFrame([("A", ts(i), c) for i, c in enumerate(closes)] + [("B", ts(0), 1.0)], "symbol string, timestamp timestamp, close double")
    got = {(r.symbol, r.horizon, r.threshold): r for r in L.compare_settings(rows, (1, 7), (0.0, 0.001), 0.0004, L.LabelConfig(block_rows=16)).collect()}
    assert len(got) == 4
    for (_, h, threshold), r in got.items():
        moves = [b / a - 1 for a, b in zip(closes, closes[h:])]
        want = [sum(m < -threshold for m in moves), sum(abs(m) <= threshold for m in moves), sum(m > threshold for m in moves)]
        assert r.rows == len(moves)
        assert [r.down_share, r.flat_share, r.up_share] == pytest.approx([w / len(moves) for w in want])
        assert r.covered_share == pytest.approx(sum(abs(m) > 0.0004 for m in moves) / len(moves))


def test_portfolio_equals_a_plain_loop(spark):
    start = dt.datetime(2023, 12, 31, 23, 0)
    series = {"A": range(0, 40), "B": range(5, 30)}
    rows, earned = [], {}
    for s, slots in series.items():
        before = []
        for i in slots:
            close, up, down = 100 + i * 7 % 11, int(i % 3 == 0), int(i % 5 == 0)
            at = start + dt.timedelta(minutes=5 * i)
            rows.append((s, at, float(close), 0.0, 0, up, down))
            (c, p), (_, q) = before[-1] if before else (close, 0), before[-2] if len(before) > 1 else (0, 0)
            earned.setdefault(at, []).append(p * (close / c - 1) - abs(p - q) * 0.0002)
            before.append((close, up - down))
    schema = "symbol string, timestamp timestamp, close double, return double, trend_dir int, breakout_up int, breakout_down int"
    report = {(r.model, r.year): r for r in E.portfolio_report(E.rule_returns(spark.createDataFrame(rows, schema))).collect()}
    assert len(report) == 6
    for year in (2023, 2024):
        returns = [sum(v) / len(v) for at, v in sorted(earned.items()) if at.year == year]
        equity, peak, worst = 1.0, 0.0, 0.0
        for r in returns:
            equity *= 1 + r
            peak = max(peak, equity)
            worst = min(worst, equity / peak - 1)
        got = report["breakout", year]
        mean = sum(returns) / len(returns)
        deviation = (sum((r - mean) ** 2 for r in returns) / len(returns)) ** 0.5
        assert got.symbols == 2
        assert [got.total_return, got.max_drawdown, got.sharpe, got.winrate] == pytest.approx(
            [equity - 1, worst, mean / deviation * 72576**0.5, sum(r > 0 for r in returns) / len(returns)]
        )
        assert (report["trend", year].total_return, report["trend", year].sharpe) == (0.0, 0.0)
