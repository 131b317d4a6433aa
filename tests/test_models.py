"""Walk-forward models learn a planted signal and stay near chance on noise."""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import replace

import numpy as np
import pytest
from barforge.operators import splits as S

N = 600


def labelled(spark, planted: bool, seed: int = 5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(N, 6))
    if planted:
        y = np.where(x[:, 0] > 0.4, 1, np.where(x[:, 0] < -0.4, -1, 0))
    else:
        y = rng.choice([-1, 0, 1], size=N, p=[0.3, 0.4, 0.3])
    rows = [
        ("X", i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=5 * i), [float(v) for v in x[i]], int(y[i]), 1.0, 0.001)
        for i in range(N)
    ]
    df = spark.createDataFrame(
        rows, "symbol string, row_index long, timestamp timestamp, features array<double>, label int, sample_weight double, future_return double"
    )
    return df


def test_assemble_refuses_targets(spark):
    df = spark.createDataFrame([("X", dt.datetime(2024, 1, 1), 0, 1.0, 1, 1.0, 0.1)],
                               "symbol string, timestamp timestamp, row_index long, close double, label int, sample_weight double, future_log_return double")
    with pytest.raises(ValueError):
        S.assemble_features(df, ["close", "future_log_return"])
    out = S.assemble_features(df, ["close"]).collect()[0]
    assert out["features"] == [1.0]


def training_inputs(spark):
    lab = labelled(spark, True)
    folds = S.fold_bounds(S.row_counts(lab), S.SplitConfig(test_splits=2, rolling_window=300, expanding_window=300))
    return lab, folds, S.tuning_holdout(lab, folds)
