"""Comparison helpers for tests."""

from __future__ import annotations

import math

import pandas as pd


def to_rows(df, keys):
    """Spark DataFrame to a key-sorted pandas frame."""
    pdf = df.toPandas()
    return pdf.sort_values(list(keys), kind="stable").reset_index(drop=True)


def same_value(a, b, rel=1e-9, abs_=1e-12) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT or (not isinstance(a, (str, bytes)) and pd.isna(a))
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or (not isinstance(b, (str, bytes)) and pd.isna(b))
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    import datetime as dt

    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        a = a.date()
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        b = b.date()
    return a == b


def assert_same_table(left: pd.DataFrame, right: pd.DataFrame, keys, rel=1e-9, abs_=1e-12) -> None:
    """Both frames hold the same rows (matched on ``keys``) with equal values in shared columns."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    cols = [c for c in left.columns if c in right.columns]
    l = left.sort_values(list(keys), kind="stable").reset_index(drop=True)
    r = right.sort_values(list(keys), kind="stable").reset_index(drop=True)
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(l[c].tolist(), r[c].tolist())):
            if not same_value(a, b, rel, abs_):
                bad.append((c, i, a, b))
                break
    assert not bad, f"mismatches (column, row, left, right): {bad[:10]}"
