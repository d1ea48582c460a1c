"""Helpers to build small readings tables and compare DataFrames."""

from __future__ import annotations

import datetime as dt
import pandas as pd

from cgmspark.plans.jobs import READINGS_SCHEMA


def readings_df(spark, glucose, subject=1, start="2024-01-01 00:00:00", step_min=5, **cols):
    """A readings table for one subject: one row per glucose value, five minutes apart, seq from 1."""
    t0 = dt.datetime.fromisoformat(start)
    rows = []
    for i, g in enumerate(glucose):
        rows.append(
            (
                subject, i + 1, 1, i + 1, t0 + dt.timedelta(minutes=step_min * i), None, None,
                float(cols.get("basal", [1.0] * len(glucose))[i]), 0.0,
                float(cols.get("bolus", [0.0] * len(glucose))[i]), 0.0,
                float(cols.get("carbs", [0.0] * len(glucose))[i]),
                None if g is None else float(g),
            )
        )
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def frame(df, order):
    return df.toPandas().sort_values(order).reset_index(drop=True)


def _missing(x) -> bool:
    if x is None or x is pd.NA or x is pd.NaT:
        return True
    try:
        return bool(pd.isna(x)) if not hasattr(x, "__len__") or isinstance(x, str) else False
    except (TypeError, ValueError):
        return False


def same_rows(a: pd.DataFrame, b: pd.DataFrame, keys, tol=1e-6):
    """Assert equal row sets (keys define order); doubles compared with a relative tolerance."""
    cols = list(b.columns)
    a = a[cols].sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)
    assert len(a) == len(b), (len(a), len(b))
    for c in cols:
        for x, y in zip(a[c], b[c]):
            xn, yn = _missing(x), _missing(y)
            if xn or yn:
                assert xn and yn, (c, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (c, x, y)
            elif isinstance(x, (pd.Timestamp, dt.datetime)) or isinstance(y, (pd.Timestamp, dt.datetime)):
                assert pd.Timestamp(x) == pd.Timestamp(y), (c, x, y)
            elif hasattr(x, "__len__") and not isinstance(x, str):
                assert [str(v) for v in x] == [str(v) for v in y], (c, x, y)
            else:
                assert str(x) == str(y), (c, x, y)
