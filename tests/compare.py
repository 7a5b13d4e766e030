"""Comparing a Spark result with a DuckDB result, row by row after sorting."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _cell(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in list(v))
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def _rows(df: pd.DataFrame):
    rows = [tuple(_cell(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(str(x) for x in r))


def _close(a, b, rel) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(expected.columns)
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for x, y in zip(g, e):
        assert all(_close(a, b, rel) for a, b in zip(x, y)), f"{x} != {y}"
