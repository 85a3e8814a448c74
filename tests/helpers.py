"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile
from collections import Counter

import numpy as np
import pandas as pd


def norm(v):
    """A hashable, comparable form of one cell value (timestamps as naive UTC text)."""
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (bool, int)):
        return round(float(v), 9)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(norm(x) for x in rec) for rec in pdf[columns].itertuples(index=False))


def same_rows(left: pd.DataFrame, right: pd.DataFrame, columns: list[str]) -> tuple[Counter, Counter]:
    """Rows only in ``left`` and rows only in ``right`` (as multisets)."""
    a, b = rows_of(left, columns), rows_of(right, columns)
    return a - b, b - a


def write_file(df, folder: str, name: str) -> None:
    """``df`` as a single Parquet file, which a stream over ``folder`` takes up as a whole."""
    os.makedirs(folder, exist_ok=True)
    scratch = os.path.join(tempfile.mkdtemp(prefix="part-"), "df")
    df.coalesce(1).write.parquet(scratch)
    part = next(found for found in os.listdir(scratch) if found.endswith(".parquet"))
    shutil.move(os.path.join(scratch, part), os.path.join(folder, f"{name}.parquet"))
