"""Comparison of a Spark result with rows from DuckDB or hand-made expectations."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = s.astype("datetime64[us]")
    return out.reset_index(drop=True)


def _same(a, b, rtol: float, atol: float) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_missing = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_missing or b_missing:
        # pandas turns NULL doubles into NaN, so both count as missing here.
        return a_missing and b_missing
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, (list, np.ndarray)) or isinstance(b, (list, np.ndarray)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, dict) or isinstance(b, dict):
        return dict(a) == dict(b)
    return a == b


def _clean(v):
    if v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if v is pd.NA:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = _normalise(df)[columns]
    return [tuple(_clean(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, (float, np.floating)):
            key.append((1, "nan" if math.isnan(v) else f"{round(float(v), 6):+024.6f}"))
        elif isinstance(v, (int, np.integer)):
            key.append((1, f"{int(v):+021d}"))
        else:
            key.append((1, str(v)))
    return key


def assert_rows_equal(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                      rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns, same multiset of rows (floats within tolerance)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    order = (key or []) + [c for c in cols if c not in (key or [])]
    a = sorted(rows_of(actual, order), key=_sort_key)
    e = sorted(rows_of(expected, order), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        ok = all(_same(x, y, rtol, atol) for x, y in zip(ra, re_))
        assert ok, f"row {i} differs:\n  spark  {ra}\n  oracle {re_}\n  columns {order}"


def assert_matches_sql(sdf, sql: str, folder: str, key: list[str] | None = None,
                       rtol: float = 1e-9, atol: float = 1e-9) -> None:
    expected = duck_views(folder).execute(sql).df()
    actual = sdf.toPandas()
    assert_rows_equal(actual, expected, key, rtol, atol)
