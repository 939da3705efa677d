"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, scale: str, tables=("ratings", "rating_lines", "block_lines", "cost_logs", "fit_params")):
    """Run ``sql`` in DuckDB with the named tables of one scale registered as views."""
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir(scale), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if v is None or (not isinstance(v, (list, tuple, str)) and pd.isna(v)):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def _close(a, b, rtol, atol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def rows_of(df) -> list[tuple]:
    """Spark DataFrame, pandas frame or list of rows as a list of normalized tuples."""
    if hasattr(df, "toPandas"):
        df = [tuple(r) for r in df.collect()]
    elif isinstance(df, pd.DataFrame):
        df = list(df.itertuples(index=False, name=None))
    return [tuple(_norm(v) for v in r) for r in df]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(actual, expected, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Multisets of rows are equal, floats within tolerance."""
    a = sorted(rows_of(actual), key=_sort_key)
    e = sorted(rows_of(expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y, rtol, atol), f"row {x} != expected {y}"


def assert_same_by_key(actual, expected, key_len: int, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Rows keyed by their first ``key_len`` values are equal, floats within tolerance."""
    a = {r[:key_len]: r for r in rows_of(actual)}
    e = {r[:key_len]: r for r in rows_of(expected)}
    assert len(a) == len(rows_of(actual)), "duplicate keys in result"
    assert set(a) == set(e), f"keys differ: {sorted(set(a) ^ set(e), key=_sort_key)[:5]}"
    for k in e:
        assert _close(a[k], e[k], rtol, atol), f"row {a[k]} != expected {e[k]}"
