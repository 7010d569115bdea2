"""Expected results from DuckDB, and their comparison with Spark results, ignoring row order."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["search_log", "pending_searches", "feed_lines", "model_scores"]


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        col = df[c]
        if col.dtype == object and col.map(lambda v: isinstance(v, (list, np.ndarray))).any():
            df[c] = col.map(lambda v: None if v is None else tuple(np.round(np.asarray(v, dtype=float), 6)))
        elif str(col.dtype).startswith("datetime") or (
            col.dtype == object and col.map(lambda v: hasattr(v, "isoformat")).any()
        ):
            df[c] = pd.to_datetime(col).astype("datetime64[us]")
        elif str(col.dtype).lower().startswith("float"):
            df[c] = col.astype(float).round(6)
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6) -> None:
    """Same columns, same rows in any order, floats within ``rtol``."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, b = _normalize(actual), _normalize(expected)
    for c in a.columns:
        x, y = a[c], b[c]
        if str(x.dtype).startswith("float") or str(y.dtype).startswith("float"):
            xs, ys = x.astype(float), y.astype(float)
            ok = np.isclose(xs, ys, rtol=rtol, atol=1e-9) | (xs.isna() & ys.isna())
        else:
            ok = x.astype(str) == y.astype(str)
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ"

def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the project tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}')")
    return con
