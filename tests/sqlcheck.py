"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def connect(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{root}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.map(lambda v: isinstance(v, bool)).all() and len(s):
            out[c] = s.astype(object)
        elif len(s) and isinstance(s.iloc[0], datetime.date):
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_integer_dtype(s) or str(s.dtype).startswith("Int"):
            out[c] = s.astype("Int64")
    return out


def assert_same(actual, con, sql: str, rel: float = 1e-6, abs_tol: float = 1e-9) -> None:
    """Spark DataFrame ``actual`` holds the same multiset of rows as ``sql`` (floats within ``rel``)."""
    a = _normalise(actual.toPandas())
    b = _normalise(con.execute(sql).df())
    assert list(b.columns) == list(a.columns) or sorted(b.columns) == sorted(a.columns), (list(a.columns), list(b.columns))
    b = b[list(a.columns)]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    keys = [c for c in a.columns if c not in floats]
    if keys:
        a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
        b = b.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
        for c in keys:
            left, right = a[c].astype(object), b[c].astype(object)
            same = (left == right) | (left.isna() & right.isna())
            assert bool(same.all()), f"column {c} differs:\n{pd.concat([a[~same], b[~same]], axis=1).head()}"
    for c in floats:
        x = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype=float)
        y = pd.to_numeric(b[c], errors="coerce").to_numpy(dtype=float)
        ok = np.isclose(x, y, rtol=rel, atol=abs_tol, equal_nan=True)
        assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}: {x[~ok][:5]} vs {y[~ok][:5]}"
