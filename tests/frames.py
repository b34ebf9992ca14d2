"""Order-free comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ratings", "movies", "rating_lines", "movie_lines")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else s
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None).astype("object")
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype("object")
        out[c] = s.astype("object").where(s.notna(), None)
    return out


def _sort_key(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return (0, "")
    if isinstance(v, (int, float, np.integer, np.floating)):
        return (1, round(float(v), 6))
    return (2, str(v))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same column names and the same multiset of rows, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    cols = list(a.columns)
    ra = sorted(a.itertuples(index=False, name=None), key=lambda r: [_sort_key(v) for v in r])
    re_ = sorted(e.itertuples(index=False, name=None), key=lambda r: [_sort_key(v) for v in r])
    for i, (x, y) in enumerate(zip(ra, re_)):
        for c, u, v in zip(cols, x, y):
            if u is None or v is None:
                assert u is None and v is None, f"row {i} column {c}: {u!r} vs {v!r}"
            elif isinstance(u, (float, np.floating)) or isinstance(v, (float, np.floating)):
                fu, fv = float(u), float(v)
                if np.isnan(fu) or np.isnan(fv):
                    assert np.isnan(fu) and np.isnan(fv), f"row {i} column {c}: {u!r} vs {v!r}"
                else:
                    assert abs(fu - fv) <= abs_ + rel * abs(fv), f"row {i} column {c}: {u!r} vs {v!r}"
            else:
                assert u == v or str(u) == str(v), f"row {i} column {c}: {u!r} vs {v!r}"
