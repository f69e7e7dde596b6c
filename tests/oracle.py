"""Comparing a Spark result with an independent DuckDB statement over the same Parquet tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _same(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or hasattr(a, "__len__") and not isinstance(a, str):
        return list(a) == list(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_matches(spark_df, expected: pd.DataFrame, key, tol=1e-9, columns=None):
    got = spark_df.toPandas()
    columns = columns or list(expected.columns)
    assert set(columns) <= set(got.columns), f"missing columns {set(columns) - set(got.columns)}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    key = list(key)
    g = got[columns].sort_values(key, na_position="first").reset_index(drop=True)
    e = expected[columns].sort_values(key, na_position="first").reset_index(drop=True)
    bad = []
    for c in columns:
        for i in range(len(g)):
            if not _same(g.at[i, c], e.at[i, c], tol):
                bad.append((c, i, g.at[i, c], e.at[i, c]))
                break
    assert not bad, f"mismatches: {bad[:10]}"
