"""Compare a Spark result with a reference SQL result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, max_show: int = 5):
    got_cols = spark_df.columns
    got = _rows(tuple(r) for r in spark_df.collect())
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = _rows(res.fetchall())
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    if got != want:
        g, w = set(got), set(want)
        only_g = [r for r in got if r not in w][:max_show]
        only_w = [r for r in want if r not in g][:max_show]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n"
            f"only in spark: {only_g}\nonly in sql: {only_w}"
        )
