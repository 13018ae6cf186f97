"""Comparison helpers for tests: rows as multisets, floats to nine digits."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def assert_same(spark_df, con, sql: str) -> None:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    expected = bag(res.fetchall())
    got = bag(spark_df.collect())
    assert spark_df.columns == cols
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
