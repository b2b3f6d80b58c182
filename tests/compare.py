"""Compare a Spark result with a DuckDB result as multisets, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("bank_transactions", "bank_customers", "city_regions")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, rel=1e-7):
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel=rel) for a, b in zip(g, e)), f"\n got {g}\nwant {e}"
