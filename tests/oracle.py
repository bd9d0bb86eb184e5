"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(data_dir, sql)
    assert scols == dcols, (scols, dcols)
    a = sorted((tuple(_norm(x) for x in r) for r in srows), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in drows), key=repr)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; spark only {only_s}; duckdb only {only_d}")
