"""Run reference SQL in DuckDB over a tables folder and compare with Spark."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(values):
    return sorted((tuple(_norm(v) for v in r) for r in values), key=repr)


def assert_same(df, tables_dir: str, sql: str):
    columns, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == columns, (df.columns, columns)
    got = rows_of(map(tuple, df.collect()))
    want = rows_of(expected)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
