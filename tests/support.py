"""Helpers: run reference SQL in DuckDB over a data folder and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return round(v, digits - 1 - int(math.floor(math.log10(abs(v))))) if math.isfinite(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(rows, digits: int = 12) -> list:
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 12) -> None:
    cols, expected = duckdb_rows(sql, folder)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = normalized(got, digits), normalized(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
