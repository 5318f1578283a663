"""Row-for-row comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["raw_pages", "statements", "prices", "shares", "code_cache", "stored_cells"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in values)


def diff(spark_df, con, sql: str, limit: int = 5) -> tuple[list, list]:
    """Rows only in Spark's result and rows only in the reference."""
    cols = spark_df.columns
    rel = con.sql(sql)
    ref_cols = rel.columns
    ref = [dict(zip(ref_cols, r)) for r in rel.fetchall()]
    got = [r.asDict() for r in spark_df.collect()]
    a, b = rows_of(got, cols), rows_of(ref, cols)
    only_spark = list((a - b).elements())[:limit]
    only_ref = list((b - a).elements())[:limit]
    return only_spark, only_ref
