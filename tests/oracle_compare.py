"""Run a query on Spark and its reference SQL on DuckDB over the same tables, and compare."""

from __future__ import annotations

import datetime
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return str(value)


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def compare(spark_rows, duck_rows) -> tuple[bool, str]:
    left, right = as_multiset(spark_rows), as_multiset(duck_rows)
    if left == right:
        return True, f"{sum(left.values())} rows match"
    only_spark = list((left - right).elements())[:5]
    only_duck = list((right - left).elements())[:5]
    return False, (
        f"spark {sum(left.values())} rows, duckdb {sum(right.values())} rows; "
        f"only spark: {only_spark}; only duckdb: {only_duck}"
    )
