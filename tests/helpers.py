"""Comparison helpers: results as order-insensitive bags of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter

import duckdb


def norm(value):
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(sql: str, folder: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def json_equal(a: str | None, b: str | None) -> bool:
    if a is None or b is None:
        return a is b
    return json.loads(a) == json.loads(b)
