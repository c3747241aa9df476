"""Helpers for comparing Spark results with DuckDB and with expected rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("topic_messages", "producer_messages", "order_lines", "bronze_sales", "report_files", "check_rules")


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "asDict"):
        return tuple(sorted((k, norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def spark_bag(df) -> Counter:
    return bag(df.collect())


def duck_bag(tables_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return bag(con.sql(sql).fetchall())


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
