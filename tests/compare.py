"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "stock_report_rows",
    "product_master",
    "general_catalog",
    "special_catalog",
    "product_lines",
    "snapshot_entries",
    "previous_stock",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = set(spark_rows), set(duck_rows)
    only_s = sorted(a - b, key=repr)[:limit]
    only_d = sorted(b - a, key=repr)[:limit]
    return f"spark-only {only_s}\nduckdb-only {only_d}\ncounts {len(spark_rows)} vs {len(duck_rows)}"
