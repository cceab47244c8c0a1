"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def data_dir(scale: str) -> str:
    """The folder of landing tables at one scale, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("order_rows", "price_rows", "landing_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())
