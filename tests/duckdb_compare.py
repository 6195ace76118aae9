"""Helpers that run reference SQL with DuckDB and compare it with Spark results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from langpulse.schemas import TABLE_SCHEMAS
from langpulse.sources.tables import table_path


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def normalize(value):
    """Make Spark and DuckDB values comparable (rows, lists, dicts, floats)."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [normalize(tuple(r)) for r in df.collect()]


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [normalize(tuple(r)) for r in rel.fetchall()]


def bag_difference(left: list[tuple], right: list[tuple], limit: int = 5):
    """Rows in one bag and not the other, both ways, a few of each."""
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return only_left, only_right
