"""Helpers to compare a Spark DataFrame with a DuckDB query as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("code_lines", "incident_lines", "incident_archive")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with the project's tables as views, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    if isinstance(value, dt.datetime):
        # Both sides must give naive UTC wall-clock times; an aware value is
        # kept as is so that it shows up as a difference.
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normal(v) for v in value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in df.collect())


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in con.execute(sql).fetchall())


def difference(df, con, sql: str, show: int = 5) -> str:
    """Empty when equal as multisets; else a short description of the gap."""
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    if got == want:
        return ""
    extra, missing = got - want, want - got
    return (f"spark {sum(got.values())} rows, sql {sum(want.values())}; "
            f"extra {list(extra.items())[:show]}; missing {list(missing.items())[:show]}")
