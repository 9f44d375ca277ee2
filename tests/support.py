"""Helpers for comparing Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

ARCHIVE_TABLES = ("raw_games", "leagues", "teams", "venues", "seasons")


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the archive's tables as views under their own names."""
    con = duckdb.connect()
    for t in ARCHIVE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def plain(v: object) -> object:
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, float):
        return round(v, 9)
    return v


def _key(row: tuple) -> tuple:
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(plain(x) for x in r) for r in df.collect()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
