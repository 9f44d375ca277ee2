"""Schemas of the archive and readers for its Parquet tables.

The archive is one large fact table, ``raw_games`` (one row per line of a delivered
monthly game file), and four small directories: ``leagues``, ``teams``, ``venues`` and
``seasons``. Every reader here is lazy: it binds a scan, and Catalyst prunes columns
and pushes filters into it when a report is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven positional fields of a game file, in file order. The file header cannot
# name them (it repeats ``PTS`` and has blank names), so they are bound by position.
GAME_FILE_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("visitor_team", T.StringType()),
    T.StructField("visitor_points", T.IntegerType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("home_points", T.IntegerType()),
    T.StructField("optional_1", T.StringType()),
    T.StructField("optional_2", T.StringType()),
    T.StructField("attendees", T.IntegerType()),
    T.StructField("arena", T.StringType()),
    T.StructField("notes", T.StringType()),
])

# Raw game rows as landed: the eleven file fields plus where and when the file arrived.
RAW_GAMES_SCHEMA = T.StructType(
    list(GAME_FILE_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_GAMES_SCHEMA.fields]

# The cleaned games table every scoring report reads.
GAMES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("start_seconds", T.IntegerType()),
    T.StructField("visitor_team", T.StringType()),
    T.StructField("visitor_points", T.IntegerType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("home_points", T.IntegerType()),
    T.StructField("attendees", T.IntegerType()),
    T.StructField("arena", T.StringType()),
])

GAME_COLUMNS = [f.name for f in GAMES_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the archive folder ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def raw_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_games")


def leagues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "leagues")


def teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "teams")


def venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "venues")


def seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seasons")
