"""Placing game rows in their league and season, and in the phase of that season.

A delivered file's path is ``<league file_prefix>/<season>/<month>.csv``, so the league
and the season of a row come from its ``source_file``. The directories joined here
(``leagues``, ``seasons``) hold one row per league and per league season; Spark's
planner broadcasts them when their measured size is under the broadcast threshold and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import file_season, league_file_prefix, parse_game_date


def with_league_season(df: DataFrame, leagues: DataFrame) -> DataFrame:
    """Adds ``league_id`` (null when the prefix matches no league) and ``season``."""
    lg = leagues.select(F.col("file_prefix").alias("_prefix"), "league_id")
    return (
        df.withColumn("_prefix", league_file_prefix("source_file"))
        .withColumn("season", file_season("source_file"))
        .join(lg, "_prefix", "left")
        .drop("_prefix")
    )


def with_game_date(df: DataFrame, name: str = "game_date") -> DataFrame:
    return df.withColumn(name, parse_game_date("date"))


def with_season_calendar(df: DataFrame, seasons: DataFrame) -> DataFrame:
    """Adds ``regular_start``, ``regular_end`` and ``playoffs_end`` of the row's league season."""
    cal = seasons.select("league_id", "season", "regular_start", "regular_end", "playoffs_end")
    return df.join(cal, ["league_id", "season"], "left")


def regular_season_games(
    df: DataFrame, leagues: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Rows whose game date lies in their league season's regular season (both ends included).

    Adds ``league_id``, ``season`` and ``game_date``. Rows of unknown leagues or
    seasons, or with no parseable date, are left out.
    """
    cal = seasons.select("league_id", "season", "regular_start", "regular_end")
    return (
        with_game_date(with_league_season(df, leagues))
        .join(cal, ["league_id", "season"], "inner")
        .where(F.col("game_date").between(F.col("regular_start"), F.col("regular_end")))
        .drop("regular_start", "regular_end")
    )


def season_phase(game_date: F.Column, notes: F.Column) -> F.Column:
    """Phase of a game in its season's calendar (needs the calendar columns in scope)."""
    after_regular = game_date > F.col("regular_end")
    return (
        F.when(game_date.isNull(), F.lit("undated"))
        .when(game_date.between(F.col("regular_start"), F.col("regular_end")), F.lit("regular"))
        .when(after_regular & (notes == F.lit("Play-In Game")), F.lit("play_in"))
        .when(after_regular & (game_date <= F.col("playoffs_end")), F.lit("playoff"))
        .otherwise(F.lit("outside"))
    )
