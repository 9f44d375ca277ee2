"""Data-quality and reconciliation reports on the delivered game files.

They expose what the raw files get wrong: team names that miss the directory, rows
filed in the wrong month, teams booked twice on a day, shared or unexpected venues,
and games that fall outside their season's calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import file_month_name, file_season, folded_name, parse_game_date
from courtside.operators.calendar import season_phase, with_league_season, with_season_calendar
from courtside.operators.games import current_rows, team_appearances
from courtside.sources.tables import leagues, raw_games, seasons, teams


def unmatched_team_names(raw: DataFrame, team_dir: DataFrame) -> DataFrame:
    """Raw team names that match no directory name exactly, with a suggested directory name."""
    names = (
        team_appearances(raw.select("visitor_team", "visitor_points", "home_team", "home_points"), shared=())
        .where(F.col("team").isNotNull())
        .groupBy(F.col("team").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    directory = team_dir.select(F.col("team_name").alias("raw_name"))
    unmatched = names.join(directory, "raw_name", "left_anti")
    suggestions = team_dir.groupBy(folded_name("team_name").alias("_folded")).agg(
        F.min("team_name").alias("suggested_name")
    )
    return (
        unmatched.withColumn("_folded", folded_name("raw_name"))
        .join(suggestions, "_folded", "left")
        .select("raw_name", "rows", "suggested_name")
    )


# Month names of the monthly game files, January first.
FILE_MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def late_reported_games(raw: DataFrame) -> DataFrame:
    """Per monthly file: current rows, rows dated before the file's month, and undated rows."""
    cur = current_rows(raw)
    month_no = F.array_position(F.array(*[F.lit(m) for m in FILE_MONTHS]), file_month_name("source_file")).cast("int")
    first_year = F.substring(file_season("source_file"), 1, 4).cast("int")
    year = F.when(month_no >= 8, first_year).otherwise(first_year + 1)
    file_month_start = F.try_make_timestamp_ntz(year, month_no, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    game_date = parse_game_date("date")
    return cur.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(game_date < file_month_start).alias("late_rows"),
        F.count_if(game_date.isNull()).alias("undated_rows"),
    )


def schedule_conflicts(raw: DataFrame) -> DataFrame:
    """Teams listed in two or more current games on the same date."""
    cur = current_rows(raw).select(
        parse_game_date("date").alias("date"), "visitor_team", "visitor_points", "home_team", "home_points"
    )
    complete = cur.where(
        # A row naming one team on both sides is one game of that team, not two.
        F.col("date").isNotNull() & (F.col("visitor_team") != F.col("home_team"))
    )
    sides = team_appearances(complete, shared=("date",))
    return (
        sides.groupBy("team", F.col("date").alias("game_date"))
        .agg(F.count(F.lit(1)).alias("games"), F.count_distinct("opponent").alias("opponents"))
        .where(F.col("games") >= 2)
    )


def arena_sharing(raw: DataFrame) -> DataFrame:
    """Arenas used by two or more distinct home teams, with their current game counts."""
    cur = current_rows(raw).where(F.col("arena").isNotNull() & F.col("home_team").isNotNull())
    return (
        cur.groupBy("arena")
        .agg(F.count_distinct("home_team").alias("home_teams"), F.count(F.lit(1)).alias("games"))
        .where(F.col("home_teams") >= 2)
    )


def neutral_site_games(raw: DataFrame, team_dir: DataFrame) -> DataFrame:
    """Per directory team, its current home games and how many were away from its home arena."""
    directory = team_dir.select("team_id", F.col("team_name").alias("home_team"), "home_arena")
    per_arena = current_rows(raw).groupBy("home_team", "arena").agg(F.count(F.lit(1)).alias("n"))
    cur = per_arena.join(directory, "home_team", "inner")
    away_from_home = ~F.col("arena").eqNullSafe(F.col("home_arena"))
    return cur.groupBy("team_id", "home_team", "home_arena").agg(
        F.sum("n").alias("home_games"),
        F.sum(F.when(away_from_home, F.col("n")).otherwise(0)).alias("elsewhere"),
    ).select(
        "team_id",
        "home_team",
        "home_games",
        F.when(F.col("home_arena").isNotNull(), F.col("elsewhere")).alias("elsewhere"),
    )


def game_phase_labels(raw: DataFrame, league_dir: DataFrame, season_dir: DataFrame) -> DataFrame:
    """Every current row with its league, season, game date and season phase."""
    rows = with_season_calendar(with_league_season(current_rows(raw), league_dir), season_dir)
    game_date = parse_game_date("date")
    return rows.select(
        "source_file", "date", "home_team", "visitor_team", "league_id", "season",
        game_date.alias("game_date"),
        season_phase(game_date, F.col("notes")).alias("phase"),
    )


def unmatched_team_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_team_names(raw_games(spark, tables_dir), teams(spark, tables_dir))


def late_reported_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_reported_games(raw_games(spark, tables_dir))


def schedule_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_conflicts(raw_games(spark, tables_dir))


def arena_sharing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arena_sharing(raw_games(spark, tables_dir))


def neutral_site_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neutral_site_games(raw_games(spark, tables_dir), teams(spark, tables_dir))


def game_phase_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_phase_labels(raw_games(spark, tables_dir), leagues(spark, tables_dir), seasons(spark, tables_dir))

