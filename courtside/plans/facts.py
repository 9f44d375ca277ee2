"""The games fact table: current games keyed to the league, season, team and venue directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import file_season, folded_name, league_file_prefix, parse_game_date, parse_start_seconds
from courtside.operators.games import current_rows
from courtside.sources.storage import fresh_folder
from courtside.sources.tables import leagues, raw_games, seasons, teams, venues

FACT_COLUMNS = [
    "source_file", "league_id", "season_id", "game_date", "start_seconds", "visitor_team_id", "visitor_points",
    "home_team_id", "home_points", "attendees", "venue",
]


def resolved_names(names: DataFrame, directory: DataFrame, name: str, key: str) -> DataFrame:
    """``text, key`` for every distinct ``text``: the smallest key with that very name, else with that name folded, else null."""
    exact = directory.groupBy(F.col(name).alias("text")).agg(F.min(key).alias("exact"))
    folded = directory.groupBy(folded_name(name).alias("folded")).agg(F.min(key).alias("near"))
    found = names.select("text").distinct().join(exact, "text", "left").withColumn("folded", folded_name("text"))
    return found.join(folded, "folded", "left").select("text", F.coalesce("exact", "near").alias("key"))


def games_fact_table(
    games: DataFrame, league_dir: DataFrame, season_dir: DataFrame, team_names: DataFrame, venue_names: DataFrame
) -> DataFrame:
    """One row for each of the ``games``, with directory keys in place of names; unknown names give null.

    Names are resolved once each beforehand (:func:`resolved_names`), so the games meet only small tables of distinct keys.
    """
    found = games.withColumns({"file_prefix": league_file_prefix("source_file"), "season": file_season("source_file")})
    found = found.join(league_dir.select("file_prefix", "league_id"), "file_prefix", "left")
    found = found.join(season_dir.select("league_id", "season", "season_id"), ["league_id", "season"], "left")
    for column, names, key in (
        ("visitor_team", team_names, "visitor_team_id"), ("home_team", team_names, "home_team_id"), ("arena", venue_names, "venue"),
    ):
        found = found.join(names.select(F.col("text").alias(column), F.col("key").alias(key)), column, "left")
    return found.select(
        *[parse_game_date("date").alias(c) if c == "game_date" else parse_start_seconds("start_time").alias(c) if c == "start_seconds" else c
          for c in FACT_COLUMNS]
    )


def write_games_fact_table(
    raw: DataFrame, league_dir: DataFrame, season_dir: DataFrame, team_dir: DataFrame, venue_dir: DataFrame, folder: str
) -> None:
    """Write the fact table to ``folder/games``, and to ``folder/unresolved`` the names that no directory has.

    The current rows and the resolved names are stored under ``folder`` first, as both results need them.
    """
    spark = raw.sparkSession
    current_rows(raw).drop("notes", "optional_1", "optional_2").write.parquet(f"{folder}/current")
    games = spark.read.parquet(f"{folder}/current")
    played = games.select(F.explode(F.array("visitor_team", "home_team")).alias("text")).where("text is not null")
    at = games.select(F.col("arena").alias("text")).where("text is not null")
    resolved_names(played, team_dir, "team_name", "team_id").write.parquet(f"{folder}/team-names")
    resolved_names(at, venue_dir, "arena", "arena").write.parquet(f"{folder}/venue-names")
    team_names, venue_names = (spark.read.parquet(f"{folder}/{x}-names") for x in ("team", "venue"))
    games_fact_table(games, league_dir, season_dir, team_names, venue_names).write.parquet(f"{folder}/games")
    unresolved = [
        names.where("key is null").select(F.lit(kind).alias("kind"), F.col("text").alias("name"))
        for kind, names in (("team", team_names), ("venue", venue_names))
    ]
    unresolved[0].unionByName(unresolved[1]).write.parquet(f"{folder}/unresolved")


def games_fact_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive's fact table and its list of unresolved names, and read the fact table back."""
    folder = fresh_folder(spark, "games-facts")
    tables = [read(spark, tables_dir) for read in (raw_games, leagues, seasons, teams, venues)]
    write_games_fact_table(*tables, folder)
    return spark.read.parquet(f"{folder}/games")
