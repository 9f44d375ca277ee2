"""Reports on the season calendar: what was delivered of each season, replays, and rest.

They answer questions that come up before results are published: is a season's archive complete,
and do tired teams really lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions import (
    file_month_name,
    file_season,
    league_file_prefix,
    parse_game_date,
    ratio_half_up,
)
from courtside.operators.games import current_rows, current_rows_by_season, result_rows
from courtside.sources.tables import leagues, raw_games, seasons, teams


def season_completeness(
    raw: DataFrame, league_dir: DataFrame, team_dir: DataFrame, season_dir: DataFrame
) -> DataFrame:
    """Files, missing months, planned and played games of every league season in the calendar.

    Games are counted by file and date before they meet the calendar, so the join stays small.
    """
    per_day = current_rows(raw).groupBy("source_file", parse_game_date("date").alias("day")).agg(
        F.count_if(F.col("visitor_points").isNotNull() & F.col("home_points").isNotNull()).alias("played")
    )
    delivered = per_day.select(
        league_file_prefix("source_file").alias("file_prefix"), file_season("source_file").alias("season"),
        "source_file", "day", "played",
    )
    team_counts = team_dir.groupBy("league_id").agg(F.count("*").alias("n_teams"))
    calendar = season_dir.join(league_dir.select("league_id", "file_prefix"), "league_id", "left").join(
        team_counts, "league_id", "left"
    )
    in_season = F.col("day").between(F.col("regular_start"), F.col("regular_end"))
    keys = ["season_id", "league_id", "season", "regular_start", "regular_end", "games_per_team", "n_teams"]
    found = calendar.join(delivered, ["file_prefix", "season"], "left").groupBy(*keys).agg(
        F.count_distinct("source_file").alias("files"),
        F.collect_set(file_month_name("source_file")).alias("months"),
        F.coalesce(F.sum(F.when(in_season, F.col("played"))), F.lit(0)).alias("played_games"),
    )
    first_days = F.sequence(F.trunc("regular_start", "month"), F.trunc("regular_end", "month"), F.expr("interval 1 month"))
    missing = F.filter(first_days, lambda day: ~F.array_contains("months", F.lower(F.date_format(day, "MMMM"))))
    planned = F.expr("cast(games_per_team as bigint) * coalesce(n_teams, 0) div 2")
    return found.select(
        "season_id", "league_id", "season", "files", missing.alias("missing_months"),
        planned.alias("planned_games"), "played_games",
    )


def rest_effect_on_results(raw: DataFrame) -> DataFrame:
    """Results by the rest days of the home and the visiting team before the game.

    A team's rest counts from its latest earlier date of play in a season of one league, so games on one day share it.
    The games are exchanged once, by league season; both teams' rest is then found and paired in place.
    """
    games = result_rows(current_rows_by_season(raw)).select(
        "league_season", F.monotonically_increasing_id().alias("game"), F.unix_date(parse_game_date("date")).alias("day"),
        "home_team", "visitor_team", (F.col("home_points") - F.col("visitor_points")).alias("margin"),
    ).where(F.col("day").isNotNull())
    sides = games.select(
        "league_season", "game", "day", "margin", F.posexplode(F.array("home_team", "visitor_team")).alias("away", "team")
    )
    earlier = Window.partitionBy("league_season", "team").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    days = F.col("day") - F.max("day").over(earlier) - 1
    rest = F.when(days.isNull(), "first").when(days >= 3, "3+").otherwise(days.cast("string"))
    rested = sides.withColumn("rest", rest).groupBy("league_season", "game").agg(
        F.max(F.when(F.col("away") == 0, F.col("rest"))).alias("home_rest"),
        F.max(F.when(F.col("away") == 1, F.col("rest"))).alias("visitor_rest"),
        F.max("margin").alias("margin"),
    )
    totals = rested.groupBy("home_rest", "visitor_rest").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("margin") > 0).alias("home_wins"),
        F.avg("margin").alias("mean_home_margin"),
    )
    return totals.select(
        "home_rest", "visitor_rest", "games", "home_wins",
        ratio_half_up("home_wins", "games").alias("home_win_rate"), "mean_home_margin",
    )


def season_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_completeness(
        raw_games(spark, tables_dir), leagues(spark, tables_dir), teams(spark, tables_dir), seasons(spark, tables_dir)
    )


def rest_effect_on_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rest_effect_on_results(raw_games(spark, tables_dir))
