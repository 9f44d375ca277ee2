"""Scoring and win-rate reports over every raw game row.

These reports count every row as delivered: repeats and all deliveries of a file are
included, and team and arena names are exact text (a null name is its own group).
Each is one scan, one partial aggregation combined map-side, one hash exchange on the
group key and a top-1 or sort; no Python runs on the rows.

"Highest score" means the largest *sum* of points over the whole input, not the best
single game. Win rates are wins over games rounded half up to 4 decimals of the exact
fraction; draws and games without a score count as played and not won, and the
rounded rate is what gets ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import ratio_half_up
from courtside.operators.games import team_appearances
from courtside.operators.ranking import ranked, top_one
from courtside.sources.tables import raw_games

_POINTS_ONLY: tuple[str, ...] = ()


def team_points_totals(raw: DataFrame) -> DataFrame:
    """Every team's home, away and total points (each null when it sums no value)."""
    sides = team_appearances(
        raw.select("visitor_team", "visitor_points", "home_team", "home_points"),
        shared=_POINTS_ONLY,
    )
    is_home = F.col("side") == "home"
    return sides.groupBy("team").agg(
        F.sum(F.when(is_home, F.col("points"))).alias("home_points"),
        F.sum(F.when(~is_home, F.col("points"))).alias("away_points"),
        F.sum("points").alias("total_score"),
    )


def highest_team_score(raw: DataFrame) -> DataFrame:
    """Team with the most total points over its home and away games."""
    totals = team_points_totals(raw).select("team", "total_score")
    return top_one(totals, "total_score", ["team"])


def home_team_totals(raw: DataFrame) -> DataFrame:
    """Total home points per (home team, arena); a team with two venues forms two groups."""
    return raw.groupBy(F.col("home_team").alias("team"), "arena").agg(
        F.sum("home_points").alias("total_score")
    )


def highest_home_team_score(raw: DataFrame) -> DataFrame:
    """(Home team, arena) with the most total home points."""
    return top_one(home_team_totals(raw), "total_score", ["team", "arena"])


def highest_visitor_team_score(raw: DataFrame) -> DataFrame:
    """Team with the most total points scored as the visitor."""
    totals = raw.groupBy(F.col("visitor_team").alias("team")).agg(
        F.sum("visitor_points").alias("total_score")
    )
    return top_one(totals, "total_score", ["team"])


def _win_record(own_team: str, own_points: str, other_points: str) -> list[F.Column]:
    games = F.count(own_team)
    wins = F.count_if(F.col(own_points) > F.col(other_points))
    return [
        games.alias("games"),
        wins.alias("wins"),
        ratio_half_up(wins, games).alias("win_rate"),
    ]


def home_win_rates(raw: DataFrame) -> DataFrame:
    """Games, wins and rounded win rate of every (home team, arena)."""
    return raw.groupBy("home_team", "arena").agg(
        *_win_record("home_team", "home_points", "visitor_points")
    )


def visitor_win_rates(raw: DataFrame) -> DataFrame:
    """Games, wins and rounded win rate of every visiting team."""
    return raw.groupBy("visitor_team").agg(
        *_win_record("visitor_team", "visitor_points", "home_points")
    )


def best_home_win_rate(raw: DataFrame) -> DataFrame:
    """(Home team, arena) with the best rounded home win rate."""
    rates = home_win_rates(raw).select("home_team", "arena", "win_rate")
    return top_one(rates, "win_rate", ["home_team", "arena"])


def best_visitor_win_rate(raw: DataFrame) -> DataFrame:
    """Visiting team with the best rounded win rate."""
    rates = visitor_win_rates(raw).select("visitor_team", "win_rate")
    return top_one(rates, "win_rate", ["visitor_team"])


def team_rank(raw: DataFrame) -> DataFrame:
    """Every (home team, arena) by total home points, with display column names."""
    totals = ranked(home_team_totals(raw), "total_score", ["team", "arena"])
    return totals.select(
        F.col("team").alias("Most scored home team"),
        F.col("total_score").alias("Scores at home stadium"),
        F.col("arena").alias("Home arena"),
    )


def team_points_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_points_totals(raw_games(spark, tables_dir))


def highest_team_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return highest_team_score(raw_games(spark, tables_dir))


def highest_home_team_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return highest_home_team_score(raw_games(spark, tables_dir))


def highest_visitor_team_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return highest_visitor_team_score(raw_games(spark, tables_dir))


def home_win_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return home_win_rates(raw_games(spark, tables_dir))


def visitor_win_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_win_rates(raw_games(spark, tables_dir))


def best_home_win_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_home_win_rate(raw_games(spark, tables_dir))


def best_visitor_win_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_visitor_win_rate(raw_games(spark, tables_dir))


def team_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_rank(raw_games(spark, tables_dir))
