"""Approximate answers from mergeable sketches, for questions asked of the whole archive.

Each estimate is a partial aggregate built per task and merged after the shuffle, so
a hot key (the neutral venue that hosts a large share of games, a team with a long
history) costs one small sketch per task instead of shipping its rows:

- distinct opponents: HyperLogLog++ (``approx_count_distinct``) with 1% relative error;
- median attendance: the Greenwald-Khanna quantile summary behind ``percentile_approx``,
  whose answer is always one of the group's own values;
- top arenas by attendance: a sum is already a tiny mergeable summary, so the totals
  are exact and the ten largest come from a per-task top-k merged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.games import team_appearances
from courtside.sources.tables import raw_games

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summary: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_opponents(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct opponents of every team (rows with two different names).

    Rows are brought together by team first, so a task holds the sketches of its own teams only, not of all.
    """
    rows = raw.where(
        F.col("visitor_team").isNotNull()
        & F.col("home_team").isNotNull()
        & (F.col("visitor_team") != F.col("home_team"))
    ).select("visitor_team", "visitor_points", "home_team", "home_points")
    sides = team_appearances(rows, shared=())
    return sides.select("team", "opponent").repartition("team").groupBy("team").agg(F.approx_count_distinct("opponent", rsd).alias("opponents_est"))


def approx_median_attendance(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Games with a reported attendance and an estimated median attendance, per arena."""
    rows = raw.where(F.col("attendees").isNotNull())
    return rows.groupBy("arena").agg(
        F.count(F.lit(1)).alias("games"),
        F.percentile_approx("attendees", 0.5, accuracy).cast("int").alias("median_est"),
    )


def approx_top_attendance_arenas(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` arenas with the largest total attendance, with their totals."""
    totals = (
        raw.where(F.col("arena").isNotNull())
        .groupBy("arena")
        .agg(F.sum("attendees").alias("total_est"))
        .where(F.col("total_est").isNotNull())
    )
    return totals.orderBy(F.col("total_est").desc(), F.col("arena")).limit(k)


def approx_distinct_opponents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_opponents(raw_games(spark, tables_dir))


def approx_median_attendance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_attendance(raw_games(spark, tables_dir))


def approx_top_attendance_arenas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_attendance_arenas(raw_games(spark, tables_dir))
