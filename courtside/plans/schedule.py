"""Schedule-difficulty reports.

The back-to-back score of a team is ``(A + 1 if A > 0 else 0) - H`` where ``A`` and
``H`` count its away and home games played the day after its previous game on the
same side. An away game followed next day by a home game is not a back-to-back, and a
same-day repeat adds nothing. Teams with no back-to-back on either side have no row.

Sequence questions (rest days, busiest week, road trips) first collapse each team's
rows to distinct dates or per-date counts, combined map-side, so a window partition
holds at most one row per calendar day rather than one per raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators import schedule as sched
from courtside.operators.calendar import with_league_season
from courtside.operators.games import current_rows, game_date_of, team_appearances
from courtside.operators.ranking import ranked, top_one
from courtside.sources.tables import leagues, raw_games

SEASON_KEYS = ("league_id", "season")


def _dated_sides(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    games = raw.select(
        game_date_of(raw).alias("date"),
        "visitor_team", "visitor_points", "home_team", "home_points", *extra,
    )
    return team_appearances(games, extra=extra, shared=("date",))


def previous_game_date(raw: DataFrame) -> DataFrame:
    """Per team, side and game date: the previous date on the same side and the gap."""
    return sched.previous_game_dates(_dated_sides(raw))


def back_to_back_counts(raw: DataFrame) -> DataFrame:
    """Back-to-back games per team and side; teams and sides without any are absent."""
    return sched.back_to_back_counts(_dated_sides(raw))


def signed_schedule_scores(raw: DataFrame) -> DataFrame:
    """Signed score per team and side: ``n + 1`` away, ``-n`` at home."""
    return sched.signed_schedule_scores(_dated_sides(raw))


def team_rank_by_toughest_schedule(raw: DataFrame) -> DataFrame:
    """Teams by back-to-back schedule score (column ``rank`` holds the score)."""
    return ranked(sched.schedule_scores(_dated_sides(raw)), "rank", ["team"])


def team_with_toughest_schedule(raw: DataFrame) -> DataFrame:
    """Team with the highest schedule score; ties to the smallest name."""
    return top_one(sched.schedule_scores(_dated_sides(raw)), "rank", ["team"]).select("team")


def _current_season_sides(raw: DataFrame, league_dir: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    cur = with_league_season(current_rows(raw), league_dir)
    return _dated_sides(cur, extra=(*SEASON_KEYS, *extra))


def toughest_schedule_by_season(raw: DataFrame, league_dir: DataFrame) -> DataFrame:
    """Back-to-back schedule score of every team in every league season (current rows)."""
    return sched.schedule_scores(_current_season_sides(raw, league_dir), groups=SEASON_KEYS)


def rest_days_distribution(raw: DataFrame, league_dir: DataFrame) -> DataFrame:
    """How often a team played after 0, 1, 2 or 3+ rest days, per league season."""
    dates = (
        _current_season_sides(raw, league_dir)
        .where(F.col("date").isNotNull() & F.col("team").isNotNull())
        .select(*SEASON_KEYS, "team", "date")
        .distinct()
    )
    w = Window.partitionBy(*SEASON_KEYS, "team").orderBy("date")
    rest = F.datediff(F.col("date"), F.lag("date").over(w)) - 1
    bucket = F.when(rest >= 3, F.lit("3+")).otherwise(rest.cast("string"))
    return (
        dates.select(*SEASON_KEYS, "team", bucket.alias("rest_days"))
        .where(F.col("rest_days").isNotNull())
        .groupBy(*SEASON_KEYS, "team", "rest_days")
        .agg(F.count(F.lit(1)).alias("games"))
    )


def max_games_in_seven_days(raw: DataFrame, league_dir: DataFrame) -> DataFrame:
    """Most games a team played within any 7 consecutive days, and the earliest such start."""
    per_day = (
        _current_season_sides(raw, league_dir)
        .where(F.col("date").isNotNull() & F.col("team").isNotNull())
        .groupBy(*SEASON_KEYS, "team", "date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("day", F.unix_date("date"))
    )
    # A busiest span can always be slid forward to start on one of the team's game days.
    w = Window.partitionBy(*SEASON_KEYS, "team").orderBy("day").rangeBetween(0, 6)
    spans = per_day.withColumn("in_span", F.sum("n").over(w).cast("int"))
    return spans.groupBy(*SEASON_KEYS, "team").agg(
        F.max("in_span").alias("max_games_7d"),
        F.min_by("date", F.struct((-F.col("in_span")).alias("k"), F.col("date").alias("d"))).alias("busiest_start"),
    )


def longest_road_trip(raw: DataFrame, league_dir: DataFrame) -> DataFrame:
    """Longest run of consecutive away games and of consecutive home games per team season."""
    games = (
        _current_season_sides(raw, league_dir, extra=("start_time", "source_file"))
        .where(F.col("date").isNotNull() & F.col("team").isNotNull())
    )
    order = [
        F.col("date"),
        F.col("start_time").asc_nulls_last(),
        F.col("opponent").asc_nulls_last(),
        F.col("source_file"),
        F.col("side"),
    ]
    w = Window.partitionBy(*SEASON_KEYS, "team").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    away = F.col("side") == "visitor"
    # A run of away games shares the count of home games seen so far, and vice versa.
    marked = games.select(
        *SEASON_KEYS,
        "team",
        "side",
        F.sum(F.when(away, 0).otherwise(1)).over(w).alias("homes_before"),
        F.sum(F.when(away, 1).otherwise(0)).over(w).alias("aways_before"),
    )
    runs = marked.groupBy(
        *SEASON_KEYS,
        "team",
        "side",
        F.when(away, F.col("homes_before")).otherwise(F.col("aways_before")).alias("run_id"),
    ).agg(F.count(F.lit(1)).alias("run"))
    return runs.groupBy(*SEASON_KEYS, "team").agg(
        F.coalesce(F.max(F.when(F.col("side") == "visitor", F.col("run"))), F.lit(0)).cast("int").alias("longest_road_trip"),
        F.coalesce(F.max(F.when(F.col("side") == "home", F.col("run"))), F.lit(0)).cast("int").alias("longest_home_stand"),
    )


def previous_game_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return previous_game_date(raw_games(spark, tables_dir))


def back_to_back_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return back_to_back_counts(raw_games(spark, tables_dir))


def signed_schedule_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signed_schedule_scores(raw_games(spark, tables_dir))


def team_rank_by_toughest_schedule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_rank_by_toughest_schedule(raw_games(spark, tables_dir))


def team_with_toughest_schedule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_with_toughest_schedule(raw_games(spark, tables_dir))


def toughest_schedule_by_season_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return toughest_schedule_by_season(raw_games(spark, tables_dir), leagues(spark, tables_dir))


def rest_days_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rest_days_distribution(raw_games(spark, tables_dir), leagues(spark, tables_dir))


def max_games_in_seven_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_games_in_seven_days(raw_games(spark, tables_dir), leagues(spark, tables_dir))


def longest_road_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_road_trip(raw_games(spark, tables_dir), leagues(spark, tables_dir))
