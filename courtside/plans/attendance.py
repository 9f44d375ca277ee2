"""Start-time and attendance reports.

The first group (average start time, most attended arena, attendance ranks) counts
every raw row as delivered, like the scoring reports. The second group (monthly
attendance, fill rate, local start times, start slots, over-capacity games) reads the
*current* rows: each file's latest delivery with exact repeats collapsed.

Attendance is a plain sum: both teams of a game get its full attendance, zero counts
as zero and a missing figure is skipped. Arena-keyed aggregations are combined
map-side, so the single neutral venue that hosts a large share of all games costs one
partial row per task, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import (
    clock_text,
    month_start,
    parse_game_date,
    parse_start_seconds,
    seconds_sum_and_count,
    with_mean_clock,
)
from courtside.operators.games import current_rows, start_seconds_of, team_appearances
from courtside.operators.ranking import ranked, top_one
from courtside.sources.tables import raw_games, venues


def _with_start_seconds(raw: DataFrame, *keep: str) -> DataFrame:
    """The kept columns plus start seconds, parsed once per row before any aggregation."""
    return raw.select(*keep, start_seconds_of(raw).alias("start_seconds"))


def avg_start_time_per_home_team(raw: DataFrame) -> DataFrame:
    """Mean start time of the home games of every (home team, arena), as clock text."""
    rows = _with_start_seconds(raw, "home_team", "arena")
    totals = rows.groupBy(F.col("home_team").alias("team"), "arena").agg(
        *seconds_sum_and_count("start_seconds", "start")
    )
    return with_mean_clock(totals, "start", "avg_start_time")


def arena_attendance_totals(raw: DataFrame) -> DataFrame:
    return raw.groupBy("arena").agg(F.sum("attendees").alias("total_attendees"))


def stadium_with_most_attendees(raw: DataFrame) -> DataFrame:
    """Arena with the largest total attendance; teams sharing a venue add up."""
    return top_one(arena_attendance_totals(raw), "total_attendees", ["arena"])


def team_rank_by_attendees(raw: DataFrame) -> DataFrame:
    """Every team by total attendance of the games it played on either side."""
    sides = team_appearances(
        raw.select("visitor_team", "visitor_points", "home_team", "home_points", "attendees"),
        shared=("attendees",),
    )
    totals = sides.groupBy("team").agg(F.sum("attendees").alias("total_attendees"))
    return ranked(totals, "total_attendees", ["team"])


def arena_rank_by_attendees(raw: DataFrame) -> DataFrame:
    """Every arena by total attendance, with the mean start time of its games."""
    rows = _with_start_seconds(raw, "arena", "attendees")
    totals = with_mean_clock(
        rows.groupBy("arena").agg(
            *seconds_sum_and_count("start_seconds", "start"), F.sum("attendees").alias("total_attendees")
        ),
        "start",
        "avg_start_time",
    )
    return ranked(totals, "total_attendees", ["arena"]).select(
        F.col("arena").alias("Home Arena"),
        F.col("avg_start_time").alias("Game average start time"),
        F.col("total_attendees").alias("Total Attendants"),
    )


def monthly_arena_attendance(raw: DataFrame) -> DataFrame:
    """Games, attended games and total attendance per arena and calendar month."""
    cur = current_rows(raw).withColumn("game_date", parse_game_date("date"))
    return (
        cur.where(F.col("game_date").isNotNull())
        .groupBy("arena", month_start("game_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count("attendees").alias("attended_games"),
            F.sum("attendees").alias("total_attendance"),
        )
    )


def attendance_fill_rate(raw: DataFrame, venue_dir: DataFrame) -> DataFrame:
    """Mean attendance and mean share of capacity filled, per venue.

    Only games with a positive attendance count; a fill above 1 (an overfull house)
    is kept. The fill rate is null when the venue's capacity is unknown.
    """
    per_arena = current_rows(raw).where(F.col("attendees") > 0).groupBy("arena").agg(
        F.count(F.lit(1)).alias("games"), F.avg("attendees").alias("mean_attendance")
    )
    return per_arena.join(venue_dir.select("arena", "capacity"), "arena", "inner").select(
        "arena", "games", "mean_attendance", "capacity",
        F.try_divide(F.col("mean_attendance"), F.col("capacity")).alias("fill_rate"),
    )


def local_start_times(raw: DataFrame, venue_dir: DataFrame) -> DataFrame:
    """Mean local start time per venue, converting Eastern start times to the venue's zone.

    A start is a wall time in America/New_York on the game date; the same instant is
    expressed in the venue's zone, with daylight saving taken by date. The conversion
    works on zone-less timestamps (``convert_timezone``), so it does not depend on the
    session time zone.
    """
    cur = current_rows(raw).select(
        "arena",
        parse_game_date("date").alias("game_date"),
        parse_start_seconds("start_time").alias("start_seconds"),
    )
    v = venue_dir.where(F.col("time_zone").isNotNull()).select("arena", "time_zone")
    starts = cur.where(F.col("game_date").isNotNull() & F.col("start_seconds").isNotNull())
    rows = starts.groupBy("arena", "game_date", "start_seconds").agg(F.count(F.lit(1)).alias("n")).join(v, "arena")
    eastern = F.timestamp_add("SECOND", F.col("start_seconds"), F.col("game_date").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("America/New_York"), F.col("time_zone"), eastern)
    local_seconds = F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)
    with_local = rows.select("arena", "time_zone", "n", local_seconds.cast("long").alias("local_seconds"))
    totals = with_local.groupBy("arena", "time_zone").agg(
        F.sum("n").alias("games"),
        F.sum(F.col("local_seconds") * F.col("n")).alias("local_sum"),
        F.sum("n").alias("local_n"),
    )
    return with_mean_clock(totals, "local", "avg_local_start")


def start_time_slots(raw: DataFrame) -> DataFrame:
    """Number of current games per (arena, start clock); unparseable starts share a null slot."""
    slots = current_rows(raw).groupBy("arena", parse_start_seconds("start_time").alias("start_seconds")).agg(
        F.count(F.lit(1)).alias("games")
    )
    # Distinct start times map to distinct clock texts, so grouping by seconds is exact.
    return slots.select("arena", clock_text("start_seconds").alias("start_clock"), "games")


def over_capacity_games(raw: DataFrame, venue_dir: DataFrame) -> DataFrame:
    """Current games whose reported attendance exceeds their venue's known capacity."""
    cur = current_rows(raw).where(F.col("attendees").isNotNull())
    v = venue_dir.where(F.col("capacity").isNotNull()).select("arena", "capacity")
    return (
        cur.join(v, "arena", "inner")
        .where(F.col("attendees") > F.col("capacity"))
        .select(
            "source_file",
            "date",
            "home_team",
            "visitor_team",
            "arena",
            "attendees",
            "capacity",
            (F.col("attendees") - F.col("capacity")).alias("excess"),
        )
    )


def avg_start_time_per_home_team_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_start_time_per_home_team(raw_games(spark, tables_dir))


def stadium_with_most_attendees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stadium_with_most_attendees(raw_games(spark, tables_dir))


def team_rank_by_attendees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_rank_by_attendees(raw_games(spark, tables_dir))


def arena_rank_by_attendees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arena_rank_by_attendees(raw_games(spark, tables_dir))


def monthly_arena_attendance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_arena_attendance(raw_games(spark, tables_dir))


def attendance_fill_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attendance_fill_rate(raw_games(spark, tables_dir), venues(spark, tables_dir))


def local_start_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return local_start_times(raw_games(spark, tables_dir), venues(spark, tables_dir))


def start_time_slots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return start_time_slots(raw_games(spark, tables_dir))


def over_capacity_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return over_capacity_games(raw_games(spark, tables_dir), venues(spark, tables_dir))
