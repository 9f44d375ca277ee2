"""Reports over the whole history of deliveries: long-run scoring, every version of a row, and replays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions import folded_name, league_season, parse_game_date, ratio_half_up
from courtside.operators.games import current_rows_with, team_appearances
from courtside.operators.ranking import top_one
from courtside.sources.games_table import backfill_in_arrival_order
from courtside.sources.history_table import load_versions, read_versions
from courtside.sources.storage import checkpoint_root, fresh_folder
from courtside.sources.tables import raw_games


def scoring_history(raw: DataFrame) -> DataFrame:
    """The six scoring reports in one table ``report, team, arena, result``, from a single pass over the rows.

    The history is summed up once, by team, side and home arena, combined before the shuffle. All reports are read off
    these sums, so no worker ever holds more of the history than the part of a file it is reading.
    """
    checkpoint_root(raw.sparkSession)
    sides = team_appearances(raw, shared=("arena",))
    home = F.col("side") == "home"
    sums = sides.groupBy("side", "team", F.when(home, F.col("arena")).alias("arena")).agg(
        F.sum("points").alias("points"), F.count("team").alias("games"),
        F.count_if(F.col("points") > F.col("opponent_points")).alias("wins"),
    ).withColumn("rate", ratio_half_up("wins", "games")).checkpoint()
    at_home, away = sums.where(home), sums.where(~home)
    in_all = sums.groupBy("team").agg(F.sum("points").alias("points")).withColumn("arena", F.lit(None).cast("string"))
    reports = {
        "highest_team_score": top_one(in_all, "points", ["team"]),
        "highest_home_team_score": top_one(at_home, "points", ["team", "arena"]),
        "highest_visitor_team_score": top_one(away, "points", ["team"]),
        "best_home_win_rate": top_one(at_home, "rate", ["team", "arena"]),
        "best_visitor_win_rate": top_one(away, "rate", ["team"]),
        "team_rank": at_home,
    }
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("report"), "team", "arena", F.col("rate" if "rate" in name else "points").cast("double").alias("result"))
        for name, rows in reports.items()
    ])


def postponed_games(raw: DataFrame) -> DataFrame:
    """Every postponed game with the date of its replay and the days between, or nulls while there is none.

    A replay has the same teams in the same league season and a later date, and serves one game only. Taken by date, each
    game gets its earliest free replay: the one after its predecessor's, or the first after its own date if that is
    later. Both follow from counts and a running maximum, so no row is matched in turn.
    """
    notes = F.col("notes")
    rows = current_rows_with(raw, notes.isin("Postponed", "Rescheduled")).withColumns({
        "game_date": parse_game_date("date"), "season": league_season("source_file"),
        "visitor": folded_name("visitor_team"), "home": folded_name("home_team"), "replay": notes == "Rescheduled",
    })
    usable = F.col("game_date").isNotNull() & F.col("visitor").isNotNull() & F.col("home").isNotNull()
    pair = ["season", "visitor", "home"]
    order = ["game_date", "source_file", "date", "visitor_team", "home_team"]
    # Replays up to and on a game's date can serve neither it nor a later one.
    passed = F.count_if("replay").over(Window.partitionBy(*pair).orderBy("game_date"))
    among = Window.partitionBy(*pair, "replay").orderBy(*order)
    counted = rows.where(usable).withColumn("passed", passed).withColumn("nth", F.row_number().over(among))
    delay = F.max(F.col("passed") - F.col("nth")).over(among.rowsBetween(Window.unboundedPreceding, 0))
    games = counted.where(~F.col("replay")).withColumn("served_by", F.col("nth") + delay + 1)
    replays = counted.where("replay").select(*pair, F.col("nth").alias("served_by"), F.col("game_date").alias("replay_date"))
    columns = ["source_file", "date", "visitor_team", "home_team"]
    matched = games.join(replays, [*pair, "served_by"], "left").select(
        *columns, "replay_date", F.date_diff("replay_date", "game_date").alias("days_delayed")
    )
    unusable = rows.where(~usable & ~F.col("replay")).select(*columns)
    return matched.unionByName(unusable, allowMissingColumns=True)


CORRECTED_FIELDS = ("start_time", "visitor_points", "home_points", "attendees", "arena")


def redelivery_corrections(raw: DataFrame) -> DataFrame:
    """Every field of a game whose values differ between a delivery of its file and the one before, with both sets of values.

    A row counts as new in its own delivery and as old in the next one, so both sides meet in a single aggregation. Files
    delivered once are left out before it. Names are shown without outer white space and with case folded.
    """
    by_time = Window.partitionBy("source_file").orderBy("loaded_at")
    deliveries = raw.select("source_file", "loaded_at").distinct().select(
        "source_file", "loaded_at", F.lag("loaded_at").over(by_time).alias("previous"), F.lead("loaded_at").over(by_time).alias("next"),
    ).where("previous is not null or next is not null")
    compared = F.array(
        F.struct(F.when(F.col("previous").isNotNull(), F.col("loaded_at")).alias("at"), F.lit(True).alias("new")),
        F.struct(F.col("next").alias("at"), F.lit(False).alias("new")),
    )
    rows = raw.join(deliveries, ["source_file", "loaded_at"]).select(
        "source_file", "date", folded_name("visitor_team").alias("visitor_team"), folded_name("home_team").alias("home_team"),
        *[F.col(c).cast("string").alias(c) for c in CORRECTED_FIELDS], F.inline(compared),
    ).where("at is not null")
    game = ["source_file", "at", "date", "visitor_team", "home_team"]
    values = rows.groupBy(*game).agg(*[
        F.collect_set(F.when(F.col("new") == new, F.col(c))).alias(f"{c}_{new}") for c in CORRECTED_FIELDS for new in (False, True)
    ])
    fields = F.array(*[
        F.struct(
            F.lit(c).alias("field"), F.sort_array(f"{c}_False").alias("old_values"), F.sort_array(f"{c}_True").alias("new_values")
        ) for c in CORRECTED_FIELDS
    ])
    return values.select(*game, F.inline(fields)).where("old_values != new_values").withColumnRenamed("at", "loaded_at")


def redelivery_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery_corrections(raw_games(spark, tables_dir))


def postponed_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return postponed_games(raw_games(spark, tables_dir))


def game_row_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the archive's deliveries to a table of row versions in three loads, and read it back."""
    path = fresh_folder(spark, "row-versions")
    backfill_in_arrival_order(spark, raw_games(spark, tables_dir), path, steps=3, load=load_versions)
    return read_versions(spark, path)
