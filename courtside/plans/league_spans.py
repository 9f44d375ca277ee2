"""Teams and median attendance of a league over any span of seasons, from stored summaries.

Each delivered file is summed up once, in two small sketches: one of its team names, one of its attendance figures. A file
delivered again gets a new summary in place of its old one. Spans are answered by merging summaries; the games aren't read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions import file_season, league_file_prefix
from courtside.sources.games_table import backfill_in_arrival_order, load_deliveries, read_deliveries
from courtside.sources.storage import fresh_folder
from courtside.sources.tables import RAW_GAMES_SCHEMA, leagues, raw_games

# Sketch sizes. Distinct counts are off by some 2 %, and a median's rank by under 0.5 % of the values.
TEAMS_LOG2_BUCKETS = 12
ATTENDANCE_K = 800

SUMMARY_SCHEMA = T.StructType([
    RAW_GAMES_SCHEMA["source_file"],
    RAW_GAMES_SCHEMA["loaded_at"],
    T.StructField("games", T.LongType()),
    T.StructField("teams", T.BinaryType()),
    T.StructField("attendance", T.BinaryType()),
])


def file_summaries(rows: DataFrame) -> DataFrame:
    """One summary for every delivery in ``rows``; identical rows count once."""
    home, visitor = (F.hll_sketch_agg(c, TEAMS_LOG2_BUCKETS) for c in ("home_team", "visitor_team"))
    return rows.distinct().groupBy("source_file", "loaded_at").agg(
        F.count("*").alias("games"), F.hll_union(home, visitor).alias("teams"),
        F.kll_sketch_agg_bigint(F.col("attendees").cast("bigint"), ATTENDANCE_K).alias("attendance"),
    )


def load_summaries(spark: SparkSession, landing: DataFrame, path: str) -> int:
    """Sum up the deliveries that ``path`` lacks; returns the number of files. A stopped load can simply be repeated."""
    return load_deliveries(spark, landing, path, prepare=file_summaries)


def league_span_figures(summaries: DataFrame, league_dir: DataFrame) -> DataFrame:
    """Games, teams and median attendance of every league and span of its seasons.

    From each first season on, summaries are merged season by season, so every span takes one merge.
    """
    merged = {
        "games": F.sum("games"), "teams": F.hll_union_agg("teams"), "attendance": F.kll_merge_agg_bigint("attendance", ATTENDANCE_K),
    }
    placed = summaries.withColumns({"file_prefix": league_file_prefix("source_file"), "season": file_season("source_file")})
    by_season = placed.join(league_dir.select("file_prefix", "league_id"), "file_prefix").groupBy("league_id", "season").agg(
        *[merge.alias(name) for name, merge in merged.items()]
    )
    seasons = by_season.groupBy("league_id").agg(F.collect_set("season").alias("seasons"))
    firsts = F.explode(F.filter("seasons", lambda first: first <= F.col("season"))).alias("first_season")
    reached = by_season.join(seasons, "league_id").select(*by_season.columns, firsts)
    so_far = Window.partitionBy("league_id", "first_season").orderBy("season").rowsBetween(Window.unboundedPreceding, 0)
    spans = reached.select(
        "league_id", "first_season", F.col("season").alias("last_season"),
        *[merge.over(so_far).alias(name) for name, merge in merged.items()],
    )
    median = F.when(F.kll_sketch_get_n_bigint("attendance") > 0, F.kll_sketch_get_quantile_bigint("attendance", F.lit(0.5)))
    return spans.select(
        "league_id", "first_season", "last_season", "games", F.hll_sketch_estimate("teams").alias("teams_est"),
        median.cast("int").alias("median_attendance_est"),
    )


def league_span_figures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum up the archive's deliveries in two loads, and answer all spans from what is stored."""
    path = fresh_folder(spark, "file-summaries")
    backfill_in_arrival_order(spark, raw_games(spark, tables_dir), path, steps=2, load=load_summaries)
    return league_span_figures(read_deliveries(spark, path, SUMMARY_SCHEMA), leagues(spark, tables_dir))
