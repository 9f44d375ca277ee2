"""Row-level transformations of game rows: cleaning, side stacking, current rows.

These are the shared building blocks every report starts from. All of them are
narrow projections or a single aggregation, so they pipeline into the scan and keep
the work inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions import league_season, parse_game_date, parse_start_seconds
from courtside.sources.tables import GAME_COLUMNS, RAW_COLUMNS


def game_date_of(df: DataFrame) -> Column:
    """The game date of a row of raw rows (parsed from text) or of the cleaned games table."""
    if isinstance(df.schema["date"].dataType, T.DateType):
        return F.col("date")
    return parse_game_date("date")


def start_seconds_of(df: DataFrame) -> Column:
    """Start seconds of a row of raw rows (parsed from text) or of the cleaned games table."""
    if "start_seconds" in df.columns:
        return F.col("start_seconds")
    return parse_start_seconds("start_time")


def clean_games(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed games table: parsed date and start seconds, link/overtime/notes dropped.

    No row is removed and nothing is trimmed or case-folded. ``keep`` lists raw
    columns to carry along after the eight game columns (e.g. ``source_file``).
    Cleaning an already clean table returns the same rows.
    """
    return raw.select(
        game_date_of(raw).alias("date"),
        start_seconds_of(raw).alias("start_seconds"),
        *[c for c in GAME_COLUMNS if c not in ("date", "start_seconds")],
        *keep,
    )


def team_appearances(
    games: DataFrame,
    extra: tuple[str, ...] = (),
    shared: tuple[str, ...] = ("date", "arena", "attendees"),
) -> DataFrame:
    """One row per team per game: the visitor side and the home side of each game.

    Both sides come from a single scan through ``inline(array(struct, struct))``
    instead of a union of two scans. ``extra`` columns of the game row are carried to
    both sides. Output: the ``shared`` game columns (``date, arena, attendees``),
    ``extra``, then ``side, team, points, opponent, opponent_points``. Pass a narrower
    ``shared`` to keep unneeded columns out of the scan.
    """
    shared = [*shared, *extra]

    def side(name: str, own: str, other: str) -> F.Column:
        return F.struct(
            *[F.col(c).alias(c) for c in shared],
            F.lit(name).alias("side"),
            F.col(f"{own}_team").alias("team"),
            F.col(f"{own}_points").alias("points"),
            F.col(f"{other}_team").alias("opponent"),
            F.col(f"{other}_points").alias("opponent_points"),
        )

    return games.select(
        F.inline(F.array(side("visitor", "visitor", "home"), side("home", "home", "visitor")))
    )


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """The newest delivery of every source file: ``(source_file, loaded_at)``.

    A plain aggregation, combined map-side, so a file delivered many times or a huge
    file costs one small partial row per task before the shuffle.
    """
    return raw.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))


def latest_delivery_rows(raw: DataFrame) -> DataFrame:
    """Rows of each source file's latest delivery, repeats inside that delivery kept."""
    newest = F.max("loaded_at").over(Window.partitionBy("source_file"))
    return (
        raw.select(*RAW_COLUMNS, newest.alias("newest")).where(F.col("loaded_at") == F.col("newest")).drop("newest")
    )


def current_rows_with(raw: DataFrame, condition: Column) -> DataFrame:
    """The :func:`current_rows` that meet ``condition``, for conditions that few rows meet.

    Other rows are read for their file and time of delivery only.
    """
    newest = latest_deliveries(raw)
    return raw.select(*RAW_COLUMNS).where(condition).join(newest, ["source_file", "loaded_at"], "left_semi").distinct()


def current_rows(raw: DataFrame) -> DataFrame:
    """Rows of each source file's latest delivery, exact repeats collapsed to one.

    A re-delivered file replaces its earlier deliveries; applying the same delivery
    twice, or deliveries in any order, gives the same table. One file holds one league's
    month, so a single exchange by file serves both steps: identical rows share a file.
    """
    return latest_delivery_rows(raw).distinct()


def current_rows_by_season(raw: DataFrame) -> DataFrame:
    """The :func:`current_rows` with their ``league_season``, all rows of a league season in one partition.

    Windows and groups within a league season, by whatever further columns, then need no exchange of their own.
    """
    rows = raw.select(*RAW_COLUMNS, league_season("source_file").alias("league_season")).repartition("league_season")
    newest = F.max("loaded_at").over(Window.partitionBy("league_season", "source_file"))
    return rows.withColumn("newest", newest).where(F.col("loaded_at") == F.col("newest")).drop("newest").distinct()


def result_rows(df: DataFrame) -> DataFrame:
    """Rows that record a result: both team names and both points present."""
    return df.where(
        F.col("visitor_team").isNotNull()
        & F.col("home_team").isNotNull()
        & F.col("visitor_points").isNotNull()
        & F.col("home_points").isNotNull()
    )


def dedupe_game_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows (all thirteen columns, nulls equal) with their number of copies.

    Copies share a file. Exchanged by file, rows keep their like neighbours and take far less space than spread by all columns.
    """
    return raw.select(*RAW_COLUMNS).repartition("source_file").groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
