"""The batch report job: clean once, compute the twelve reports, publish CSV and a summary.

``run_all_reports`` is the job a scheduler runs over one input: it cleans the raw rows
into the games table once (checkpointed to the cluster's shared folder, so a lost
executor does not force a re-read of the input), computes the twelve reports from that
table, saves each as a CSV folder with a header, and only then writes the text summary.

A run can resume after a stop. Spark's file committer writes a ``_SUCCESS`` marker when
a folder's write job commits, so a report folder with the marker is complete and is
kept, and a folder without it is a partial write and is rewritten in overwrite mode.
The summary is written last, so its presence means the whole run finished.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.games import clean_games
from courtside.operators.ranking import number_in_order, top_one
from courtside.plans import attendance, schedule, scoring
from courtside.sources.csv_files import read_game_files, read_report_csv, write_report_csv
from courtside.sources.storage import checkpoint_root, fresh_folder, path_exists
from courtside.sources.tables import raw_games


class Report(NamedTuple):
    name: str
    section: int
    number: int
    build: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]
    single_row: bool


# The twelve published reports in summary order: name, section, number, builder, the
# columns that order its rows (measure first), and whether it is a one-row report.
REPORTS: tuple[Report, ...] = (
    Report("highest_team_score", 1, 1, scoring.highest_team_score, (), True),
    Report("highest_home_team_score", 1, 2, scoring.highest_home_team_score, (), True),
    Report("highest_visitor_team_score", 1, 3, scoring.highest_visitor_team_score, (), True),
    Report("best_home_win_rate", 1, 4, scoring.best_home_win_rate, (), True),
    Report("best_visitor_win_rate", 1, 5, scoring.best_visitor_win_rate, (), True),
    Report(
        "team_rank", 1, 6, scoring.team_rank,
        ("-Scores at home stadium", "Most scored home team", "Home arena"), False,
    ),
    Report("avg_start_time_per_home_team", 2, 7, attendance.avg_start_time_per_home_team, ("team", "arena"), False),
    Report("stadium_with_most_attendees", 2, 8, attendance.stadium_with_most_attendees, (), True),
    Report("team_rank_by_attendees", 2, 9, attendance.team_rank_by_attendees, ("-total_attendees", "team"), False),
    Report(
        "arena_rank_by_attendees", 2, 10, attendance.arena_rank_by_attendees,
        ("-Total Attendants", "Home Arena"), False,
    ),
    Report("team_with_toughest_schedule", 3, 11, schedule.team_with_toughest_schedule, (), True),
    Report("team_rank_by_toughest_schedule", 3, 12, schedule.team_rank_by_toughest_schedule, ("-rank", "team"), False),
)

SUMMARY_FOLDER = "summary"


def _sort_keys(order: tuple[str, ...]) -> list[Column]:
    """``-name`` sorts descending (nulls last); ``name`` ascending (nulls last)."""
    return [
        F.col(f"`{c[1:]}`").desc_nulls_last() if c.startswith("-") else F.col(f"`{c}`").asc_nulls_last()
        for c in order
    ]


def report_lines(report: DataFrame, r: Report) -> DataFrame:
    """One summary line per report row: ``caption: value`` pairs, numbered in report order."""
    pairs = [
        F.concat(F.lit(f"{c}: "), F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("null")))
        for c in report.columns
    ]
    numbered = report.withColumn("line_no", F.lit(1)) if r.single_row else number_in_order(report, _sort_keys(r.order))
    return numbered.select(
        F.lit(r.section).alias("section"),
        F.lit(r.number).alias("report_no"),
        F.col("line_no").cast("int").alias("line_no"),
        F.concat_ws(", ", *pairs).alias("line"),
    )


def build_reports(games: DataFrame, materialize: bool = False) -> dict[str, DataFrame]:
    """The twelve reports of a games table, by name.

    With ``materialize`` each result is checkpointed once (reports are small: one row
    per team, arena or pair), so publishing, summarising and counting reuse it instead
    of recomputing it. The toughest-schedule leader is taken from the full ranking.
    """
    built: dict[str, DataFrame] = {}
    by_name = {r.name: r for r in REPORTS}
    for r in sorted(REPORTS, key=lambda rep: rep.name == "team_with_toughest_schedule"):
        if r.name == "team_with_toughest_schedule":
            report = top_one(built["team_rank_by_toughest_schedule"], "rank", ["team"]).select("team")
        else:
            report = by_name[r.name].build(games)
        built[r.name] = report.checkpoint() if materialize else report
    return built


def season_summary(games: DataFrame, built: dict[str, DataFrame] | None = None) -> DataFrame:
    """All twelve reports as labelled lines: ``section, report_no, line_no, line``."""
    built = built or build_reports(games)
    parts = [report_lines(built[r.name], r) for r in REPORTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The label of each report in the summary file, by report number.
LABELS = (
    "Highest_Team_Score", "Highest_Home_Team_Score", "Highest_Visitor_Team_Score", "Win_Rate_For_Home_Team",
    "Win_Rate_For_Visitor_Team", "Team_Rank", "Average_Start_Time_Per_Home_Team", "Stadium_With_Most_Attendees",
    "Team_Rank_By_Attendees", "Arena_Rank_By_Attendees", "Team_With_Toughest_Schedule",
    "Team_Rank_By_Toughest_Schedule",
)


def summary_lines(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """The summary file's lines with their place in it: ``section, report_no, line_no, line``.

    Every section opens with a heading (``report_no`` 0). A one-row report stands on its label's
    line; a longer one follows its label. Each report ends with a blank line. Line breaks inside
    values become spaces, so one line stays one line.
    """
    frame = [(s, 0, 0, f"Solutions for question {s}:") for s in sorted({r.section for r in REPORTS})]
    for r in REPORTS:
        frame += [(r.section, r.number, 2**31 - 1, "")]
        frame += [] if r.single_row else [(r.section, r.number, 0, f"{LABELS[r.number - 1]} =")]
    fixed = spark.createDataFrame(frame, "section int, report_no int, line_no int, line string")
    single = [r for r in REPORTS if r.single_row]
    labels = spark.createDataFrame(
        [(r.section, r.number, f"{LABELS[r.number - 1]} = ") for r in single], "section int, report_no int, label string"
    )
    text = F.regexp_replace("line", r"[\r\n\u0085\u2028\u2029]+", " ")
    one_row = summary.where(F.col("report_no").isin([r.number for r in single]))
    # A report without a row keeps its label.
    singles = labels.join(one_row.drop("section"), "report_no", "left").select(
        "section", "report_no", F.lit(1).alias("line_no"), F.concat("label", F.coalesce(text, F.lit(""))).alias("line")
    )
    others = summary.join(labels, ["section", "report_no"], "left_anti")
    return fixed.unionByName(singles).unionByName(others.select("section", "report_no", "line_no", text.alias("line")))


def numbered_summary_lines(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """The summary file's non-blank lines: ``line_no, section, report_no, line`` in file order.

    ``report_no`` is null for headings. The lines are numbered without bringing them into one task.
    """
    lines = summary_lines(spark, summary).where(F.trim("line") != "").withColumnRenamed("line_no", "place")
    numbered = number_in_order(lines, [F.col(c) for c in ("section", "report_no", "place")])
    return numbered.select("line_no", "section", F.expr("nullif(report_no, 0)").alias("report_no"), "line")


def write_summary_text(summary: DataFrame, folder: str, mode: str | None = None) -> None:
    """Write the summary as one text file with headings and labels (see :func:`summary_lines`).

    The summary has one line per report row (bounded by the number of teams and arenas,
    not by games), so one task sorts and writes it.
    """
    lines = summary_lines(summary.sparkSession, summary)
    (
        lines.repartition(1)
        .sortWithinPartitions("section", "report_no", "line_no")
        .select(F.col("line").alias("value"))
        .write.mode(mode or "errorifexists")
        .text(folder)
    )


def read_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    """The non-blank lines of a summary file: ``line_no, section, report_no, line`` in file order.

    ``report_no`` is null for headings. The file is read whole, as one row, to keep its order.
    """
    whole = spark.read.option("wholetext", True).text(folder)
    lines = whole.select(F.posexplode(F.split("value", "\n")).alias("at", "line")).where(F.trim("line") != "")
    in_order = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    section = F.regexp_extract("line", r"^Solutions for question (\d+):$", 1).try_cast("int")
    labels = F.create_map(*[F.lit(x) for i, name in enumerate(LABELS) for x in (name, i + 1)])
    report = F.try_element_at(labels, F.regexp_extract("line", r"^(\w+) =", 1))
    return lines.select(
        F.row_number().over(in_order).cast("long").alias("line_no"),
        F.last(section, True).over(in_order).alias("section"),
        F.when(section.isNull(), F.last(report, True).over(in_order)).alias("report_no"),
        "line",
    )


def _complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def run_all_reports(
    spark: SparkSession, raw: DataFrame, output_path: str, mode: str | None = None, resume: bool = False
) -> DataFrame:
    """Publish the twelve reports and the summary under ``output_path``.

    ``mode`` is passed to every write (default: refuse existing folders). With
    ``resume``, complete report folders are kept and partial ones are rewritten.
    Returns ``report, rows_written`` as counted from the written folders.
    """
    out = output_path.rstrip("/")
    checkpoint_root(spark)
    done = {r.name for r in REPORTS if resume and _complete(spark, f"{out}/{r.name}")}
    # Parquet, unlike a checkpoint, lets each report read only the columns that it needs.
    stored = fresh_folder(spark, "clean-games")
    clean_games(raw).write.parquet(stored)
    games = spark.read.parquet(stored)
    built = build_reports(games)
    for r in sorted(REPORTS, key=lambda r: r.name == "team_with_toughest_schedule"):
        folder = f"{out}/{r.name}"
        if r.name in done:
            # A kept report is read back with its own column types, not computed again.
            saved = read_report_csv(spark, folder)
            built[r.name] = saved.select(
                *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in built[r.name].schema.fields]
            )
            continue
        if r.name == "team_with_toughest_schedule":
            built[r.name] = top_one(built["team_rank_by_toughest_schedule"], "rank", ["team"]).select("team")
        built[r.name] = built[r.name].checkpoint()
        write_report_csv(built[r.name], folder, "overwrite" if resume and path_exists(spark, folder) else mode)
    summary_mode = "overwrite" if resume else mode
    write_summary_text(season_summary(games, built), f"{out}/{SUMMARY_FOLDER}", summary_mode)
    counts = [
        read_report_csv(spark, f"{out}/{r.name}").agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(r.name).alias("report"), "rows_written"
        )
        for r in REPORTS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def run_report_job(spark: SparkSession, input_folder: str, output_path: str, mode: str | None = None) -> DataFrame:
    """The command-line job: read a folder of monthly game CSV files and publish the reports."""
    return run_all_reports(spark, read_game_files(spark, input_folder), output_path, mode)


def write_report_roundtrip(spark: SparkSession, report: DataFrame, folder: str, mode: str | None = None) -> DataFrame:
    """Save one report as CSV (refusing an existing folder by default) and read it back as text."""
    write_report_csv(report, folder, mode)
    return read_report_csv(spark, folder)


def run_all_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the twelve reports of the archive into a fresh folder under the shared checkpoint root."""
    return run_all_reports(spark, raw_games(spark, tables_dir), fresh_folder(spark, "reports"))


def season_summary_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the summary text of the archive and return its lines."""
    folder = fresh_folder(spark, "summary")
    games = clean_games(raw_games(spark, tables_dir)).checkpoint()
    summary = season_summary(games, build_reports(games, materialize=True)).checkpoint()
    write_summary_text(summary, folder)
    return summary


def summary_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the summary file of the archive and return its lines in file order."""
    folder = fresh_folder(spark, "summary")
    games = clean_games(raw_games(spark, tables_dir)).checkpoint()
    summary = season_summary(games, build_reports(games, materialize=True)).checkpoint()
    write_summary_text(summary, folder)
    return numbered_summary_lines(spark, summary)


def write_report_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the attendance ranking as a CSV folder and read it back as text."""
    report = attendance.team_rank_by_attendees(raw_games(spark, tables_dir))
    return write_report_roundtrip(spark, report, fresh_folder(spark, "team_rank_by_attendees"))
