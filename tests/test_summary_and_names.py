"""Summary text structure, and team-name reconciliation on invented names."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from courtside.operators.games import clean_games
from courtside.plans import integrity, publish
from courtside.sources.tables import RAW_GAMES_SCHEMA, raw_games

from support import rows_of


def test_summary_has_one_numbered_line_per_report_row(spark, data_root):
    games = clean_games(raw_games(spark, os.path.join(data_root, "sf0.001")))
    built = publish.build_reports(games)
    summary = publish.season_summary(games, built)
    per_report = {r[0]: (r[1], r[2], r[3]) for r in rows_of(
        summary.groupBy("report_no").agg(F.count(F.lit(1)), F.min("line_no"), F.max("line_no"))
    )}
    for report in publish.REPORTS:
        n = built[report.name].count()
        if n == 0:
            assert report.number not in per_report
            continue
        assert per_report[report.number] == (n, 1, n), report.name
    sections = {r[0]: r[1] for r in rows_of(summary.select("report_no", "section").distinct())}
    assert all(sections[r.number] == r.section for r in publish.REPORTS if r.number in sections)


def test_summary_lines_of_a_ranked_report_follow_its_order(spark, data_root):
    games = clean_games(raw_games(spark, os.path.join(data_root, "sf0.001")))
    built = publish.build_reports(games)
    ranking = [r[0] for r in rows_of(built["team_rank_by_attendees"])]
    lines = rows_of(publish.season_summary(games, built).where("report_no = 9").orderBy("line_no"))
    assert [line[3].split(",")[0].removeprefix("team: ") for line in lines] == [
        "null" if t is None else t for t in ranking
    ]


def test_unmatched_names_suggest_the_folded_directory_name(spark):
    at = dt.datetime(2022, 1, 1)
    # Invented team names: a trailing space, an upper-cased name, an unknown name, a null.
    rows = [
        ("Sat Jan 1 2022", "7:00p", "Ants ", 1, "BEES", 2, None, None, 10, "Hive", None, "l/2021-22/january.csv", at),
        ("Sun Jan 2 2022", "7:00p", "Ants", 1, "Wasps", 2, None, None, 10, "Hive", None, "l/2021-22/january.csv", at),
        ("Mon Jan 3 2022", "7:00p", None, 1, "BEES", 2, None, None, 10, "Hive", None, "l/2021-22/january.csv", at),
    ]
    raw = spark.createDataFrame(rows, RAW_GAMES_SCHEMA)
    teams = spark.createDataFrame([(1, "Ants"), (2, "Bees")], "team_id long, team_name string")
    got = sorted(rows_of(integrity.unmatched_team_names(raw, teams)))
    assert got == [("Ants ", 1, "Ants"), ("BEES", 2, "Bees"), ("Wasps", 1, None)]
