"""Season completeness, rest effect and the summary file on a few invented games."""

from __future__ import annotations

import datetime as dt

import pytest

from courtside.operators.games import clean_games
from courtside.plans.calendar_checks import rest_effect_on_results, season_completeness
from courtside.plans.publish import (
    LABELS, build_reports, numbered_summary_lines, read_summary_text, season_summary, write_summary_text,
)
from courtside.sources.tables import RAW_GAMES_SCHEMA
from tests.support import day, rows_of

ARRIVED = dt.datetime(2020, 2, 5)


def _game(date, visitor, home, vp, hp, month="january", note=None):
    return (date, "7:30p", visitor, vp, home, hp, None, None, 100, "Hall", note, f"lg/2019-20/{month}.csv", ARRIVED)


@pytest.fixture
def raw(spark):
    rows = [
        _game("Wed Jan 1 2020", "A", "B", 90, 100),
        _game("Thu Jan 2 2020", "A", "C", 95, 90),
        _game("Mon Jan 6 2020", "B", "A", 80, 99),
        _game("Mon Jan 6 2020", "B", "A", 80, 99),
        _game("Sun Mar 1 2020", "C", "A", None, None, "march", "Postponed"),
    ]
    return spark.createDataFrame(rows, RAW_GAMES_SCHEMA)


def test_completeness_lists_missing_months(spark, raw):
    leagues = spark.createDataFrame([(1, "lg"), (2, "other")], "league_id long, file_prefix string")
    teams = spark.createDataFrame([(1,), (1,), (1,)], "league_id long")
    seasons = spark.createDataFrame(
        [(7, 1, "2019-20", day("2020-01-01"), day("2020-03-31"), 3), (8, 2, "2019-20", day("2020-01-31"), day("2020-02-01"), None)],
        "season_id long, league_id long, season string, regular_start date, regular_end date, games_per_team int",
    )
    got = {r[0]: r[3:] for r in rows_of(season_completeness(raw, leagues, teams, seasons))}
    assert got[7] == (2, [day("2020-02-01")], 4, 3)
    assert got[8] == (0, [day("2020-01-01"), day("2020-02-01")], None, 0)


def test_rest_is_counted_between_dates_of_play(raw):
    got = {r[:2]: r[2:] for r in rows_of(rest_effect_on_results(raw))}
    # A rests 0 days before its second game and 3 before its third; B rests 4 days before that.
    assert got == {
        ("first", "first"): (1, 1, 1.0, 10.0), ("first", "0"): (1, 0, 0.0, -5.0), ("3+", "3+"): (1, 1, 1.0, 19.0),
    }


def test_summary_file_has_headings_and_labels_in_order(spark, raw, tmp_folder):
    games = clean_games(raw)
    write_summary_text(season_summary(games, build_reports(games)), f"{tmp_folder}/summary")
    lines = sorted(rows_of(read_summary_text(spark, f"{tmp_folder}/summary")))
    assert [r[3] for r in lines if r[2] is None] == [f"Solutions for question {n}:" for n in (1, 2, 3)]
    labelled = [(r[2], r[3].split(" =")[0]) for r in lines if " =" in r[3]]
    assert labelled == list(enumerate(LABELS, 1))
    assert [r[1] for r in lines] == sorted(r[1] for r in lines)


def test_summary_lines_are_numbered_as_in_the_file(spark, tmp_folder):
    rows = [(1, 6, i, f"team: {i}") for i in range(1, 300)] + [(1, 1, 1, "team: 1"), (3, 12, 1, "a\nb")]
    summary = spark.createDataFrame(rows, "section int, report_no int, line_no int, line string")
    write_summary_text(summary, f"{tmp_folder}/summary")
    numbered = numbered_summary_lines(spark, summary)
    assert sorted(rows_of(numbered), key=lambda r: r[0]) == sorted(rows_of(read_summary_text(spark, f"{tmp_folder}/summary")), key=lambda r: r[0])
    assert [f.dataType.simpleString() for f in numbered.schema] == ["bigint", "int", "int", "string"]


def test_text_edges(spark):
    from courtside.functions import folded_name, parse_game_date, parse_start_seconds

    df = spark.createDataFrame([("7:30p\n", "Tue Oct 19 2021\n", " Straße "), ("7:30p", "Tue Oct 19 2021", "STRASSE")], "s string, d string, n string")
    assert rows_of(df.select(parse_start_seconds("s"), parse_game_date("d"), folded_name("n"))) == [
        (None, None, "strasse"), (70200, day("2021-10-19"), "strasse"),
    ]
