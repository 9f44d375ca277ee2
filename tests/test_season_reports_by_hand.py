"""Season reports on four invented games, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from courtside.plans import attendance, schedule
from courtside.sources.tables import RAW_GAMES_SCHEMA

from support import day, rows_of

SEASON = (1, "2019-20")


def _game(date, visitor, vp, home, hp):
    arrived = dt.datetime(2020, 2, 5)
    return (date, "7:30p", visitor, vp, home, hp, None, None, 100, "Hall", None, "lg/2019-20/january.csv", arrived)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        _game("Wed Jan 1 2020", "A", 90, "B", 100),
        _game("Thu Jan 2 2020", "A", 95, "C", 90),
        _game("Mon Jan 6 2020", "B", 80, "A", 99),
        # The same line again; it counts once.
        _game("Mon Jan 6 2020", "B", 80, "A", 99),
        _game("Tue Jan 7 2020", "C", 70, "A", 75),
    ]
    seasons = [(*SEASON, day("2020-01-01"), day("2020-01-31"))]
    return (
        spark.createDataFrame(rows, RAW_GAMES_SCHEMA),
        spark.createDataFrame([(1, "lg")], "league_id long, file_prefix string"),
        spark.createDataFrame(seasons, "league_id long, season string, regular_start date, regular_end date"),
    )


def _by_team(df):
    rows = sorted(rows_of(df))
    assert {r[:2] for r in rows} == {SEASON}
    return [r[2:] for r in rows]


def test_schedule_shape(tables):
    assert _by_team(schedule.longest_road_trip(*tables[:2])) == [("A", 2, 2), ("B", 1, 1), ("C", 1, 1)]
    assert _by_team(schedule.max_games_in_seven_days(*tables[:2])) == [
        ("A", 4, day("2020-01-01")), ("B", 2, day("2020-01-01")), ("C", 2, day("2020-01-02")),
    ]


def test_venues(spark, tables):
    venues = spark.createDataFrame([("Hall", 200, "America/Chicago")], "arena string, capacity int, time_zone string")
    assert rows_of(attendance.attendance_fill_rate(tables[0], venues)) == [("Hall", 4, 100.0, 200, 0.5)]
    local = attendance.local_start_times(tables[0], venues).select("arena", "avg_local_start")
    assert rows_of(local) == [("Hall", "6:30 PM")]
