"""Parsing and formatting expressions, on rows built here (including malformed text)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.functions import clock_text, mean_clock, parse_game_date, parse_start_seconds, ratio_half_up


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Fri Apr 1 2022", dt.date(2022, 4, 1)),
        ("Tue Oct 05 2021", dt.date(2021, 10, 5)),
        ("Mon Oct 19 2021", dt.date(2021, 10, 19)),
        ("Sun Feb 29 2004", dt.date(2004, 2, 29)),
        ("Thu Feb 30 2023", None),
        ("Mon Feb 29 2021", None),
        ("TBD", None),
        ("Postponed", None),
        ("", None),
        ("Tue  Oct 19 2021", None),
        ("Tue oct 19 2021", None),
        ("Tue Oct 19 21", None),
        (None, None),
    ],
)
def test_parse_game_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "d string").select(parse_game_date("d")).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("7:30p", 70200),
        ("12:00p", 43200),
        ("12:15a", 900),
        ("11:00a", 39600),
        ("1:05p", 47100),
        ("19:30", None),
        ("20:00", None),
        ("7:30 PM", None),
        ("TBD", None),
        ("07:30p", None),
        ("13:00p", None),
        (None, None),
    ],
)
def test_parse_start_seconds(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_start_seconds("t")).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "seconds, text",
    [(0, "12:00 AM"), (43200, "12:00 PM"), (70200, "7:30 PM"), (69900, "7:25 PM"), (39600, "11:00 AM"), (None, None)],
)
def test_clock_text(spark, seconds, text):
    assert spark.createDataFrame([(seconds,)], "s int").select(clock_text("s")).first()[0] == text


@pytest.mark.parametrize(
    "wins, games, rate",
    [(57, 800, 0.0713), (1, 3, 0.3333), (2, 3, 0.6667), (0, 5, 0.0), (5, 5, 1.0), (1, 8, 0.125), (0, 0, None)],
)
def test_ratio_half_up_rounds_the_exact_fraction(spark, wins, games, rate):
    df = spark.createDataFrame([(wins, games)], "w long, g long")
    assert df.select(ratio_half_up("w", "g")).first()[0] == rate


def test_mean_clock_truncates_seconds_and_skips_nulls(spark):
    # 7:00 PM and 7:01 PM average to 7:00:30, shown as 7:00 PM.
    df = spark.createDataFrame([(68400,), (68460,), (None,)], "s int")
    assert df.agg(mean_clock("s")).first()[0] == "7:00 PM"
    assert spark.createDataFrame([(None,)], "s int").agg(mean_clock("s")).first()[0] is None


def test_parsing_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.createDataFrame([("Sun Mar 13 2022", "2:30a")], "d string, t string").select(
                parse_game_date("d"), parse_start_seconds("t"), clock_text(parse_start_seconds("t"))
            ).first()
            assert tuple(row) == (dt.date(2022, 3, 13), 9000, "2:30 AM")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_parsing_does_not_fail_under_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            df = spark.createDataFrame([("Thu Feb 30 2023", "x:yy", 1, 0)], "d string, t string, w long, g long")
            assert tuple(df.select(parse_game_date("d"), parse_start_seconds("t"), ratio_half_up("w", "g")).first()) == (
                None, None, None
            )
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_clock_of_literal_column(spark):
    assert spark.range(1).select(clock_text(F.lit(86340))).first()[0] == "11:59 PM"
