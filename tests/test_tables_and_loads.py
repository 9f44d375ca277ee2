"""The partitioned games table and the incremental loader, on invented deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from courtside.operators.games import current_rows
from courtside.sources.tables import RAW_GAMES_SCHEMA

from support import rows_of

T1, T2, T3 = dt.datetime(2022, 1, 3), dt.datetime(2022, 1, 20), dt.datetime(2022, 2, 2)


def _row(date, away, ap, home, hp, file, at):
    return (date, "7:00p", away, ap, home, hp, "Box Score", None, 100, "Hive", None, file, at)


# Invented deliveries of two monthly files; december.csv is delivered twice.
FIRST = [
    _row("Wed Dec 1 2021", "Ants", 100, "Bees", 90, "la/2021-22/december.csv", T1),
    _row("Wed Dec 1 2021", "Ants", 100, "Bees", 90, "la/2021-22/december.csv", T1),
    _row("Thu Dec 2 2021", "Cats", 80, "Bees", 95, "la/2021-22/december.csv", T1),
]
SECOND = [_row("Wed Dec 1 2021", "Ants", 100, "Bees", 99, "la/2021-22/december.csv", T2)]
THIRD = [_row("Sat Jan 1 2022", "Bees", 70, "Cats", 71, "lb/2021-22/january.csv", T3)]


def test_current_rows_collapse_repeats_and_keep_latest(spark):
    raw = spark.createDataFrame(FIRST + SECOND + THIRD, RAW_GAMES_SCHEMA)
    got = rows_of(current_rows(raw).select("source_file", "home_points"))
    assert sorted(got) == [("la/2021-22/december.csv", 99), ("lb/2021-22/january.csv", 71)]
