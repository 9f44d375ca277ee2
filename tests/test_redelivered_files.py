"""What a file's new delivery changes: corrected figures, and stored summaries of its games."""

from __future__ import annotations

import datetime as dt

from courtside.plans.history import redelivery_corrections
from courtside.sources.tables import RAW_GAMES_SCHEMA


def row(visitor, home, attendees, season="2021-22", delivery=1, points=90, month="november"):
    return ("Mon Nov 1 2021", "7:30p", visitor, points, home, 100, None, None, attendees, "Hall", None,
            f"l1/{season}/{month}.csv", dt.datetime(2022, 1, delivery))


def test_corrections_show_both_values_once_for_each_delivery(spark):
    rows = [
        row("A", "B", 500), row("A", "B", 500), row("C", None, None),
        row(" a", "B", 700, delivery=2), row("A", "b", 500, delivery=2), row("C", None, None, delivery=2),
        row("A", "B", 700, delivery=3, points=None), row("A", "B", 500, delivery=3), row("A", "B", 1, month="december"),
    ]
    found = redelivery_corrections(spark.createDataFrame(rows, RAW_GAMES_SCHEMA)).collect()
    assert {(r.loaded_at.day, r.visitor_team, r.home_team, r.field, *map(tuple, (r.old_values, r.new_values))) for r in found} == {
        (2, "a", "b", "attendees", ("500",), ("500", "700")),
        (3, "c", None, "start_time", ("7:30p",), ()), (3, "c", None, "visitor_points", ("90",), ()),
        (3, "c", None, "home_points", ("100",), ()), (3, "c", None, "arena", ("Hall",), ()),
    }
    assert len(found) == 5
