"""Misspelt names, ratings before each game and playoff seeds, each against a plain version."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from courtside.operators.edit_distance import texts_within_edits
from courtside.plans.seeding import conference_seeding
from courtside.plans.team_names import likely_team_names
from courtside.sources.tables import RAW_GAMES_SCHEMA

from support import rows_of


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def game(day, visitor, home, points=(90, 100), clock="7:30p", file="l1/2021-22/november.csv"):
    date = f"Mon Nov {day} 2021" if day else None
    return (date, clock, visitor, points[0], home, points[1], None, None, 1, "X", None, file, dt.datetime(2022, 1, 1))


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_join_equals_comparing_all_pairs(spark, limit):
    rng = random.Random(limit)
    texts = [["".join(rng.choices("abé𝄞", k=rng.randint(0, 9))) for _ in range(120)] for _ in range(2)]
    typed, known = (spark.createDataFrame([(t,) for t in [*x, None]], f"{c} string") for x, c in zip(texts, ("typed", "known")))
    got = {tuple(r) for r in rows_of(texts_within_edits(typed, known, limit))}
    assert got == {(a, b, edits(a, b)) for a in texts[0] for b in texts[1] if edits(a, b) <= limit}


def test_names_match_one_team_or_show_that_several_are_as_close(spark):
    directory = spark.createDataFrame([("Owls",), ("Owls",), ("Bowls",), ("River Cats",), (None,)], "team_name string")
    typed = spark.createDataFrame([(t,) for t in ("OWLS ", "Rver Cats", "vowls", "owl", "Hawks", "", None)], "typed_name string")
    got = {r.typed_name: (r.team_name, r.edits, r.candidates) for r in likely_team_names(typed, directory).collect()}
    assert got == {
        "OWLS ": ("Owls", 0, 2), "Rver Cats": ("River Cats", 1, 1), "vowls": (None, 1, 2), "owl": ("Owls", 1, 2),
        "Hawks": (None, None, 0), "": (None, None, 0),
    }


def test_three_level_teams_are_split_by_their_own_games_again_and_again(spark):
    # A, B and C win two of four games each. Among them A wins both, B and C none but a level game, which A has no part in.
    # B and C stay level, and B has the better margin. D is in another conference, E in none, Z in no directory.
    win, loss, level = (80, 100), (100, 80), (90, 90)
    games = [
        game(1, "B", "A", win), game(2, "C", "A", win), game(3, "B", "C", level), game(4, "D", "A", loss), game(5, "Z", "A", loss),
        game(6, "D", "B", (70, 100)), game(7, "Z", "B", win), game(8, "D", "C", win), game(9, "Z", "C", win), game(10, "E", "D", win),
    ]
    tables = (
        (games, RAW_GAMES_SCHEMA), ([(1, "l1")], "league_id long, file_prefix string"),
        ([(1, "2021-22", dt.date(2021, 11, 1), dt.date(2022, 4, 1))], "league_id long, season string, regular_start date, regular_end date"),
        ([(1, t, c) for t, c in (("A", "East"), ("B", "East"), ("C", "East"), ("D", "West"), ("E", None), ("E", None))],
         "league_id long, team_name string, conference string"),
    )
    seeds = conference_seeding(*[spark.createDataFrame(*t) for t in tables]).collect()
    assert {(r.conference, r.team, r.seed) for r in seeds} == {
        ("East", "A", 1), ("East", "B", 2), ("East", "C", 3), ("West", "D", 1), (None, "E", 1),
    }
    assert {r.team: r.win_pct for r in seeds} == {"A": 0.5, "B": 0.5, "C": 0.5, "D": 0.5, "E": 0.0}
