"""Histories cut into files, versions of rows, replays, and names that are resolved."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courtside.functions import folded_name
from courtside.plans.calendar_checks import rest_effect_on_results
from courtside.plans.facts import write_games_fact_table
from courtside.plans.history import postponed_games
from courtside.sources.history_table import load_versions, read_versions, rows_as_of
from courtside.sources.tables import RAW_GAMES_SCHEMA

from support import rows_of, same_rows

T0 = dt.datetime(2021, 11, 1)


def row(day=1, visitor="A", home="B", points=(90, 100), notes=None, file="l1/2021-22/november.csv", delivery=0, arena="Hall"):
    date = (dt.date(2021, 11, 1) + dt.timedelta(days=day - 1)).strftime("%a %b %d %Y") if day else None
    return (date, "7:30p", visitor, points[0], home, points[1], None, None, 500, arena, notes, file, T0 + dt.timedelta(days=delivery))


def table(spark, rows):
    return spark.createDataFrame(rows, RAW_GAMES_SCHEMA)


def test_any_past_state_can_be_rebuilt_from_any_order_of_loads(spark, tmp_folder):
    rng = random.Random(2)
    deliveries = {
        (file, time): [row(day, file=f"l1/2021-22/{file}.csv", delivery=time) for day in rng.choices(range(1, 6), k=4)]
        for file in ("november", "december") for time in range(5)
    }
    history = {}
    for order in range(2):
        path, waiting = f"{tmp_folder}/{order}", list(deliveries)
        rng.shuffle(waiting)
        while waiting:
            landed, waiting = waiting[:4], waiting[4:]
            assert load_versions(spark, table(spark, [r for k in landed for r in deliveries[k]]), path) > 0
        assert load_versions(spark, table(spark, deliveries["november", 2]), path) == 0
        history[order] = read_versions(spark, path)
    assert same_rows(rows_of(history[0]), rows_of(history[1]))
    for time in range(5):
        expected = {r[:-1] for f in ("november", "december") for r in deliveries[f, time]}
        moment = str(T0 + dt.timedelta(days=time, hours=1))
        got = [tuple(r) for r in rows_of(rows_as_of(history[0], moment).drop("valid_from", "valid_to"))]
        assert len(got) == len(expected) and set(got) == expected


def test_content_that_returns_has_two_versions(spark, tmp_folder):
    rows = [row(1, delivery=0), row(2, delivery=1), row(1, delivery=2), row(1, delivery=3)]
    load_versions(spark, table(spark, rows), tmp_folder + "/v")
    got = read_versions(spark, tmp_folder + "/v").where("date like '%01 2021'").select("valid_from", "valid_to").collect()
    days = [T0 + dt.timedelta(days=i) for i in range(3)]
    assert sorted(map(tuple, got)) == [(days[0], days[1]), (days[2], None)]


def test_replays_match_a_plain_matcher(spark):
    rng = random.Random(4)
    rows = [
        row(rng.choice([None, *range(1, 25)]), rng.choice(["A", "a ", None]), rng.choice(["B", "C"]), notes=notes,
            file=f"{league}/2021-22/{rng.choice(['november', 'december'])}.csv")
        for league in ("l1", "l2") for notes in ("Postponed", "Rescheduled", None) for _ in range(40)
    ]
    current = {(dt.datetime.strptime(r[0], "%a %b %d %Y").date() if r[0] else None, *r) for r in rows}
    free = defaultdict(list)
    key = lambda r: (r[12].split("/")[0], r[3].strip().lower(), r[5])
    for r in sorted((r for r in current if r[11] == "Rescheduled" and r[0] and r[3]), key=lambda r: r[0]):
        free[key(r)].append(r[0])
    expected = []
    for r in sorted((r for r in current if r[11] == "Postponed"), key=lambda r: (r[0] or dt.date.max, r[12], r[1] or "", r[3] or "", r[5])):
        replay = next((d for d in free[key(r)] if d > r[0]), None) if r[0] and r[3] else None
        if replay:
            free[key(r)].remove(replay)
        expected.append((r[12], r[1], r[3], r[5], replay, (replay - r[0]).days if replay else None))
    got = postponed_games(table(spark, rows))
    assert same_rows(rows_of(got), expected) and sum(r[4] is not None for r in expected) > 10


def test_unresolved_names_are_listed(spark, tmp_folder):
    raw = table(spark, [row(1, "Straße", "B "), row(2, "STRASSE", "Nobody", arena="hall"), row(3, None, "B", arena="Field")])
    write_games_fact_table(
        raw, spark.createDataFrame([(1, "l1")], "league_id long, file_prefix string"),
        spark.createDataFrame([(5, 1, "2021-22")], "season_id long, league_id long, season string"),
        spark.createDataFrame([(9, "strasse"), (8, "Strasse"), (7, "B")], "team_id long, team_name string"),
        spark.createDataFrame([("Hall",)], "arena string"), tmp_folder + "/facts",
    )
    facts = spark.read.parquet(tmp_folder + "/facts/games").orderBy("game_date").select("season_id", "visitor_team_id", "home_team_id", "venue")
    assert rows_of(facts) == [(5, 8, 7, "Hall"), (5, 8, None, "Hall"), (5, None, 7, None)]
    assert sorted(rows_of(spark.read.parquet(tmp_folder + "/facts/unresolved"))) == [("team", "Nobody"), ("venue", "Field")]


def test_a_season_belongs_to_one_league(spark):
    rows = [row(1), row(3, file="l2/2021-22/november.csv")]
    assert rows_of(rest_effect_on_results(table(spark, rows)).select("home_rest", "visitor_rest", "games")) == [("first", "first", 2)]


def test_folding_brings_together_what_unicode_does(spark):
    letters = [chr(i) for i in range(1, 0x110000) if unicodedata.category(chr(i))[0] in "LMN"]
    changed = [c for c in letters if len({c, c.lower(), c.upper(), c.casefold()}) > 1]
    pairs = spark.createDataFrame([(c, c.casefold()) for c in changed], "a string, b string")
    apart = pairs.where(folded_name("a") != folded_name("b")).collect()
    assert apart == [] and len(changed) > 2000
    assert rows_of(spark.range(1).select(folded_name(F.lit(" ıI ")) == "ıi")) == [(True,)]
