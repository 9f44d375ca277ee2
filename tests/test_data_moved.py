"""How often queries move or store the games, on a few invented ones: it decides how large an archive they can take."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from courtside.operators.graph import next_scores
from courtside.plans.approx import approx_distinct_opponents
from courtside.plans.calendar_checks import rest_effect_on_results
from courtside.plans.schedule import previous_game_date
from courtside.plans.seeding import conference_seeding
from courtside.sources.history_table import load_versions, read_versions
from courtside.sources.tables import RAW_GAMES_SCHEMA
from tests.support import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _season(season, day, home_points=90):
    return [
        (f"{day} {i + 1} {season[:4]}", "7:30p", away, 80 + i, home, home_points, None, None, 100 + i, "Hall", None,
         f"lg/{season}/october.csv", dt.datetime(2024, 1, 1))
        for i, (away, home) in enumerate([("A", "B"), ("B", "C"), ("C", "A"), ("A", "C"), ("B", "A")])
    ]


def test_rest_effect_exchanges_the_games_once(spark):
    found = rest_effect_on_results(spark.createDataFrame(_season("2019-20", "Tue Oct"), RAW_GAMES_SCHEMA))
    # One exchange brings league seasons together, the other adds up the few groups of the result.
    assert _plan(found).count("Exchange hashpartitioning") == 2
    assert sum(r[2] for r in rows_of(found)) == 5


def test_game_days_are_not_held_before_the_exchange(spark):
    found = previous_game_date(spark.createDataFrame(_season("2019-20", "Tue Oct"), RAW_GAMES_SCHEMA))
    assert "Aggregate" not in _plan(found).rpartition("Exchange")[2]
    assert found.count() == 10


def test_scores_are_not_broadcast_in_each_round(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, weight double").checkpoint()
    current = spark.createDataFrame([("a", False, 0.75), ("b", False, 0.25)], "node string, dangling boolean, score double").checkpoint()
    found = next_scores(edges, current, 2, 1.0)
    assert sorted(rows_of(found)) == [("a", False, 0.25), ("b", False, 0.75)]
    assert "Broadcast" not in _plan(found)


def _directories(spark):
    day = dt.date(2019, 10, 1)
    return (
        spark.createDataFrame([(1, "lg")], "league_id long, file_prefix string"),
        spark.createDataFrame([(1, "2019-20", day, dt.date(2020, 4, 1))], "league_id long, season string, regular_start date, regular_end date"),
    )


def test_conferences_share_calls(spark):
    teams = spark.createDataFrame([(1, t, None) for t in "ABC"], "league_id long, team_name string, conference string")
    found = conference_seeding(spark.createDataFrame(_season("2019-20", "Tue Oct"), RAW_GAMES_SCHEMA), *_directories(spark), teams)
    assert "pmod(xxhash64(league_id" in _plan(found)
    assert sorted(r.seed for r in found.collect()) == [1, 2, 3]


def test_opponents_are_estimated_after_the_exchange(spark):
    found = approx_distinct_opponents(spark.createDataFrame(_season("2019-20", "Tue Oct"), RAW_GAMES_SCHEMA))
    assert "Aggregate" not in _plan(found).rpartition("Exchange")[2]
    assert sorted(rows_of(found)) == [("A", 2), ("B", 2), ("C", 2)]


@pytest.mark.parametrize(("load", "read"), [
    (load_versions, read_versions),
])
def test_stored_rows_are_read_without_an_exchange(spark, tmp_folder, load, read):
    first = _season("2019-20", "Tue Oct")
    again = [(*r[:12], dt.datetime(2024, 2, 1)) for r in first[:4]]
    load(spark, spark.createDataFrame(first, RAW_GAMES_SCHEMA), tmp_folder)
    load(spark, spark.createDataFrame([*first, *again], RAW_GAMES_SCHEMA), tmp_folder)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = read(spark, tmp_folder)
        assert "Exchange hashpartitioning" not in _plan(found)
        assert found.count() == (5 if load is load_versions else 4)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
