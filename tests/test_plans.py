"""Physical plans of the reports: one pruned scan, no Python, few exchanges, and results
that do not depend on how the input is partitioned."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from courtside.plans import attendance, schedule, scoring
from courtside.sources.tables import raw_games

from support import rows_of

# Report, and the most hash or range exchanges its plan may hold.
BUDGETS = [
    (scoring.highest_team_score, 1),
    (scoring.highest_home_team_score, 1),
    (scoring.highest_visitor_team_score, 1),
    (scoring.best_home_win_rate, 1),
    (scoring.best_visitor_win_rate, 1),
    (scoring.team_rank, 2),
    (attendance.avg_start_time_per_home_team, 1),
    (attendance.stadium_with_most_attendees, 1),
    (attendance.team_rank_by_attendees, 2),
    (attendance.arena_rank_by_attendees, 2),
    (schedule.team_with_toughest_schedule, 3),
    (schedule.team_rank_by_toughest_schedule, 4),
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return raw_games(spark, os.path.join(data_root, "sf0.001"))


@pytest.mark.parametrize("report, budget", BUDGETS, ids=[b[0].__name__ for b in BUDGETS])
def test_report_plan_shape(raw, report, budget):
    plan = _plan(report(raw))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert not re.search(r"Python|Pandas|ArrowEval", plan)
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "notes" not in read and "optional_1" not in read and "loaded_at" not in read
    exchanges = re.findall(r"^\(\d+\) Exchange", plan, re.M)
    assert len(exchanges) <= budget


def test_filters_reach_the_scan(spark, data_root):
    raw = raw_games(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(raw.where("attendees > 0").select("arena", "attendees"))
    assert re.search(r"PushedFilters: \[IsNotNull\(attendees\), GreaterThan\(attendees,0\)\]", plan)


@pytest.mark.parametrize(
    "report",
    [scoring.highest_team_score, scoring.team_rank, attendance.arena_rank_by_attendees,
     schedule.team_rank_by_toughest_schedule],
)
def test_results_ignore_input_partitioning(raw, report):
    baseline = rows_of(report(raw))
    for n in (1, 7):
        assert rows_of(report(raw.repartition(n))) == baseline
