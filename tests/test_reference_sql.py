"""Every query with reference SQL agrees with DuckDB over the same tables.

Spark starts from the raw text and DuckDB restates each definition independently, so
parsing, cleaning and every report are cross-checked. The odd tables carry nulls,
repeated rows, repeated keys and re-delivered files.
"""

from __future__ import annotations

import os

import pytest

from courtside.plans import (
    approx,
)

from support import duck_over, rows_of

ORDERED = "ordered"


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck_over(folder)


def test_top_attendance_arenas_within_tolerance(spark, tables):
    folder, con = tables
    got = dict(rows_of(approx.approx_top_attendance_arenas_job(spark, folder)))
    exact = dict(con.sql(
        "SELECT arena, sum(attendees) FROM raw_games WHERE arena IS NOT NULL GROUP BY 1 HAVING sum(attendees) IS NOT NULL"
    ).fetchall())
    tenth = sorted(exact.values(), reverse=True)[: len(got)][-1]
    assert len(got) == min(10, len(exact))
    for arena, est in got.items():
        assert exact[arena] >= 0.99 * tenth and abs(est - exact[arena]) <= 0.01 * exact[arena]


def test_distinct_opponents_within_tolerance(spark, tables):
    folder, con = tables
    got = dict(rows_of(approx.approx_distinct_opponents_job(spark, folder)))
    exact = dict(con.sql("""SELECT team, count(DISTINCT opp) FROM (
        SELECT visitor_team AS team, home_team AS opp FROM raw_games
        UNION ALL SELECT home_team, visitor_team FROM raw_games)
        WHERE team IS NOT NULL AND opp IS NOT NULL AND team <> opp GROUP BY team""").fetchall())
    assert got.keys() == exact.keys()
    for team, n in exact.items():
        assert abs(got[team] - n) <= max(1, 0.1 * n)


def test_median_attendance_rank_within_tolerance(spark, tables):
    folder, con = tables
    got = {r[0]: (r[1], r[2]) for r in rows_of(approx.approx_median_attendance_job(spark, folder))}
    values = {}
    for arena, att in con.sql("SELECT arena, attendees FROM raw_games WHERE attendees IS NOT NULL").fetchall():
        values.setdefault(arena, []).append(att)
    assert got.keys() == values.keys()
    for arena, vals in values.items():
        vals.sort()
        games, est = got[arena]
        assert games == len(vals)
        target = -(-len(vals) // 2)
        slack = max(1, int(0.01 * len(vals)))
        lo, hi = vals.index(est) + 1, len(vals) - vals[::-1].index(est)
        assert lo - slack <= target <= hi + slack
