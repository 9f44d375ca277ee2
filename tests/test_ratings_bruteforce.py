"""Iterative and per-group ratings against straightforward single-machine versions.

The games are generated here with a fixed seed: invented teams in two leagues that
never meet, plus one stray game linking two other teams.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from courtside.operators.graph import connected_components, pagerank, undirected_pairs
from courtside.sources.tables import RAW_GAMES_SCHEMA

from support import rows_of


def _raw_rows(seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    leagues = {"la": [f"A{i}" for i in range(6)], "lb": [f"B{i}" for i in range(5)]}
    for prefix, teams in leagues.items():
        for month, day0 in (("october", 1), ("november", 32)):
            for k in range(25):
                h, v = rng.sample(teams, 2)
                day = day0 + k
                date = f"Mon {'Oct' if day <= 31 else 'Nov'} {day if day <= 31 else day - 31} 2021"
                hp, vp = rng.randint(80, 120), rng.randint(80, 120)
                rows.append((date, f"{rng.randint(6, 9)}:00p", v, vp, h, hp, "Box Score", None, 1000, "X", None,
                             f"{prefix}/2021-22/{month}.csv", dt.datetime(2021, 12, 1)))
    # A stray pair that only meets each other, and a game with a missing score.
    rows.append(("Tue Oct 5 2021", "7:00p", "S1", 90, "S2", 91, None, None, None, "Y", None,
                 "lc/2021-22/october.csv", dt.datetime(2021, 12, 1)))
    rows.append(("Tue Oct 5 2021", "7:00p", "A1", None, "A2", 91, None, None, None, "Y", None,
                 "la/2021-22/october.csv", dt.datetime(2021, 12, 1)))
    return rows


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(_raw_rows(), RAW_GAMES_SCHEMA)


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:02d}" for i in range(40)]
    pairs = [tuple(rng.sample(nodes, 2)) for _ in range(30)] + [("n00", "n00")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = dict(rows_of(connected_components(spark, undirected_pairs(df, "a", "b"))))
    expected = _union_find_groups([p for p in pairs if p[0] != p[1]])
    # The union-find root is the smallest member because the larger root is always re-pointed.
    assert got == {n: min(m for m in expected if expected[m] == expected[n]) for n in expected}


def test_long_chain_converges(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    df = spark.createDataFrame(chain, "a string, b string")
    got = dict(rows_of(connected_components(spark, undirected_pairs(df, "a", "b"))))
    assert set(got.values()) == {"c000"} and len(got) == 61


def test_chain_in_falling_order_converges(spark):
    """The smallest node has the largest neighbour, so its label has to travel the whole chain."""
    order = [0, *range(300, 0, -1)]
    df = spark.createDataFrame(list(zip(order, order[1:])), "u long, v long")
    got = dict(rows_of(connected_components(spark, df)))
    assert len(got) == 301 and set(got.values()) == {0}


def _python_elo(rows):
    games = [r for r in rows if None not in (r[2], r[3], r[4], r[5]) and r[2] != r[4]]
    games.sort(key=lambda r: (dt.datetime.strptime(r[0][4:], "%b %d %Y"), r[1], r[4], r[2], r[5], r[3]))
    rating, played = {}, {}
    for r in games:
        h, v, hp, vp = r[4], r[2], r[5], r[3]
        rh, rv = rating.get(h, 1500.0), rating.get(v, 1500.0)
        e = 1 / (1 + 10 ** ((rv - rh - 100) / 400))
        s = 1.0 if hp > vp else 0.5 if hp == vp else 0.0
        rating[h], rating[v] = rh + 20 * (s - e), rv - 20 * (s - e)
        played[h], played[v] = played.get(h, 0) + 1, played.get(v, 0) + 1
    return {t: (rating[t], played[t]) for t in rating}


def test_pagerank_dangling_only_graph(spark):
    nodes = spark.createDataFrame([("x",), ("y",)], "node string")
    edges = spark.createDataFrame([], "src string, dst string, weight double")
    got = dict(rows_of(pagerank(spark, edges, nodes)))
    assert got == {"x": pytest.approx(0.5), "y": pytest.approx(0.5)}
