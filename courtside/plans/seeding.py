"""Playoff seeds of each conference, with equal records settled by the games among the tied teams."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import ratio_half_up
from courtside.operators.games import team_appearances
from courtside.operators.small_groups import apply_to_small_groups
from courtside.plans.standings import SEASON_KEYS, regular_season_results
from courtside.runtime import ship_package
from courtside.sources.tables import leagues, raw_games, seasons, teams

SEEDS_SCHEMA = "league_id bigint, season string, conference string, team string, win_pct double, seed int"


def seeded(level: list[str], wins: dict, games: dict, margin: dict) -> list[str]:
    """Orders ``level`` teams by their share of wins against each other.

    Each part that stays level is ordered anew by its own games; a group that these don't split goes by ``margin``, then name.
    ``wins`` and ``games`` map a team to its counts by opponent.
    """
    share = {}
    for team in level:
        played = sum(games[team].get(rival, 0) for rival in level if rival != team)
        share[team] = sum(wins[team].get(rival, 0) for rival in level if rival != team) / played if played else 0.0
    shares = sorted(set(share.values()), reverse=True)
    if len(shares) == 1:
        return sorted(level, key=lambda team: (-margin[team], team))
    return [t for s in shares for t in seeded([t for t in level if share[t] == s], wins, games, margin)]


def _seed_conference(rows: pd.DataFrame) -> pd.DataFrame:
    """Seeds one conference's teams in one season; there is one row for each team."""
    wins, games, margin = (dict(zip(rows["team"], rows[c])) for c in ("wins_over", "games_with", "margin"))
    wins, games = ({team: dict(by_rival) for team, by_rival in counts.items()} for counts in (wins, games))
    order = [
        team for _, level in sorted(rows.groupby("win_pct")["team"], reverse=True)
        for team in seeded(list(level), wins, games, margin)
    ]
    seeds = rows.set_index("team").loc[order].reset_index()
    seeds["seed"] = range(1, len(seeds) + 1)
    return seeds[["league_id", "season", "conference", "team", "win_pct", "seed"]]


def conference_seeding(raw: DataFrame, league_dir: DataFrame, season_dir: DataFrame, team_dir: DataFrame) -> DataFrame:
    """Seeds 1..n of the directory teams in every league season and conference.

    Games are summed up by pair of teams first, so what a conference brings together is bounded by its number of teams.
    A name listed more than once in a league counts once, with its first conference.
    """
    ship_package(raw.sparkSession)
    sides = team_appearances(regular_season_results(raw, league_dir, season_dir), extra=SEASON_KEYS, shared=())
    pairs = sides.groupBy(*SEASON_KEYS, "team", "opponent").agg(
        F.count("*").alias("games"), F.count_if(F.col("points") > F.col("opponent_points")).alias("wins"),
        F.sum(F.col("points").cast("long") - F.col("opponent_points")).alias("margin"),
    )

    def by_opponent(count: str) -> F.Column:
        return F.map_from_entries(F.collect_list(F.struct("opponent", count)))

    records = pairs.groupBy(*SEASON_KEYS, "team").agg(
        ratio_half_up(F.sum("wins"), F.sum("games")).alias("win_pct"), F.sum("margin").alias("margin"),
        by_opponent("wins").alias("wins_over"), by_opponent("games").alias("games_with"),
    )
    directory = team_dir.groupBy("league_id", F.col("team_name").alias("team")).agg(F.min("conference").alias("conference"))
    return apply_to_small_groups(
        records.join(directory, ["league_id", "team"]), [*SEASON_KEYS, "conference"], _seed_conference, SEEDS_SCHEMA
    )


def conference_seeding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conference_seeding(
        raw_games(spark, tables_dir), leagues(spark, tables_dir), seasons(spark, tables_dir), teams(spark, tables_dir)
    )
