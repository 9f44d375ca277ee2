"""Reference SQL (DuckDB) for the scoring and win-rate reports."""

from courtside.plans.duckdb_expr import rate

_SIDES_POINTS = """sides AS (
  SELECT visitor_team AS team, visitor_points AS points, 'visitor' AS side FROM raw_games
  UNION ALL SELECT home_team, home_points, 'home' FROM raw_games
)"""

TEAM_POINTS_TOTALS_SQL = f"""WITH {_SIDES_POINTS}
SELECT team,
       CAST(sum(CASE WHEN side = 'home' THEN points END) AS BIGINT) AS home_points,
       CAST(sum(CASE WHEN side = 'visitor' THEN points END) AS BIGINT) AS away_points,
       CAST(sum(points) AS BIGINT) AS total_score
FROM sides GROUP BY team"""

HIGHEST_TEAM_SCORE_SQL = f"""WITH {_SIDES_POINTS}
SELECT team, CAST(sum(points) AS BIGINT) AS total_score FROM sides GROUP BY team
ORDER BY total_score DESC NULLS LAST, team ASC NULLS LAST LIMIT 1"""

HIGHEST_HOME_TEAM_SCORE_SQL = """SELECT home_team AS team, arena, CAST(sum(home_points) AS BIGINT) AS total_score
FROM raw_games GROUP BY home_team, arena
ORDER BY total_score DESC NULLS LAST, team ASC NULLS LAST, arena ASC NULLS LAST LIMIT 1"""

HIGHEST_VISITOR_TEAM_SCORE_SQL = """SELECT visitor_team AS team, CAST(sum(visitor_points) AS BIGINT) AS total_score
FROM raw_games GROUP BY visitor_team
ORDER BY total_score DESC NULLS LAST, team ASC NULLS LAST LIMIT 1"""

HOME_WIN_RATES_SQL = f"""SELECT home_team, arena, count(home_team) AS games,
       count(*) FILTER (WHERE home_points > visitor_points) AS wins,
       {rate("count(*) FILTER (WHERE home_points > visitor_points)", "count(home_team)")} AS win_rate
FROM raw_games GROUP BY home_team, arena"""

VISITOR_WIN_RATES_SQL = f"""SELECT visitor_team, count(visitor_team) AS games,
       count(*) FILTER (WHERE visitor_points > home_points) AS wins,
       {rate("count(*) FILTER (WHERE visitor_points > home_points)", "count(visitor_team)")} AS win_rate
FROM raw_games GROUP BY visitor_team"""

BEST_HOME_WIN_RATE_SQL = f"""SELECT home_team, arena, win_rate FROM ({HOME_WIN_RATES_SQL})
ORDER BY win_rate DESC NULLS LAST, home_team ASC NULLS LAST, arena ASC NULLS LAST LIMIT 1"""

BEST_VISITOR_WIN_RATE_SQL = f"""SELECT visitor_team, win_rate FROM ({VISITOR_WIN_RATES_SQL})
ORDER BY win_rate DESC NULLS LAST, visitor_team ASC NULLS LAST LIMIT 1"""

TEAM_RANK_SQL = """SELECT home_team AS "Most scored home team",
       CAST(sum(home_points) AS BIGINT) AS "Scores at home stadium", arena AS "Home arena"
FROM raw_games GROUP BY home_team, arena
ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST, 3 ASC NULLS LAST"""
