"""Reference SQL (DuckDB) for the ratings that SQL can state exactly."""

from courtside.plans.duckdb_expr import CURRENT_ROWS_CTE, RESULT_ROWS_CTE, regular_cte, sides

STRENGTH_OF_SCHEDULE_SQL = f"""WITH {CURRENT_ROWS_CTE},
{RESULT_ROWS_CTE},
{regular_cte()},
s AS ({sides("regular", "league_id, season")}),
pct AS (
  SELECT league_id, season, team, count(*) FILTER (WHERE points > opponent_points) / count(*) AS p
  FROM s GROUP BY ALL
)
SELECT s.league_id, s.season, s.team, count(*) AS games, avg(o.p) AS sos
FROM s LEFT JOIN pct o ON o.league_id = s.league_id AND o.season = s.season AND o.team = s.opponent
GROUP BY ALL"""

# Connected groups by recursive reachability over distinct team pairs.
CONNECTED_TEAM_GROUPS_SQL = """WITH RECURSIVE
pairs AS (
  SELECT DISTINCT visitor_team AS a, home_team AS b FROM raw_games
  WHERE visitor_team IS NOT NULL AND home_team IS NOT NULL
),
edges AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
names AS (SELECT a AS team FROM edges UNION SELECT b FROM edges),
reach(team, other) AS (
  SELECT team, team FROM names
  UNION
  SELECT r.team, e.b FROM reach r JOIN edges e ON e.a = r.other
),
groups AS (SELECT team, min(other) AS group_name FROM reach GROUP BY team)
SELECT team, group_name, count(*) OVER (PARTITION BY group_name) AS group_size FROM groups"""
