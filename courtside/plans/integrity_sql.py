"""Reference SQL (DuckDB) for the data-quality reports."""

from courtside.plans.duckdb_expr import CURRENT_ROWS_CTE, game_date, with_league

UNMATCHED_TEAM_NAMES_SQL = """WITH names AS (
  SELECT raw_name, count(*) AS rows FROM (
    SELECT visitor_team AS raw_name FROM raw_games UNION ALL SELECT home_team FROM raw_games
  ) WHERE raw_name IS NOT NULL GROUP BY raw_name
),
folded AS (
  SELECT lower(regexp_replace(team_name, '^\\s+|\\s+$', '', 'g')) AS k, min(team_name) AS suggested_name
  FROM teams GROUP BY k
)
SELECT n.raw_name, n.rows, f.suggested_name FROM names n
LEFT JOIN folded f ON f.k = lower(regexp_replace(n.raw_name, '^\\s+|\\s+$', '', 'g'))
WHERE n.raw_name NOT IN (SELECT team_name FROM teams)"""

LATE_REPORTED_GAMES_SQL = f"""WITH {CURRENT_ROWS_CTE},
f AS (
  SELECT *, list_position(['january','february','march','april','may','june','july','august',
                           'september','october','november','december'],
           lower(regexp_replace(split_part(source_file, '/', 3), '\\.[^.]*$', ''))) AS m,
         TRY_CAST(substr(split_part(source_file, '/', 2), 1, 4) AS INTEGER) AS y1
  FROM current_rows
)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE {game_date("date")} < make_date(CASE WHEN m >= 8 THEN y1 ELSE y1 + 1 END, m, 1))
         AS late_rows,
       count(*) FILTER (WHERE {game_date("date")} IS NULL) AS undated_rows
FROM f GROUP BY source_file"""

SCHEDULE_CONFLICTS_SQL = f"""WITH {CURRENT_ROWS_CTE},
g AS (
  SELECT {game_date("date")} AS d, visitor_team, home_team FROM current_rows
  WHERE visitor_team IS NOT NULL AND home_team IS NOT NULL AND {game_date("date")} IS NOT NULL
),
s AS (SELECT visitor_team AS team, d, home_team AS opponent FROM g UNION ALL SELECT home_team, d, visitor_team FROM g)
SELECT team, d AS game_date, count(*) AS games, count(DISTINCT opponent) AS opponents
FROM s GROUP BY team, d HAVING count(*) >= 2"""

ARENA_SHARING_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT arena, count(DISTINCT home_team) AS home_teams, count(*) AS games FROM current_rows
WHERE arena IS NOT NULL AND home_team IS NOT NULL GROUP BY arena HAVING count(DISTINCT home_team) >= 2"""

NEUTRAL_SITE_GAMES_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT t.team_id, c.home_team, count(*) AS home_games,
       CASE WHEN any_value(t.home_arena) IS NULL THEN NULL
            ELSE count(*) FILTER (WHERE c.arena IS DISTINCT FROM t.home_arena) END AS elsewhere
FROM current_rows c JOIN teams t ON t.team_name = c.home_team
GROUP BY t.team_id, c.home_team"""

GAME_PHASE_LABELS_SQL = f"""WITH {CURRENT_ROWS_CTE},
c AS ({with_league("current_rows")})
SELECT c.source_file, c.date, c.home_team, c.visitor_team, c.league_id, c.season,
       {game_date("c.date")} AS game_date,
       CASE WHEN {game_date("c.date")} IS NULL THEN 'undated'
            WHEN {game_date("c.date")} BETWEEN s.regular_start AND s.regular_end THEN 'regular'
            WHEN {game_date("c.date")} > s.regular_end AND c.notes = 'Play-In Game' THEN 'play_in'
            WHEN {game_date("c.date")} > s.regular_end AND {game_date("c.date")} <= s.playoffs_end THEN 'playoff'
            ELSE 'outside' END AS phase
FROM c LEFT JOIN seasons s ON s.league_id = c.league_id AND s.season = c.season"""
