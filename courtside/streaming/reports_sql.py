"""Reference SQL (DuckDB) for the streaming reports: the batch result they must converge to."""

from courtside.plans.cleaning_sql import QUARANTINE_INVALID_GAMES_SQL
from courtside.plans.duckdb_expr import CURRENT_ROWS_CTE, game_date
from courtside.plans.standings_sql import LEAGUE_SEASON_STANDINGS_SQL

STREAMING_TEAM_POINTS_SQL = """SELECT team, count(*) AS games, CAST(sum(points) AS BIGINT) AS total_score FROM (
  SELECT visitor_team AS team, visitor_points AS points FROM raw_games
  UNION ALL SELECT home_team, home_points FROM raw_games
) GROUP BY team"""

STREAMING_ARENA_ATTENDANCE_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT arena, {game_date("date")} AS game_date, count(*) AS games, CAST(sum(attendees) AS BIGINT) AS total_attendance
FROM current_rows WHERE {game_date("date")} IS NOT NULL GROUP BY 1, 2"""

STREAMING_LATE_CUTOFF_ATTENDANCE_SQL = f"""WITH a AS (
  SELECT arena, date_trunc('month', {game_date("date")})::DATE AS month, attendees, loaded_at FROM raw_games
  WHERE {game_date("date")} IS NOT NULL
)
SELECT arena, month, count(*) AS games, CAST(sum(attendees) AS BIGINT) AS total_attendance FROM a
WHERE loaded_at < CAST(month + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP)
GROUP BY arena, month"""

STREAMING_LEAGUE_STANDINGS_SQL = f"""SELECT league_id, season, team, games, wins, losses, draws, win_pct
FROM ({LEAGUE_SEASON_STANDINGS_SQL})"""

STREAMING_QUARANTINE_SQL = QUARANTINE_INVALID_GAMES_SQL
