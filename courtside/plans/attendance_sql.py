"""Reference SQL (DuckDB) for the start-time and attendance reports."""

from courtside.plans.duckdb_expr import CURRENT_ROWS_CTE, clock, game_date, mean_clock, start_seconds

AVG_START_TIME_PER_HOME_TEAM_SQL = f"""SELECT home_team AS team, arena,
       {mean_clock(start_seconds("start_time"))} AS avg_start_time
FROM raw_games GROUP BY home_team, arena"""

STADIUM_WITH_MOST_ATTENDEES_SQL = """SELECT arena, CAST(sum(attendees) AS BIGINT) AS total_attendees
FROM raw_games GROUP BY arena ORDER BY total_attendees DESC NULLS LAST, arena ASC NULLS LAST LIMIT 1"""

TEAM_RANK_BY_ATTENDEES_SQL = """SELECT team, CAST(sum(attendees) AS BIGINT) AS total_attendees FROM (
  SELECT visitor_team AS team, attendees FROM raw_games
  UNION ALL SELECT home_team, attendees FROM raw_games
) GROUP BY team ORDER BY total_attendees DESC NULLS LAST, team ASC NULLS LAST"""

ARENA_RANK_BY_ATTENDEES_SQL = f"""SELECT arena AS "Home Arena",
       {mean_clock(start_seconds("start_time"))} AS "Game average start time",
       CAST(sum(attendees) AS BIGINT) AS "Total Attendants"
FROM raw_games GROUP BY arena ORDER BY 3 DESC NULLS LAST, 1 ASC NULLS LAST"""

MONTHLY_ARENA_ATTENDANCE_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT arena, date_trunc('month', {game_date("date")})::DATE AS month, count(*) AS games,
       count(attendees) AS attended_games, CAST(sum(attendees) AS BIGINT) AS total_attendance
FROM current_rows WHERE {game_date("date")} IS NOT NULL GROUP BY 1, 2"""

ATTENDANCE_FILL_RATE_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT c.arena, count(*) AS games, avg(c.attendees) AS mean_attendance, any_value(v.capacity) AS capacity,
       avg(c.attendees / v.capacity) AS fill_rate
FROM current_rows c JOIN venues v ON v.arena = c.arena
WHERE c.attendees > 0 GROUP BY c.arena"""

START_TIME_SLOTS_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT arena, {clock(start_seconds("start_time"))} AS start_clock, count(*) AS games
FROM current_rows GROUP BY 1, 2"""

OVER_CAPACITY_GAMES_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT c.source_file, c.date, c.home_team, c.visitor_team, c.arena, c.attendees, v.capacity,
       c.attendees - v.capacity AS excess
FROM current_rows c JOIN venues v ON v.arena = c.arena
WHERE c.attendees IS NOT NULL AND v.capacity IS NOT NULL AND c.attendees > v.capacity"""

LOCAL_START_TIMES_SQL = f"""WITH {CURRENT_ROWS_CTE},
g AS (
  SELECT c.arena, v.time_zone,
         timezone(v.time_zone, timezone('America/New_York',
           {game_date("c.date")} + to_seconds({start_seconds("c.start_time")}))) AS local_start
  FROM current_rows c JOIN venues v ON v.arena = c.arena
  WHERE v.time_zone IS NOT NULL AND {game_date("c.date")} IS NOT NULL AND {start_seconds("c.start_time")} IS NOT NULL
),
s AS (
  SELECT arena, time_zone, hour(local_start) * 3600 + minute(local_start) * 60 + second(local_start) AS sec FROM g
)
SELECT arena, time_zone, count(*) AS games, {mean_clock("sec")} AS avg_local_start FROM s GROUP BY arena, time_zone"""
