"""Reference SQL (DuckDB) for the cleaning and ingest jobs."""

from courtside.plans.duckdb_expr import CURRENT_ROWS_CTE, game_date, start_seconds

CLEAN_GAMES_SQL = f"""SELECT {game_date("date")} AS date, {start_seconds("start_time")} AS start_seconds,
       visitor_team, visitor_points, home_team, home_points, attendees, arena
FROM raw_games"""

GAME_APPEARANCES_SQL = f"""SELECT {game_date("date")} AS date, arena, attendees, 'visitor' AS side,
       visitor_team AS team, visitor_points AS points FROM raw_games
UNION ALL
SELECT {game_date("date")}, arena, attendees, 'home', home_team, home_points FROM raw_games"""

PARSE_GAME_DATES_SQL = f"""SELECT date AS date_text, {game_date("date")} AS game_date, count(*) AS rows
FROM raw_games WHERE date IS NOT NULL GROUP BY date"""

PARSE_START_TIMES_SQL = f"""SELECT start_time AS start_text, {start_seconds("start_time")} AS start_seconds,
       count(*) AS rows
FROM raw_games WHERE start_time IS NOT NULL GROUP BY start_time"""

_RAW_COLUMNS = (
    "date, start_time, visitor_team, visitor_points, home_team, home_points, optional_1, optional_2, "
    "attendees, arena, notes, source_file, loaded_at"
)

DEDUPE_GAME_ROWS_SQL = f"""SELECT {_RAW_COLUMNS}, count(*) AS copies FROM raw_games GROUP BY ALL"""

LATEST_FILE_DELIVERY_SQL = f"""SELECT {", ".join("r." + c.strip() for c in _RAW_COLUMNS.split(","))}
FROM raw_games r
JOIN (SELECT source_file, max(loaded_at) AS latest FROM raw_games GROUP BY source_file) l
  ON l.source_file = r.source_file AND l.latest = r.loaded_at"""

QUARANTINE_INVALID_GAMES_SQL = f"""SELECT source_file, loaded_at, date, visitor_team, home_team, reason FROM (
  SELECT *, CASE
    WHEN {game_date("date")} IS NULL THEN 'date'
    WHEN visitor_team IS NULL OR home_team IS NULL
      OR regexp_full_match(visitor_team, '\\s*') OR regexp_full_match(home_team, '\\s*') THEN 'team'
    WHEN lower(regexp_replace(visitor_team, '^\\s+|\\s+$', '', 'g'))
       = lower(regexp_replace(home_team, '^\\s+|\\s+$', '', 'g')) THEN 'same_team'
    WHEN (visitor_points IS NULL) <> (home_points IS NULL)
      OR coalesce(visitor_points < 0 OR home_points < 0 OR attendees < 0, false) THEN 'score'
  END AS reason FROM raw_games
) WHERE reason IS NOT NULL"""

READ_GAME_FILES_SQL = """SELECT date, start_time, visitor_team, visitor_points, home_team, home_points,
       optional_1, optional_2, attendees, arena, notes, source_file
FROM raw_games"""

WRITE_GAMES_TABLE_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT l.league_id, split_part(c.source_file, '/', 2) AS season, {game_date("c.date")} AS date,
       {start_seconds("c.start_time")} AS start_seconds, c.visitor_team, c.visitor_points, c.home_team,
       c.home_points, c.attendees, c.arena, c.source_file
FROM current_rows c LEFT JOIN leagues l ON l.file_prefix = split_part(c.source_file, '/', 1)"""

INCREMENTAL_GAME_LOAD_SQL = f"""SELECT {game_date("r.date")} AS date, {start_seconds("r.start_time")} AS start_seconds,
       r.visitor_team, r.visitor_points, r.home_team, r.home_points, r.attendees, r.arena, r.source_file, r.loaded_at
FROM raw_games r
JOIN (SELECT source_file, max(loaded_at) AS latest FROM raw_games GROUP BY source_file) l
  ON l.source_file = r.source_file AND l.latest = r.loaded_at"""
