"""Reference SQL (DuckDB) for the back-to-back schedule reports.

Back-to-backs are found by joining each team's distinct dates on a side with the same
dates shifted by one day, independently of the window logic of the Spark plans.
"""

from courtside.plans.duckdb_expr import CURRENT_ROWS_CTE, game_date, with_league

_SIDE_DATES = f"""side_dates AS (
  SELECT DISTINCT team, side, d AS date FROM (
    SELECT visitor_team AS team, 'visitor' AS side, {game_date("date")} AS d FROM raw_games
    UNION ALL SELECT home_team, 'home', {game_date("date")} FROM raw_games
  ) WHERE d IS NOT NULL
)"""

_COUNTS = f"""{_SIDE_DATES},
counts AS (
  SELECT a.team, a.side, count(*) AS back_to_backs FROM side_dates a
  JOIN side_dates b ON a.team IS NOT DISTINCT FROM b.team AND a.side = b.side AND b.date = a.date - 1
  GROUP BY a.team, a.side
)"""

_SCORES = f"""{_COUNTS},
scores AS (
  SELECT team, CAST(sum(CASE WHEN side = 'visitor' THEN back_to_backs + 1 ELSE -back_to_backs END) AS BIGINT)
         AS rank
  FROM counts GROUP BY team
)"""

PREVIOUS_GAME_DATE_SQL = f"""WITH {_SIDE_DATES}
SELECT team, side, date,
       lag(date) OVER (PARTITION BY team, side ORDER BY date) AS previous_date,
       CAST(date - lag(date) OVER (PARTITION BY team, side ORDER BY date) AS INTEGER) AS gap_days
FROM side_dates"""

BACK_TO_BACK_COUNTS_SQL = f"""WITH {_COUNTS} SELECT team, side, back_to_backs FROM counts"""

SIGNED_SCHEDULE_SCORES_SQL = f"""WITH {_COUNTS}
SELECT team, side, CAST(CASE WHEN side = 'visitor' THEN back_to_backs + 1 ELSE -back_to_backs END AS BIGINT) AS score
FROM counts"""

TEAM_RANK_BY_TOUGHEST_SCHEDULE_SQL = f"""WITH {_SCORES}
SELECT team, rank FROM scores ORDER BY rank DESC, team ASC NULLS LAST"""

TEAM_WITH_TOUGHEST_SCHEDULE_SQL = f"""WITH {_SCORES}
SELECT team FROM scores ORDER BY rank DESC, team ASC NULLS LAST LIMIT 1"""

TOUGHEST_SCHEDULE_BY_SEASON_SQL = f"""WITH {CURRENT_ROWS_CTE},
seasoned AS ({with_league("current_rows")}),
side_dates AS (
  SELECT DISTINCT league_id, season, team, side, d AS date FROM (
    SELECT league_id, season, visitor_team AS team, 'visitor' AS side, {game_date("date")} AS d FROM seasoned
    UNION ALL SELECT league_id, season, home_team, 'home', {game_date("date")} FROM seasoned
  ) WHERE d IS NOT NULL
),
counts AS (
  SELECT a.league_id, a.season, a.team, a.side, count(*) AS n FROM side_dates a
  JOIN side_dates b ON a.league_id IS NOT DISTINCT FROM b.league_id AND a.season = b.season
   AND a.team IS NOT DISTINCT FROM b.team AND a.side = b.side AND b.date = a.date - 1
  GROUP BY ALL
)
SELECT league_id, season, team,
       CAST(sum(CASE WHEN side = 'visitor' THEN n + 1 ELSE -n END) AS BIGINT) AS rank
FROM counts GROUP BY league_id, season, team"""

_SEASON_TEAM_DATES = f"""{CURRENT_ROWS_CTE},
seasoned AS ({with_league("current_rows")}),
team_games AS (
  SELECT league_id, season, team, d AS date, start_time, opponent, source_file, side FROM (
    SELECT league_id, season, visitor_team AS team, {game_date("date")} AS d, start_time,
           home_team AS opponent, source_file, 'visitor' AS side FROM seasoned
    UNION ALL SELECT league_id, season, home_team, {game_date("date")}, start_time,
           visitor_team, source_file, 'home' FROM seasoned
  ) WHERE d IS NOT NULL AND team IS NOT NULL
)"""

REST_DAYS_DISTRIBUTION_SQL = f"""WITH {_SEASON_TEAM_DATES},
dates AS (SELECT DISTINCT league_id, season, team, date FROM team_games),
gaps AS (
  SELECT league_id, season, team,
         date - lag(date) OVER (PARTITION BY league_id, season, team ORDER BY date) - 1 AS rest
  FROM dates
)
SELECT league_id, season, team, CASE WHEN rest >= 3 THEN '3+' ELSE CAST(rest AS VARCHAR) END AS rest_days,
       count(*) AS games
FROM gaps WHERE rest IS NOT NULL GROUP BY ALL"""

MAX_GAMES_IN_SEVEN_DAYS_SQL = f"""WITH {_SEASON_TEAM_DATES},
starts AS (SELECT DISTINCT league_id, season, team, date FROM team_games),
spans AS (
  SELECT s.league_id, s.season, s.team, s.date AS start, count(*) AS n FROM starts s
  JOIN team_games g ON g.league_id IS NOT DISTINCT FROM s.league_id AND g.season = s.season
   AND g.team = s.team AND g.date BETWEEN s.date AND s.date + 6
  GROUP BY ALL
)
SELECT league_id, season, team, CAST(max(n) AS INTEGER) AS max_games_7d, arg_min(start, (-n, start)) AS busiest_start
FROM spans GROUP BY ALL"""

LONGEST_ROAD_TRIP_SQL = f"""WITH {_SEASON_TEAM_DATES},
o AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, season, team
        ORDER BY date, start_time NULLS LAST, opponent NULLS LAST, source_file, side) AS rn
  FROM team_games
),
runs AS (
  SELECT league_id, season, team, side,
         rn - row_number() OVER (PARTITION BY league_id, season, team, side ORDER BY rn) AS grp
  FROM o
),
lens AS (SELECT league_id, season, team, side, grp, count(*) AS n FROM runs GROUP BY ALL)
SELECT league_id, season, team,
       CAST(coalesce(max(n) FILTER (WHERE side = 'visitor'), 0) AS INTEGER) AS longest_road_trip,
       CAST(coalesce(max(n) FILTER (WHERE side = 'home'), 0) AS INTEGER) AS longest_home_stand
FROM lens GROUP BY league_id, season, team"""
