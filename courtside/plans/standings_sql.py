"""Reference SQL (DuckDB) for the standings and record reports."""

from courtside.plans.duckdb_expr import (
    CURRENT_ROWS_CTE,
    RESULT_ROWS_CTE,
    game_date,
    rate,
    regular_cte,
    sides,
    with_league,
)

_REGULAR = f"{CURRENT_ROWS_CTE},\n{RESULT_ROWS_CTE},\n{regular_cte()}"

LEAGUE_SEASON_STANDINGS_SQL = f"""WITH {_REGULAR},
s AS ({sides("regular", "league_id, season")})
SELECT league_id, season, team, count(*) AS games,
       count(*) FILTER (WHERE points > opponent_points) AS wins,
       count(*) FILTER (WHERE points < opponent_points) AS losses,
       count(*) FILTER (WHERE points = opponent_points) AS draws,
       CAST(sum(points) AS BIGINT) AS points_for, CAST(sum(opponent_points) AS BIGINT) AS points_against,
       {rate("count(*) FILTER (WHERE points > opponent_points)", "count(*)")} AS win_pct
FROM s GROUP BY league_id, season, team"""

DIVISION_STANDINGS_RANK_SQL = f"""WITH st AS ({LEAGUE_SEASON_STANDINGS_SQL})
SELECT st.league_id, st.season, t.division, st.team, st.win_pct, st.points_for - st.points_against AS point_diff,
       CAST(row_number() OVER (PARTITION BY st.league_id, st.season, t.division
            ORDER BY st.win_pct DESC NULLS LAST, st.points_for - st.points_against DESC, st.team) AS INTEGER)
         AS division_rank
FROM st JOIN teams t ON t.team_name = st.team AND t.league_id = st.league_id"""

HOME_AWAY_SPLITS_SQL = f"""WITH {_REGULAR},
s AS ({sides("regular", "league_id, season")})
SELECT league_id, season, team,
       count(*) FILTER (WHERE side = 'home' AND points > opponent_points) AS home_wins,
       count(*) FILTER (WHERE side = 'home' AND points < opponent_points) AS home_losses,
       count(*) FILTER (WHERE side = 'visitor' AND points > opponent_points) AS away_wins,
       count(*) FILTER (WHERE side = 'visitor' AND points < opponent_points) AS away_losses
FROM s GROUP BY ALL"""

POINT_DIFFERENTIAL_SQL = f"""WITH {CURRENT_ROWS_CTE},
{RESULT_ROWS_CTE},
s AS ({sides("result_rows")})
SELECT team, count(*) AS games, CAST(sum(points) AS BIGINT) AS points_for,
       CAST(sum(opponent_points) AS BIGINT) AS points_against,
       (sum(points) - sum(opponent_points)) / count(*) AS avg_margin
FROM s GROUP BY team"""

HEAD_TO_HEAD_RECORDS_SQL = f"""WITH {CURRENT_ROWS_CTE},
{RESULT_ROWS_CTE},
g AS (
  SELECT least(visitor_team, home_team) AS team_a, greatest(visitor_team, home_team) AS team_b,
         CASE WHEN visitor_team < home_team THEN visitor_points ELSE home_points END AS a_pts,
         CASE WHEN visitor_team < home_team THEN home_points ELSE visitor_points END AS b_pts
  FROM result_rows WHERE visitor_team <> home_team
)
SELECT team_a, team_b, count(*) AS games, count(*) FILTER (WHERE a_pts > b_pts) AS team_a_wins,
       count(*) FILTER (WHERE a_pts < b_pts) AS team_b_wins, count(*) FILTER (WHERE a_pts = b_pts) AS draws
FROM g GROUP BY ALL"""

_ORDERED = f"""WITH {_REGULAR},
s AS ({sides("regular", "league_id, season, game_date, start_time")}),
o AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, season, team
        ORDER BY game_date, start_time NULLS LAST, opponent NULLS LAST, points, opponent_points) AS rn
  FROM s
)"""

LONGEST_WIN_STREAK_SQL = f"""{_ORDERED},
runs AS (
  SELECT league_id, season, team, points > opponent_points AS win,
         rn - row_number() OVER (PARTITION BY league_id, season, team, points > opponent_points ORDER BY rn) AS grp
  FROM o
)
SELECT league_id, season, team, CAST(coalesce(max(n) FILTER (WHERE win), 0) AS INTEGER) AS longest_win_streak
FROM (SELECT league_id, season, team, win, grp, count(*) AS n FROM runs GROUP BY ALL) GROUP BY league_id, season, team"""

LAST_TEN_RECORD_SQL = f"""{_ORDERED},
l AS (SELECT *, count(*) OVER (PARTITION BY league_id, season, team) AS total FROM o)
SELECT league_id, season, team, CAST(count(*) AS INTEGER) AS games,
       CAST(count(*) FILTER (WHERE points > opponent_points) AS INTEGER) AS wins,
       CAST(count(*) FILTER (WHERE points < opponent_points) AS INTEGER) AS losses,
       CAST(count(*) FILTER (WHERE points = opponent_points) AS INTEGER) AS draws
FROM l WHERE rn > total - 10 GROUP BY league_id, season, team"""

POSTSEASON_RECORD_SQL = f"""WITH {CURRENT_ROWS_CTE},
{RESULT_ROWS_CTE},
p AS (
  SELECT x.* FROM ({with_league("result_rows")}) x
  JOIN seasons s ON s.league_id = x.league_id AND s.season = x.season
  WHERE {game_date("x.date")} > s.regular_end AND {game_date("x.date")} <= s.playoffs_end
    AND x.notes IS DISTINCT FROM 'Play-In Game'
),
s AS ({sides("p", "league_id, season")})
SELECT league_id, season, team, count(*) AS games, count(*) FILTER (WHERE points > opponent_points) AS wins,
       count(*) FILTER (WHERE points < opponent_points) AS losses
FROM s GROUP BY ALL"""

OVERTIME_RECORD_SQL = f"""WITH {CURRENT_ROWS_CTE},
{RESULT_ROWS_CTE},
s AS ({sides("(SELECT * FROM result_rows WHERE optional_2 IS NOT NULL)", "optional_2")})
SELECT team, count(*) AS ot_games, count(*) FILTER (WHERE points > opponent_points) AS ot_wins,
       count(*) FILTER (WHERE points < opponent_points) AS ot_losses,
       count(*) FILTER (WHERE optional_2 <> 'OT') AS multi_ot_games
FROM s GROUP BY team"""

SEASON_SCORING_LEADERS_SQL = f"""WITH {CURRENT_ROWS_CTE},
c AS ({with_league("current_rows")}),
pts AS (
  SELECT league_id, season, team, CAST(sum(points) AS BIGINT) AS top_points
  FROM ({sides("c", "league_id, season")}) GROUP BY ALL
),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season
         ORDER BY top_points DESC NULLS LAST, team ASC NULLS LAST) AS n FROM pts) WHERE n = 1
),
home AS (
  SELECT league_id, season, home_team, arena,
         {rate("count(*) FILTER (WHERE home_points > visitor_points)", "count(home_team)")} AS rate
  FROM c GROUP BY ALL
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season
         ORDER BY rate DESC NULLS LAST, home_team ASC NULLS LAST, arena ASC NULLS LAST) AS n FROM home) WHERE n = 1
)
SELECT coalesce(top.league_id, best.league_id) AS league_id, coalesce(top.season, best.season) AS season,
       top.team AS top_team, top.top_points, best.home_team AS best_home_team, best.arena AS best_home_arena,
       best.rate AS best_home_rate
FROM top FULL OUTER JOIN best
  ON top.league_id IS NOT DISTINCT FROM best.league_id AND top.season IS NOT DISTINCT FROM best.season"""

LEAGUE_SCORING_TREND_SQL = f"""WITH {CURRENT_ROWS_CTE},
{RESULT_ROWS_CTE}
SELECT l.league_id, split_part(r.source_file, '/', 2) AS season, count(*) AS games,
       avg(r.home_points + r.visitor_points) AS avg_total_points,
       count(r.optional_2) / count(*) AS overtime_share,
       count(*) FILTER (WHERE r.home_points > r.visitor_points) / count(*) AS home_win_share
FROM result_rows r JOIN leagues l ON l.file_prefix = split_part(r.source_file, '/', 1)
GROUP BY ALL"""

TOP_SCORING_GAMES_SQL = f"""WITH {CURRENT_ROWS_CTE},
{RESULT_ROWS_CTE}
SELECT CAST(row_number() OVER (ORDER BY home_points + visitor_points DESC, date NULLS LAST, home_team NULLS LAST,
         visitor_team NULLS LAST, source_file NULLS LAST, home_points DESC) AS INTEGER) AS game_rank,
       date, home_team, visitor_team, home_points, visitor_points,
       CAST(home_points + visitor_points AS INTEGER) AS total_points, source_file
FROM result_rows
ORDER BY game_rank LIMIT 10"""
