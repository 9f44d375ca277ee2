"""Reference SQL (DuckDB) for the reports over the history of deliveries and for the games fact table."""

from courtside.plans import scoring_sql
from courtside.plans.duckdb_expr import CURRENT_ROWS_CTE, game_date, start_seconds

_FIELDS = (
    "date, start_time, visitor_team, visitor_points, home_team, home_points, optional_1, optional_2, attendees, arena, notes"
)

SCORING_HISTORY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {team} AS team, {arena} AS arena, CAST({result} AS DOUBLE) AS result FROM ({sql})"
    for name, team, arena, result, sql in (
        ("highest_team_score", "team", "NULL", "total_score", scoring_sql.HIGHEST_TEAM_SCORE_SQL),
        ("highest_home_team_score", "team", "arena", "total_score", scoring_sql.HIGHEST_HOME_TEAM_SCORE_SQL),
        ("highest_visitor_team_score", "team", "NULL", "total_score", scoring_sql.HIGHEST_VISITOR_TEAM_SCORE_SQL),
        ("best_home_win_rate", "home_team", "arena", "win_rate", scoring_sql.BEST_HOME_WIN_RATE_SQL),
        ("best_visitor_win_rate", "visitor_team", "NULL", "win_rate", scoring_sql.BEST_VISITOR_WIN_RATE_SQL),
        ("team_rank", '"Most scored home team"', '"Home arena"', '"Scores at home stadium"', scoring_sql.TEAM_RANK_SQL),
    )
)

GAME_ROW_HISTORY_SQL = f"""WITH deliveries AS (
  SELECT *, row_number() OVER w AS nth, lead(loaded_at) OVER w AS next_at
  FROM (SELECT DISTINCT source_file, loaded_at FROM raw_games) WINDOW w AS (PARTITION BY source_file ORDER BY loaded_at)
), held AS (
  SELECT *, nth - row_number() OVER (PARTITION BY source_file, {_FIELDS} ORDER BY nth) AS run
  FROM (SELECT DISTINCT * FROM raw_games) JOIN deliveries USING (source_file, loaded_at)
)
SELECT {_FIELDS}, source_file, min(loaded_at) AS valid_from, arg_max(struct_pack(t := next_at), nth).t AS valid_to
FROM held GROUP BY {_FIELDS}, source_file, run"""

_FOLDED_TEAMS = "SELECT lower(trim(team_name)) AS folded, min(team_id) AS id FROM teams GROUP BY 1"

GAMES_FACT_TABLE_SQL = f"""WITH {CURRENT_ROWS_CTE}, team_fold AS ({_FOLDED_TEAMS}),
venue_fold AS (SELECT lower(trim(arena)) AS folded, min(arena) AS arena FROM venues GROUP BY 1)
SELECT r.source_file, l.league_id, s.season_id, {game_date('r.date')} AS game_date, {start_seconds('r.start_time')} AS start_seconds,
       coalesce(v.team_id, vf.id) AS visitor_team_id, r.visitor_points, coalesce(h.team_id, hf.id) AS home_team_id, r.home_points,
       r.attendees, coalesce(a.arena, af.arena) AS venue
FROM current_rows r
LEFT JOIN leagues l ON l.file_prefix = split_part(r.source_file, '/', 1)
LEFT JOIN seasons s ON s.league_id = l.league_id AND s.season = split_part(r.source_file, '/', 2)
LEFT JOIN teams v ON v.team_name = r.visitor_team LEFT JOIN team_fold vf ON vf.folded = lower(trim(r.visitor_team))
LEFT JOIN teams h ON h.team_name = r.home_team LEFT JOIN team_fold hf ON hf.folded = lower(trim(r.home_team))
LEFT JOIN venues a ON a.arena = r.arena LEFT JOIN venue_fold af ON af.folded = lower(trim(r.arena))"""
