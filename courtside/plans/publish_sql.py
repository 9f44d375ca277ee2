"""Reference SQL (DuckDB) for the published report job."""

from courtside.plans import attendance_sql, schedule_sql, scoring_sql

_REPORT_SQL = (
    ("highest_team_score", scoring_sql.HIGHEST_TEAM_SCORE_SQL),
    ("highest_home_team_score", scoring_sql.HIGHEST_HOME_TEAM_SCORE_SQL),
    ("highest_visitor_team_score", scoring_sql.HIGHEST_VISITOR_TEAM_SCORE_SQL),
    ("best_home_win_rate", scoring_sql.BEST_HOME_WIN_RATE_SQL),
    ("best_visitor_win_rate", scoring_sql.BEST_VISITOR_WIN_RATE_SQL),
    ("team_rank", scoring_sql.TEAM_RANK_SQL),
    ("avg_start_time_per_home_team", attendance_sql.AVG_START_TIME_PER_HOME_TEAM_SQL),
    ("stadium_with_most_attendees", attendance_sql.STADIUM_WITH_MOST_ATTENDEES_SQL),
    ("team_rank_by_attendees", attendance_sql.TEAM_RANK_BY_ATTENDEES_SQL),
    ("arena_rank_by_attendees", attendance_sql.ARENA_RANK_BY_ATTENDEES_SQL),
    ("team_with_toughest_schedule", schedule_sql.TEAM_WITH_TOUGHEST_SCHEDULE_SQL),
    ("team_rank_by_toughest_schedule", schedule_sql.TEAM_RANK_BY_TOUGHEST_SCHEDULE_SQL),
)

# Rows each published report folder must hold: the row count of each report.
RUN_ALL_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS rows_written" for name, sql in _REPORT_SQL
)

WRITE_REPORT_CSV_SQL = f"""SELECT team, CAST(total_attendees AS VARCHAR) AS total_attendees
FROM ({attendance_sql.TEAM_RANK_BY_ATTENDEES_SQL})"""
