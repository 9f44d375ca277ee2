"""SQL fragments (DuckDB dialect) shared by the reference SQL of the reports.

The reference SQL restates each report's definition in another engine, independently of
the Spark code: the tests run both over the same tables and compare the results.
"""

from __future__ import annotations

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def game_date(col: str) -> str:
    """Date of a ``Tue Oct 19 2021`` text; null for any other shape or an impossible date."""
    return (
        f"try_strptime(regexp_extract({col}, '^\\S+ (({_MONTHS}) [0-9]{{1,2}} [0-9]{{4}})$', 1), "
        f"'%b %d %Y')::DATE"
    )


def start_seconds(col: str) -> str:
    """Seconds since midnight of an ``h:mm`` + ``a``/``p`` text; null otherwise."""
    return (
        f"CASE WHEN regexp_full_match({col}, '(1[0-2]|[1-9]):([0-5][0-9])([ap])') THEN "
        f"((CAST(regexp_extract({col}, '^([0-9]+):', 1) AS INTEGER) % 12) "
        f"+ CASE WHEN right({col}, 1) = 'p' THEN 12 ELSE 0 END) * 3600 "
        f"+ CAST(regexp_extract({col}, ':([0-9]{{2}})', 1) AS INTEGER) * 60 END"
    )


def clock(sec: str) -> str:
    """Seconds since midnight as ``h:mm AM``/``h:mm PM`` text."""
    return (
        f"CASE WHEN {sec} IS NOT NULL THEN printf('%d:%02d %s', "
        f"((({sec}) // 3600) % 24 + 11) % 12 + 1, (({sec}) % 3600) // 60, "
        f"CASE WHEN (({sec}) // 3600) % 24 < 12 THEN 'AM' ELSE 'PM' END) END"
    )


def mean_clock(col: str) -> str:
    """Aggregate: mean of seconds rounded half up to 4 decimals, floored, as clock text."""
    s, c = f"sum({col})::HUGEINT", f"count({col})::HUGEINT"
    return clock(f"CASE WHEN {c} > 0 THEN ((20000 * {s} + {c}) // (2 * {c})) // 10000 END")


def rate(wins: str, games: str) -> str:
    """``wins / games`` rounded half up to 4 decimals of the exact fraction; null for no games."""
    w, g = f"({wins})::HUGEINT", f"({games})::HUGEINT"
    return f"CASE WHEN {g} > 0 THEN ((20000 * {w} + {g}) // (2 * {g}))::DOUBLE / 10000 END"


# Each source file's latest delivery, exact repeats collapsed.
CURRENT_ROWS_CTE = """current_rows AS (
  SELECT DISTINCT r.* FROM raw_games r
  JOIN (SELECT source_file, max(loaded_at) AS loaded_at FROM raw_games GROUP BY source_file) l
    USING (source_file, loaded_at)
)"""

RESULT_ROWS_CTE = """result_rows AS (
  SELECT * FROM current_rows
  WHERE visitor_team IS NOT NULL AND home_team IS NOT NULL
    AND visitor_points IS NOT NULL AND home_points IS NOT NULL
)"""


def with_league(table: str) -> str:
    """Rows of ``table`` with the ``league_id`` and ``season`` of their file path."""
    return (
        f"SELECT t.*, l.league_id, split_part(t.source_file, '/', 2) AS season "
        f"FROM {table} t LEFT JOIN leagues l ON l.file_prefix = split_part(t.source_file, '/', 1)"
    )


def regular_cte(source: str = "result_rows") -> str:
    """``regular`` CTE: rows of ``source`` inside their league season's regular season."""
    return f"""regular AS (
  SELECT x.*, {game_date('x.date')} AS game_date FROM ({with_league(source)}) x
  JOIN seasons s ON s.league_id = x.league_id AND s.season = x.season
  WHERE {game_date('x.date')} BETWEEN s.regular_start AND s.regular_end
)"""


def sides(source: str, extra: str = "") -> str:
    """Both sides of each row of ``source`` as team/points/opponent/opponent_points rows."""
    e = f", {extra}" if extra else ""
    return (
        f"SELECT 'visitor' AS side, visitor_team AS team, visitor_points AS points, "
        f"home_team AS opponent, home_points AS opponent_points{e} FROM {source} "
        f"UNION ALL SELECT 'home', home_team, home_points, visitor_team, visitor_points{e} FROM {source}"
    )
