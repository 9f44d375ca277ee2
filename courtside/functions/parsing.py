"""Column expressions that turn the raw text fields of a game file into typed values.

Every function takes and returns a ``Column`` built from Spark's own SQL functions,
so the work stays inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names as they appear in the game files' date field.
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

# A game date is written as "<weekday> <Mon> <day> <year>", e.g. "Tue Oct 19 2021".
# The weekday word is ignored; the day may be one or two digits; single spaces only.
_DATE_SHAPE = (
    r"^\S+ ((?:" + "|".join(MONTH_ABBREVIATIONS) + r") [0-9]{1,2} [0-9]{4})\z"
)

# A start time is a 12-hour clock "h:mm" followed by "a" or "p", e.g. "7:30p", "11:00a".
_START_SHAPE = r"^(1[0-2]|[1-9]):[0-5][0-9][ap]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_game_date(text: Column | str) -> Column:
    """Calendar date denoted by a game-file date text, or null.

    The weekday is dropped before parsing, so a wrong weekday name does not matter.
    Impossible dates (``Feb 30``), blank text and any other shape give null instead of
    failing the job, whatever the ANSI setting.
    """
    month_day_year = F.regexp_extract(_col(text), _DATE_SHAPE, 1)
    return F.try_to_date(month_day_year, "MMM d yyyy")


def parse_start_seconds(text: Column | str) -> Column:
    """Seconds since midnight of a ``h:mm[a|p]`` start time, or null for any other text.

    ``12:xxa`` is just after midnight and ``12:xxp`` is noon. The value is pure
    arithmetic on the text, so it does not depend on the session time zone.
    """
    t = _col(text)
    # One regular expression validates the shape; the fields are then plain slices.
    hour12 = F.substring_index(t, ":", 1).try_cast("int")
    minute = F.substring(t, -3, 2).try_cast("int")
    is_pm = F.substring(t, -1, 1) == F.lit("p")
    hour24 = (hour12 % 12) + F.when(is_pm, 12).otherwise(0)
    return F.when(t.rlike(_START_SHAPE), (hour24 * 3600 + minute * 60).cast("int"))


def folded_name(name: Column | str) -> Column:
    """A name without outer white space and with case folded, to match it with other spellings.

    Upper-casing first brings letters together that differ only in lower case, such as ß and ss, or ſ and s.
    The dotless ı is no form of i, so a private character takes its place meanwhile.
    """
    trimmed = F.regexp_replace(_col(name), r"(?U)^\s+|\s+\z", "")
    raised = F.replace(F.upper(F.translate(trimmed, "ı", "\ue000")), F.lit("ẞ"), F.lit("SS"))
    return F.translate(F.lower(raised), "ς\ue000", "σı")


def league_file_prefix(source_file: Column | str) -> Column:
    """The league folder of a delivered file path ``<prefix>/<season>/<month>.csv``."""
    return F.split_part(_col(source_file), F.lit("/"), F.lit(1))


def league_season(source_file: Column | str) -> Column:
    """The league and season folders of a delivered file path: its text before the second slash."""
    return F.substring_index(_col(source_file), "/", 2)


def file_season(source_file: Column | str) -> Column:
    """The season folder (``1995-96``) of a delivered file path."""
    return F.split_part(_col(source_file), F.lit("/"), F.lit(2))


def file_month_name(source_file: Column | str) -> Column:
    """The month name of a delivered file, e.g. ``january`` for ``.../january.csv``."""
    last = F.split_part(_col(source_file), F.lit("/"), F.lit(3))
    return F.lower(F.regexp_replace(last, r"\.[^.]*$", ""))
