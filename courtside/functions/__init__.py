"""Scalar column expressions: parsing of raw text fields and formatting of measures."""

from courtside.functions.measures import (
    clock_text,
    int_div,
    mean_clock,
    mean_seconds_floor,
    month_start,
    ratio_half_up,
    seconds_sum_and_count,
    with_mean_clock,
)
from courtside.functions.parsing import (
    MONTH_ABBREVIATIONS,
    file_month_name,
    file_season,
    folded_name,
    league_file_prefix,
    league_season,
    parse_game_date,
    parse_start_seconds,
)

__all__ = [
    "MONTH_ABBREVIATIONS",
    "clock_text",
    "file_month_name",
    "file_season",
    "folded_name",
    "int_div",
    "league_file_prefix",
    "league_season",
    "mean_clock",
    "mean_seconds_floor",
    "month_start",
    "parse_game_date",
    "parse_start_seconds",
    "ratio_half_up",
    "seconds_sum_and_count",
    "with_mean_clock",
]
