"""Column expressions for the measures the reports print: rates, clock text, months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: Column, denominator: Column) -> Column:
    """Exact integer quotient (truncated) of two exact numbers, as a long."""
    return F.call_function("div", numerator, denominator)


def ratio_half_up(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals of the exact fraction.

    Rounding a double quotient can land on the wrong side of a tie (57/800 is
    0.07125 exactly but 0.071249... as a double), so the rounding is done in exact
    decimal arithmetic: ``floor((2 * 10^p * n + d) / (2 * d)) / 10^p``.
    Null when the denominator is zero or null. Inputs are non-negative counts.
    """
    scale = 10 ** places
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    scaled = int_div(n * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(d > 0, scaled / F.lit(float(scale)))


def mean_seconds_floor(seconds_sum: Column, seconds_count: Column) -> Column:
    """Mean of second counts rounded half up to 4 decimals, then floored to whole seconds."""
    s = seconds_sum.cast("decimal(38,0)")
    c = seconds_count.cast("decimal(38,0)")
    ten_thousandths = int_div(s * F.lit(20000) + c, c * F.lit(2))
    return F.when(c > 0, int_div(ten_thousandths, F.lit(10000)))


def clock_text(seconds: Column | str) -> Column:
    """Seconds since midnight as 12-hour clock text: ``7:05 PM``, ``12:00 PM`` (noon).

    Built from integer arithmetic, so it never depends on the session time zone.
    """
    s = _col(seconds).cast("long")
    hour24 = int_div(s, F.lit(3600)) % 24
    minute = int_div(s % 3600, F.lit(60))
    hour12 = ((hour24 + 11) % 12) + 1
    meridiem = F.when(hour24 < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.when(s.isNotNull(), F.format_string("%d:%02d %s", hour12, minute, meridiem))


def mean_clock(seconds: Column | str) -> Column:
    """Aggregate: mean start time of a group as clock text (nulls skipped, null if none).

    For large inputs prefer :func:`with_mean_clock`, which evaluates the parsed value
    and the mean once each instead of inlining them into one large expression.
    """
    s = _col(seconds)
    return clock_text(mean_seconds_floor(F.sum(s.cast("long")), F.count(s)))


def seconds_sum_and_count(seconds: Column | str, prefix: str) -> list[Column]:
    """The two partial measures behind a mean clock: ``<prefix>_sum`` and ``<prefix>_n``."""
    s = _col(seconds)
    return [F.sum(s.cast("long")).alias(f"{prefix}_sum"), F.count(s).alias(f"{prefix}_n")]


def with_mean_clock(aggregated: DataFrame, prefix: str, name: str) -> DataFrame:
    """Replaces ``<prefix>_sum``/``<prefix>_n`` of an aggregate by the mean clock text ``name``.

    The mean is computed in its own projection, so the clock formatting reads it as a
    column rather than repeating the decimal arithmetic in every field.
    """
    mean_col = f"{prefix}_mean"
    with_mean = aggregated.withColumn(
        mean_col, mean_seconds_floor(F.col(f"{prefix}_sum"), F.col(f"{prefix}_n"))
    ).drop(f"{prefix}_sum", f"{prefix}_n")
    return with_mean.withColumn(name, clock_text(mean_col)).drop(mean_col)


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")
