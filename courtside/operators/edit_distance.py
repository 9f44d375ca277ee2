"""A join of texts that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(text: Column, length: Column, part: int, parts: int, shift: Column) -> Column:
    """Where part ``part`` of a text of ``length`` characters lies, cut from ``text`` ``shift`` characters further on."""
    begin, end = (F.floor(length * i / parts).cast("int") for i in (part, part + 1))
    inside = (begin + shift >= 0) & (end + shift <= F.char_length(text))
    key = F.struct(length.alias("length"), F.lit(part).alias("part"), F.substr(text, begin + shift + 1, end - begin).alias("piece"))
    return F.when(inside, key)


def texts_within_edits(typed: DataFrame, known: DataFrame, limit: int = 2) -> DataFrame:
    """``typed, known, edits`` for all pairs that at most ``limit`` insertions, deletions or replacements turn into each other.

    ``typed`` and ``known`` have one column each, of those names; nulls match nothing. A known text is cut into one piece
    more than there may be edits, so one piece stays whole and lies at most ``limit`` characters off. Texts meet
    by an equal piece, and only these pairs are compared.
    """
    length = F.char_length("known")
    pieces = F.array(*[_piece(F.col("known"), length, i, limit + 1, F.lit(0)) for i in range(limit + 1)])
    indexed = known.where("known is not null").distinct().select("known", F.inline(pieces))

    length = F.char_length("typed")
    near = F.sequence(F.greatest(length - limit, F.lit(0)), length + limit)
    sought = F.flatten(F.transform(near, lambda n: F.array(*[
        _piece(F.col("typed"), n, i, limit + 1, F.lit(shift)) for i in range(limit + 1) for shift in range(-limit, limit + 1)
    ])))
    looking = typed.where("typed is not null").distinct().select(
        "typed", F.inline(F.array_distinct(F.array_compact(sought)))
    )
    met = looking.join(indexed, ["length", "part", "piece"])
    edits = F.levenshtein("typed", "known", limit)
    return met.select("typed", "known", edits.alias("edits")).where("edits >= 0").distinct()
