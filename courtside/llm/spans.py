"""Spans found in texts: ``struct<start:int, kind:int, end:int>``, in code points, end exclusive."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,kind:int,end:int>>"


def span(start: int, kind: int, end: int) -> dict[str, int]:
    return {"start": start, "kind": kind, "end": end}


def overlap_test(spans: Sequence[dict[str, int]]) -> Callable[[int, int], bool]:
    """A function that tells whether a range overlaps one of ``spans``, however many there are."""
    ordered = sorted((s["start"], s["end"]) for s in spans)
    starts, reach = [s for s, _ in ordered], list(accumulate((e for _, e in ordered), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return overlaps


def spans_text(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of every span, by start and then by the order of ``kinds``, comma-joined."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ","
    )


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
