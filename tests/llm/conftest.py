"""A documents table with every odd row an operator must cope with."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_0 string, score double, shard long, masked string, `a.b` int"


@pytest.fixture
def odd_docs(spark):
    """Nulls, empty, blank and very long texts, repeated rows, and columns named like the operators' own."""
    long_text = "many plain words follow one another here " * 20_000
    rows = [
        (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 4), (4, "12 !!", None, "b", 5),
        (5, "one two three", "en", None, 13), (5, "one two three", "en", None, 13), (6, long_text, "en", "a", len(long_text)),
        (None, "the row has no id but a text", "en", "b", 28),
    ]
    return spark.createDataFrame([(*r, "x", 0.5, 9, "y", 1) for r in rows], SCHEMA).repartition(3)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
