"""Finding benchmark passages in documents by winnowed word fingerprints.

A benchmark item leaks into a document when any ten consecutive words of it occur there. Both
sides are fingerprinted alike: of every six consecutive five-word hashes, the smallest is kept.
Six five-word runs span exactly ten words, so each shared ten-word window has at least one
fingerprint in common. Every common fingerprint is then extended word by word, which settles
exactly which windows are shared. Items under ten words are one window as a whole; for these,
every run of their length is compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.texts import documents, filter_texts, map_texts, numbered_columns
from courtside.sources.storage import fresh_folder
from courtside.sources.tables import read_table

PASSAGES = "n_words long, hit_words array<int>, items array<string>"
WINDOW = 10
GRAM = 5
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
# A larger benchmark is joined instead of being indexed in memory.
INDEX_CHARS = 16_000_000
RUNS = "n_words long, runs array<struct<size int, gram long, at int, near binary>>"
# All words that a window around a fingerprint can have, counted from the fingerprint's first.
AROUND = np.arange(GRAM - WINDOW, WINDOW)
BITMAP_BITS = 2**27
# Digits, lower-cased letters and all of UTF-8 beyond ASCII stay; the rest separates words.
_WORDS = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_WORDS).split()


def run_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` word numbers; ``NEVER`` if one is negative."""
    n = max(0, len(ids) - size + 1)
    hashed, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(size):
        part = ids[i : i + n]
        hashed = (hashed ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
        known &= part >= 0
    return np.where(known, np.minimum(hashed, NEVER - np.uint64(1)), NEVER)


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that are the smallest of some ``WINDOW - GRAM + 1`` in a row."""
    width = WINDOW - GRAM + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view
    least = views(hashes, width).min(axis=1)
    # A position is kept if the largest of the minima around it is its own hash.
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero((views(around, width).max(axis=1) == hashes) & (hashes != NEVER))


class BenchmarkIndex:
    """Fingerprints of benchmark items, with the items' words to extend a hit.

    Items with equal words share one entry; one without an id counts, but is not listed. ``ids`` holds the words of all entries as numbers,
    each entry between ten fillers that equal no word.
    """

    def __init__(self, item_ids: list[str | None], texts: list[str]):
        entries: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in zip(item_ids, texts):
            if words := tuple(words_of(text)):
                entries.setdefault(words, set()).update([] if item is None else [item])
        self.number: dict[bytes, int] = {}
        self.items = [sorted(x) for x in entries.values()]
        parts = [np.full(WINDOW, -2, np.int64)]
        starts, at = [], WINDOW
        for words in entries:
            parts += [
                np.array([self.number.setdefault(w, len(self.number)) for w in words]), np.full(WINDOW, -2, np.int64)
            ]
            starts.append(at)
            at += len(words) + WINDOW
        self.ids = np.concatenate(parts)
        self.starts = np.array(starts, np.int64)
        sizes = np.array([len(w) for w in entries], np.int64)
        hashes = run_hashes(self.ids, GRAM)
        # By window size: sorted hashes, and the position in ids that each one has.
        self.tables = {WINDOW: self._table(hashes, winnow(hashes))} if (sizes >= WINDOW).any() else {}
        for size in np.unique(sizes[sizes < WINDOW]):
            self.tables[int(size)] = self._table(run_hashes(self.ids, size), self.starts[sizes == size])

    @staticmethod
    def _table(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(hashes[at], kind="stable")
        return hashes[at][order], at[order]

    def shared_windows(self, ids: np.ndarray):
        """``(first word, size, entry)`` arrays for every item window that occurs in ``ids``."""
        padded = np.concatenate([np.full(WINDOW, -1), ids, np.full(WINDOW, -1)])
        for size, (known, where) in self.tables.items():
            hashes = run_hashes(padded, GRAM if size == WINDOW else size)
            at = winnow(hashes) if size == WINDOW else np.flatnonzero(hashes != NEVER)
            low, high = np.searchsorted(known, hashes[at]), np.searchsorted(known, hashes[at], "right")
            at, low, count = at[high > low], low[high > low], (high - low)[high > low]
            # A phrase that many items share is extended for a bounded number of pairs at a time.
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(count) // 100_000)) + 1):
                pairs = np.repeat(part, count[part])
                if not len(pairs):
                    continue
                nth = np.arange(len(pairs)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
                doc, item = at[pairs], where[low[pairs] + nth]
                before = WINDOW - GRAM if size == WINDOW else 0
                span = np.arange(-before, size)[:, None]
                same = padded[doc + span] == self.ids[item + span]
                for first in range(before + 1):
                    whole = same[first : first + size].all(axis=0)
                    entry = np.searchsorted(self.starts, item[whole], "right") - 1
                    yield doc[whole] - before + first - WINDOW, size, entry

    def scan(self, texts: list[str]) -> dict[str, list]:
        """Number of words of each text, its words in shared windows, and the items they are from."""
        words = [words_of(t) for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        # One filler after each text keeps windows from running into the next.
        ids = np.full(int(sizes.sum()) + len(texts), -1, np.int64)
        for at, own in zip(starts, words):
            ids[at : at + len(own)] = np.fromiter(map(self.number.get, own, repeat(-1)), np.int64, len(own))
        edges = np.zeros(len(ids) + 1, np.int64)
        found: list[set[str]] = [set() for _ in texts]
        for first, size, entry in self.shared_windows(ids):
            np.add.at(edges, first, 1)
            np.add.at(edges, first + size, -1)
            owner = np.searchsorted(starts, first, "right") - 1
            for text, one in np.unique(np.stack([owner, entry], axis=1), axis=0):
                found[text].update(self.items[one])
        hit = np.cumsum(edges)[:-1] > 0
        return {
            "n_words": sizes,
            "hit_words": [np.flatnonzero(hit[a : a + n]) for a, n in zip(starts, sizes)],
            "items": [sorted(x) for x in found],
        }


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")


def benchmark_index(benchmark: DataFrame, most_chars: int) -> BenchmarkIndex | None:
    """An index over the items with a text, or none if these have over ``most_chars`` characters."""
    items = benchmark_items(benchmark)
    if (items.agg(F.sum(F.length("text"))).first()[0] or 0) > most_chars:
        return None
    found = items.toPandas()
    # A missing id may come as NaN.
    return BenchmarkIndex([i if isinstance(i, str) else None for i in found["item_id"]], list(found["text"]))


def marked_runs(texts: list[str], sizes: list[int] | None = None, known: np.ndarray | None = None) -> dict[str, list]:
    """The number of words of each text, and its fingerprints with the words around them (``RUNS``).

    ``sizes`` has the window sizes to look for; without it, each text is a benchmark item and has one size.
    ``known`` is a bitmap of hashes; fingerprints that it lacks are left out.
    """
    counts, runs = [], []
    for text in texts:
        words = words_of(text)
        ids = np.full(len(words) + 2 * WINDOW, -1, np.int64)
        ids[WINDOW:-WINDOW] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) >> np.uint64(1)
        own = []
        for size in sizes or {min(len(words), WINDOW)} - {0}:
            hashes = run_hashes(ids, GRAM if size == WINDOW else size)
            at = winnow(hashes) if size == WINDOW else np.flatnonzero(hashes != NEVER)
            if known is not None:
                bit = hashes[at] & np.uint64(BITMAP_BITS - 1)
                at = at[known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0]
            near = ids[at[:, None] + AROUND]
            own += [
                {"size": size, "gram": gram, "at": first, "near": context.tobytes()}
                for gram, first, context in zip(hashes[at].view(np.int64).tolist(), (at - WINDOW).tolist(), near)
            ]
        counts.append(len(words))
        runs.append(own)
    return {"n_words": counts, "runs": runs}


def extend_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``row, first, size, item_id`` for every item window that a joined pair of fingerprints lies in."""
    for frame in frames:
        near, other = (
            np.frombuffer(b"".join(frame[c]), np.int64).reshape(-1, len(AROUND)) for c in ("near", "item_near")
        )
        same, size = (near == other) & (near >= 0), frame["size"].to_numpy()
        for before in range(WINDOW - GRAM + 1):
            start = WINDOW - GRAM - before
            # A short item is one window, which starts at its fingerprint.
            for width in np.unique(size) if before == 0 else [WINDOW]:
                whole = (size == width) & same[:, start : start + width].all(axis=1)
                found = frame.loc[whole, ["row", "at", "size", "item_id"]]
                yield found.assign(at=found["at"] - before).rename(columns={"at": "first"})


def joined_windows(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    """Shared windows for a benchmark of any size, by a join of both sides' fingerprints.

    Returns the stored documents, each with a ``row`` number, ``n_words`` and the ``keep`` columns under
    numbered names; the windows ``row, first, size, item_id``; and the names' originals. A bitmap of
    fixed size spares the documents' fingerprints that no item has from the shuffle.
    """
    spark = docs.sparkSession
    items_path, docs_path = fresh_folder(spark, "benchmark-runs"), fresh_folder(spark, "document-runs")
    runs = map_texts(benchmark_items(benchmark), marked_runs, RUNS, ("item_id",)).select("item_id", F.inline("runs"))
    # Repetitive items have the same surroundings many times.
    runs.select("item_id", "size", "gram", F.col("near").alias("item_near")).distinct().write.parquet(items_path)
    items = spark.read.parquet(items_path)
    sizes = [r["size"] for r in items.select("size").distinct().collect()]
    bit = F.col("gram").bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1
    parts = items.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    known = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part in parts.toLocalIterator():
        own = np.frombuffer(part["bits"], np.uint8)
        known[(part["part"] - 1) * len(own) :][: len(own)] = own
    shared = spark.sparkContext.broadcast(known)
    marked, names = numbered_columns(docs, lambda texts: marked_runs(texts, sizes or [WINDOW], shared.value), RUNS, keep)
    marked.withColumn("row", F.monotonically_increasing_id()).write.parquet(docs_path)
    rows = spark.read.parquet(docs_path)
    pairs = rows.select("row", F.inline("runs")).join(items, ["size", "gram"])
    windows = pairs.select("row", "at", "size", "near", "item_near", "item_id").mapInPandas(
        extend_runs, "row long, first int, size int, item_id string"
    )
    return rows.drop("runs"), windows, names


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, most_chars: int = INDEX_CHARS) -> DataFrame:
    """``doc_id, n_words, hit_words, items`` for every row of ``docs``.

    ``hit_words`` has the numbers of the words inside shared windows, ``items`` the sorted ids (as
    text) of the items that share one. A null text has no words. Repeated rows all come out.
    A benchmark of up to ``most_chars`` characters is looked up in memory, in one scan without a
    shuffle. A larger one is joined by its fingerprints, with the same result.
    """
    index = benchmark_index(benchmark, most_chars)
    if index:
        shared = docs.sparkSession.sparkContext.broadcast(index)
        return map_texts(docs, lambda texts: shared.value.scan(texts), PASSAGES)
    rows, windows, names = joined_windows(docs, benchmark, ["doc_id"])
    words = F.collect_set(F.sequence("first", F.col("first") + F.col("size") - 1))
    found = windows.groupBy("row").agg(
        F.array_sort(F.array_distinct(F.flatten(words))).alias("hit_words"), F.array_sort(F.collect_set("item_id")).alias("items")
    )
    return rows.join(found, "row", "left").select(
        *[F.col(n).alias(c) for n, c in names.items()],
        "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of every document that also stands in the benchmark, and a digest of the items."""
    found = find_benchmark_passages(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str, most_chars: int = INDEX_CHARS) -> DataFrame:
    """The rows that share no window with the benchmark, unchanged."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    index = benchmark_index(benchmark, most_chars)
    if index:
        shared = spark.sparkContext.broadcast(index)
        return filter_texts(docs, lambda texts: shared.value.scan(texts), PASSAGES, "size(hit_words) = 0")
    rows, windows, names = joined_windows(docs, benchmark, docs.columns)
    return rows.join(windows, "row", "left_anti").select(*[F.col(n).alias(c) for n, c in names.items()])
