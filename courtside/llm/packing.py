"""Packing tokenized documents into training windows by multiway differencing.

Pieces of documents are shared out to windows by the Karmarkar-Karp method. It starts with one
partial partition for each piece and keeps merging the two that are the most uneven, laying the
fullest windows of one on the emptiest of the other, until one partition with near-equal
windows is left. If a window exceeds the capacity, the number of windows rises. Each task
packs the documents that it reads, a bounded group at a time, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.texts import column, documents
from courtside.llm.tokens import encode, read_ranks
from courtside.runtime import ship_package

VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def difference(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Share out ``sizes`` over ``windows``; returns each one's window and the fullest load."""
    owner = np.arange(len(sizes))
    heap = []
    for i, size in enumerate(sizes.tolist()):
        loads, first = np.zeros(windows, np.int64), np.full(windows, -1)
        loads[0], first[0] = size, i
        heap.append((-size, i, loads, first))
    heapq.heapify(heap)
    for turn in range(len(sizes), 2 * len(sizes) - 1):
        _, _, loads, first = heapq.heappop(heap)
        _, _, other, joined = heapq.heappop(heap)
        loads, joined = loads + other[::-1], joined[::-1]
        # Where two windows meet, the pieces of the second follow the first piece of the other.
        both = (first >= 0) & (joined >= 0)
        owner[joined[both]] = first[both]
        first = np.where(first >= 0, first, joined)
        order = np.argsort(-loads, kind="stable")
        loads, first = loads[order], first[order]
        heapq.heappush(heap, (int(loads[-1] - loads[0]), turn, loads, first))
    while (owner[owner] != owner).any():
        owner = owner[owner]
    return np.unique(owner, return_inverse=True)[1], int(heap[0][2].max())


def share_out(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, with as few windows as differencing can fill."""
    windows = -int(-sizes.sum() // capacity)
    while True:
        found, fullest = difference(sizes, windows)
        if fullest <= capacity:
            return found
        windows += 1


@dataclass
class Piece:
    row: pa.RecordBatch
    start: int
    tokens: np.ndarray
    doc_tokens: int


class Packer:
    """Packs the pieces of one task; ``group`` of them are shared out at a time."""

    def __init__(self, task: int, capacity: int, longest: int, group: int):
        self.next_id, self.capacity, self.longest, self.group = task << 32, capacity, longest, group
        self.waiting: list[Piece] = []

    def add(self, row: pa.RecordBatch, ids: np.ndarray) -> Iterator[tuple[Piece, int, int]]:
        """Cut a document; yields ``(piece, sequence, offset)`` of the pieces that are placed."""
        whole = len(ids) // self.capacity * self.capacity
        for at in range(0, whole, self.capacity):
            yield Piece(row, at, ids[at : at + self.capacity], len(ids)), self.next_id, 0
            self.next_id += 1
        self.waiting += [
            Piece(row, at, ids[at : min(at + self.longest, len(ids))], len(ids))
            for at in range(whole, len(ids), self.longest)
        ]
        # A second group stays behind, so that the last one of a task is never a small one.
        while len(self.waiting) >= 2 * self.group:
            yield from self.place(self.group)

    def place(self, count: int) -> Iterator[tuple[Piece, int, int]]:
        pieces, self.waiting = self.waiting[:count], self.waiting[count:]
        if pieces:
            windows = share_out(np.array([len(p.tokens) for p in pieces]), self.capacity)
            filled = np.zeros(windows.max() + 1, np.int64)
            for piece, window in zip(pieces, windows.tolist()):
                yield piece, self.next_id + window, int(filled[window])
                filled[window] += len(piece.tokens)
            self.next_id += len(filled)


def pack_documents(
    docs: DataFrame,
    ranks: bytes,
    end_id: int = 1,
    capacity: int = 2048,
    longest: int = 512,
    group: int = 600,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """One row for each piece of a document: ``keep``, then the ``PIECES`` columns.

    Every document ends with ``end_id``; a null text is an empty one. ``tokens`` has the piece's ids
    as little-endian 32-bit numbers, ``start`` the document's ids before it, and ``offset`` its place
    in the sequence. What a document has beyond whole windows is cut into pieces of ``longest`` ids at
    most. Repeated rows are packed each on their own. Sequence ids are unique, not consecutive.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)
    names = [f"keep_{i}" for i in range(len(keep))]
    kept = docs.select(*[column(c).alias(n) for c, n in zip(keep, names)], F.col("text").alias("whole_text"))
    added = spark.createDataFrame([], PIECES).toArrow().schema

    def batch_of(placed: list[tuple[Piece, int, int]]) -> pa.RecordBatch:
        rows = pa.Table.from_batches([p.row for p, _, _ in placed]).combine_chunks()
        columns = [
            [p.start for p, _, _ in placed], [len(p.tokens) for p, _, _ in placed],
            [p.tokens.tobytes() for p, _, _ in placed], [p.doc_tokens for p, _, _ in placed],
            [sequence for _, sequence, _ in placed], [offset for _, _, offset in placed],
        ]
        arrays = [pa.array(c, f.type) for c, f in zip(columns, added)]
        own = [rows.column(n).combine_chunks() for n in names]
        own = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in own]
        return pa.RecordBatch.from_arrays([*own, *arrays], [*names, *added.names])

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId(), capacity, longest, group)
        placed: list[tuple[Piece, int, int]] = []
        for part in parts:
            rows = part.select(names)
            for i, text in enumerate(part.column("whole_text")):
                ids = np.append(encode(shared.value, text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for one in packer.add(rows.slice(i, 1), ids):
                    placed.append(one)
                    if len(placed) >= 1000:
                        yield batch_of(placed)
                        placed = []
        placed += packer.place(len(packer.waiting))
        if placed:
            yield batch_of(placed)

    fields = [*kept.drop("whole_text").schema.fields, *spark.createDataFrame([], PIECES).schema.fields]
    return kept.mapInArrow(pack, T.StructType(fields)).withColumnsRenamed(dict(zip(names, keep)))


def packed_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pack_documents(documents(spark, tables_dir), ranks).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The packed pieces of all rows, with their token ids."""
    return pack_documents(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
