"""Token sequences written to disk in the shuffled order that training reads them.

All sequences are numbered, and a keyed permutation maps each number to a slot. It is a Feistel
network over the next larger power of four; a result beyond the last sequence is permuted again
until it falls inside, so the slots have no gaps and any of them can be computed alone. Every
shard holds the same number of consecutive slots, so a reader finds slot ``n`` in shard
``n / rows`` and can stop and resume anywhere.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.texts import documents
from courtside.llm.tokens import encode, read_ranks
from courtside.runtime import ship_package
from courtside.sources.storage import fresh_folder

VOCABULARY = "byte_bpe_50k.tiktoken"
SEQUENCES = "task long, nth long, doc_ids array<long>, n_tokens long, tokens binary"
ROUNDS = 6


def permuted(numbers: np.ndarray, size: int, key: int, back: bool = False) -> np.ndarray:
    """The slots of ``numbers`` below ``size`` under ``key``; with ``back``, the numbers of slots."""
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [np.uint64((key * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) % 2**64) for r in range(ROUNDS)]

    def mixed(x: np.ndarray, k: np.uint64) -> np.ndarray:
        x = (x ^ k) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(32))) & mask

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in reversed(keys) if back else keys:
            left, right = (right ^ mixed(left, k), left) if back else (right, left ^ mixed(right, k))
        return left << half | right

    out = network(np.asarray(numbers).astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, ranks: bytes, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Each task's documents, every one followed by ``end_id``, as sequences of ``length`` ids.

    ``tokens`` has little-endian 16-bit ids. The last sequence of a task is filled up with ``end_id``;
    ``n_tokens`` counts the ids before that. ``doc_ids`` names the documents with ids in the sequence.
    A null text is an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)
    schema = spark.createDataFrame([], SEQUENCES).toArrow().schema

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, nth = TaskContext.get().partitionId(), 0
        waiting, names, size = [], [], 0

        def sequences(last: bool) -> Iterator[dict]:
            nonlocal nth, waiting, names, size
            ids = np.concatenate([*waiting, np.zeros(0, "<u2")])
            ends = np.cumsum([len(w) for w in waiting])
            count = -(-len(ids) // length) if last else len(ids) // length
            for at in range(0, count * length, length):
                part = ids[at : at + length]
                first, after = np.searchsorted(ends, [at, at + len(part) - 1], "right")
                fill = np.full(length - len(part), end_id, "<u2")
                yield {
                    "task": task, "nth": nth, "doc_ids": [n for n in names[first : after + 1] if n is not None],
                    "n_tokens": len(part), "tokens": np.concatenate([part, fill]).tobytes(),
                }
                nth += 1
            kept = int(np.searchsorted(ends, count * length, "right"))
            waiting, names = waiting[kept:], names[kept:]
            if waiting:
                waiting[0] = waiting[0][len(waiting[0]) - (int(ends[kept]) - count * length) :]
            size = sum(map(len, waiting))

        for part in parts:
            for doc_id, text in zip(part.column("doc_id"), part.column("text")):
                ids = np.append(encode(shared.value, text.as_py() or ""), end_id)
                if ids.max() > 65_535:
                    raise ValueError("the vocabulary has ids that do not fit into 16 bits")
                waiting.append(ids.astype("<u2"))
                names.append(doc_id.as_py())
                size += len(ids)
                if size >= 200 * length:
                    yield pa.RecordBatch.from_pylist(list(sequences(False)), schema)
        if rows := list(sequences(True)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, SEQUENCES)


def rows_per_shard(size: int, most_shards: int = 50_000) -> int:
    """Sequences to a shard: 8192, doubled until ``size`` sequences take at most ``most_shards`` shards."""
    return max(8192, 1 << (max(1, -(-size // most_shards)) - 1).bit_length())


def write_training_order(sequences: DataFrame, path: str, key: int, rows: int | None = None) -> int:
    """Write ``sequences`` to ``path`` by slot, ``rows`` (or :func:`rows_per_shard`) to a shard; returns their number.

    ``sequences`` should be stored, since it is read twice: to count the sequences of each task, which
    gives everyone its number, and to deal them out. Shards are partition folders ``shard=n``.
    """
    counts = {r["task"]: r["count"] for r in sequences.groupBy("task").count().collect()}
    before = dict(zip(sorted(counts), np.cumsum([0, *(counts[t] for t in sorted(counts))]).tolist()))
    size = sum(counts.values())
    rows = rows or rows_per_shard(size)

    @F.pandas_udf("long")
    def slot_of(task: pd.Series, nth: pd.Series) -> pd.Series:
        return pd.Series(permuted(task.map(before).to_numpy(np.int64) + nth.to_numpy(), size, key))

    placed = sequences.withColumn("slot", slot_of("task", "nth")).withColumn("shard", F.expr(f"slot div {rows}"))
    # Each shard is one task's work; no sampling is needed to find the ranges.
    dealt = placed.repartitionById(max(1, -(-size // rows)), F.col("shard").cast("int"))
    ordered = dealt.sortWithinPartitions("shard", "slot").select("slot", "doc_ids", "n_tokens", "tokens", "shard")
    ordered.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return size


def read_training_order(spark: SparkSession, path: str, slot: int = 0, rows: int = 8192) -> DataFrame:
    """The sequences from ``slot`` on, with ``rows`` as written to a shard; shards before it are not opened."""
    schema = "slot long, doc_ids array<long>, n_tokens long, tokens binary, shard long"
    return spark.read.schema(schema).parquet(path).where((F.col("shard") >= slot // rows) & (F.col("slot") >= slot))


def training_order_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Slot, shard, documents and checksum of every training sequence of the documents table."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    stored, shards = fresh_folder(spark, "sequences"), fresh_folder(spark, "training-order")
    token_sequences(documents(spark, tables_dir), ranks).write.option("compression", "zstd").parquet(stored)
    write_training_order(spark.read.parquet(stored), shards, key=20_240_229)
    return read_training_order(spark, shards).select(
        "slot", "shard", "doc_ids", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )
