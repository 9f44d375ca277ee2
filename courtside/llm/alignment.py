"""Which tokens of two tokenizers stand for the same text, from their links in a whole corpus.

Both tokenizers cut a text at some common places. The tokens between two of these are linked, each
with each. Every linked pair of ids has an inverted list: compressed bitmaps over the documents of a
chunk of the corpus. One plane tells which documents hold the pair, and further planes hold the binary digits of how
often. Merged over all chunks, the number of set bits is the pair's count. Read backwards, the same bitmaps return
each pair's score to its documents, so no row for each document and pair is ever shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from courtside.llm.texts import chunks, column, documents
from courtside.llm.tokens import encode_plain, read_ranks
from courtside.runtime import ship_package
from courtside.sources.storage import fresh_folder

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTING = "pair long, documents int, links long, planes array<int>"
# A pair is one number: the first tokenizer's id, then this many bits for the second one's.
ID_BITS = 24
# A chunk of documents that share bitmaps: about so many characters, and no more documents than the bitmaps number.
CHUNK_CHARS, CHUNK_DOCS = 8_000_000, 1 << 16


class TokenPairs:
    """Aligns the tokens of a byte-level vocabulary and a piece vocabulary that puts a space before each text."""

    def __init__(self, ranks: bytes, model: bytes):
        self.ranks, self.pieces = ranks, SentencePieceProcessor(model_proto=model)
        table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a_bytes = [table.get(i, b"") for i in range(max(table) + 1)]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.pieces.IsByte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.IdToPiece, range(self.pieces.GetPieceSize())))
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x], np.int64) for x in (self.a_bytes, self.b_bytes))
        self.ids = max(len(self.a_bytes), len(self.b_bytes))
        # Every id as text, followed by each of the marks that may come next.
        self.written = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(self.ids)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids by both vocabularies; none if the pieces don't restore the text after a space (the byte-level ids always do)."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        a, b = encode_plain(self.ranks, " " + text), np.array(self.pieces.encode(text), np.int64)
        whole = (" " + text).encode("utf-8", "surrogatepass")
        return (a, b) if b"".join(map(self.b_bytes.__getitem__, b.tolist())) == whole else (none, none)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The group that each token is in, and the number of groups."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        return np.searchsorted(common, a_ends), np.searchsorted(common, b_ends), len(common)

    def text_of(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, n: int) -> bytes:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        a_counts, b_counts = np.bincount(in_a, minlength=n), np.bincount(in_b, minlength=n)
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + (np.cumsum(b_counts) - b_counts)[in_a]] = a
        codes[np.arange(len(b)) + np.cumsum(a_counts)[in_b]] = b
        ends = np.cumsum(a_counts + b_counts)
        codes[ends - b_counts - 1] += self.ids
        codes[ends - 1] += 2 * self.ids
        return b"".join(map(self.written.__getitem__, codes.tolist()))[:-1]

    @staticmethod
    def links(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Linked pairs of ids, and how often each is linked; a pair may come from several groups."""
        a, b = in_a << ID_BITS | a, in_b << ID_BITS | b
        a_times, b_times = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        if np.bincount(in_a, minlength=n) @ np.bincount(in_b, minlength=n) > 4 * (len(a) + len(b)):
            # In long groups, equal ids are taken together.
            (a, a_times), (b, b_times) = (np.unique(x, return_counts=True) for x in (a, b))
        b_counts = np.bincount(b >> ID_BITS, minlength=n)
        each = b_counts[a >> ID_BITS]
        left = np.repeat(np.arange(len(a)), each)
        right = np.arange(len(left)) + np.repeat((np.cumsum(b_counts) - b_counts)[a >> ID_BITS] - np.cumsum(each) + each, each)
        low = (1 << ID_BITS) - 1
        return (a[left] & low) << ID_BITS | b[right] & low, a_times[left] * b_times[right]


@lru_cache(maxsize=1)
def token_pairs(ranks: bytes, model: bytes) -> TokenPairs:
    """Built once in each worker process."""
    return TokenPairs(ranks, model)


def postings(pairs: np.ndarray, docs: np.ndarray, times: np.ndarray) -> dict[str, pa.Array]:
    """The ``POSTING`` columns from linked pairs, the documents they are in, and how often.

    A plane keeps only its non-empty bytes: the plane's number, the byte's place and its eight bits in one integer.
    Plane 0 has the documents, plane p the p-th binary digit of what is beyond one link each.
    """
    order = np.argsort(pairs.astype(np.uint64) << np.uint64(16) | docs.astype(np.uint64))
    pairs, docs, times = pairs[order], docs[order], times[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(docs, prepend=-1)) if len(pairs) else np.zeros(0, np.int64)
    pairs, docs = pairs[first], docs[first]
    times = np.add.reduceat(times, first) if len(first) else times
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    owner = np.cumsum(np.diff(pairs, prepend=-1) != 0) - 1
    found = []
    for plane in range(1 + int(times.max(initial=1) - 1).bit_length()):
        held = np.flatnonzero((times - 1) >> (plane - 1) & 1) if plane else np.arange(len(docs))
        place = owner[held] << 13 | docs[held] >> 3
        new = np.flatnonzero(np.diff(place, prepend=-1))
        bits = np.bitwise_or.reduceat(1 << (docs[held] & 7), new) if len(new) else new
        found.append((owner[held][new], plane << 21 | (place[new] & 8191) << 8 | bits))
    owners, planes = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(owners, kind="stable")
    owners, planes = owners[order], planes[order]
    plane, set_bits = planes >> 21, np.bitwise_count(planes & 255).astype(np.int64)
    totals = np.zeros((2, len(starts)), np.int64)
    np.add.at(totals[0], owners, np.where(plane == 0, set_bits, 0))
    np.add.at(totals[1], owners, set_bits << np.maximum(plane - 1, 0))
    ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(starts)))])
    return {
        "pair": pa.array(pairs[starts]), "documents": pa.array(totals[0], pa.int32()), "links": pa.array(totals[1]),
        "planes": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(planes, pa.int32())),
    }


def return_scores(chunk: pa.Table) -> pa.Table:
    """For the documents of one chunk, what the scores of their links add up to.

    Each row has a pair's ``planes``, its count over the corpus, and whether that is the highest of its first id.
    """
    lists = chunk["planes"].combine_chunks()
    planes, counts = lists.flatten().to_numpy().astype(np.int64), np.asarray(lists.value_lengths())
    held = np.repeat(chunk["held"].to_numpy(), counts)
    best = np.repeat(chunk["best"].to_numpy(zero_copy_only=False), counts)
    times = np.int64(1) << np.maximum((planes >> 21) - 1, 0)
    sums = np.zeros((3, CHUNK_DOCS), np.int64)
    for bit in range(8):
        on = np.flatnonzero(planes >> bit & 1)
        doc = (planes[on] >> 8 & 8191) << 3 | bit
        for total, values in zip(sums, (times[on], times[on] * best[on], times[on] * held[on])):
            np.add.at(total, doc, values)
    docs = np.flatnonzero(sums[0])
    return pa.table({
        "chunk": np.full(len(docs), chunk["chunk"][0].as_py()), "doc": docs.astype(np.int32),
        "n_best": sums[1][docs], "count_sum": sums[2][docs],
    })


def write_postings(docs: DataFrame, ranks: bytes, model: bytes, path: str, keep: tuple[str, ...] = ("doc_id",)) -> None:
    """Align every text once, and store a row for each document and one for each pair of a chunk.

    Rows of documents have ``chunk``, ``doc`` (the number in the chunk), ``keep_0`` and so on, and the columns of ``COUNTS``.
    Rows of pairs have ``chunk`` and the columns of ``POSTING``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((ranks, model))
    names = [f"keep_{i}" for i in range(len(keep))]
    kept = docs.select(*[column(c).alias(n) for c, n in zip(keep, names)], F.col("text").alias("whole_text"))
    extra = spark.createDataFrame([], f"chunk long, doc int, {COUNTS}, {POSTING}")
    schema = T.StructType([*kept.drop("whole_text").schema.fields, *extra.schema.fields])
    arrow = pa.schema([*kept.drop("whole_text").limit(0).toArrow().schema, *extra.toArrow().schema])

    def batch(columns: dict[str, pa.Array], rows: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(rows, f.type)) for f in arrow], schema=arrow)

    def align(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = token_pairs(*shared.value)
        chunk = TaskContext.get().partitionId() << 32
        for part in parts:
            texts = ["" if t is None else t for t in part.column("whole_text").to_pylist()]
            for start, end in chunks(texts, CHUNK_CHARS):
                for at in range(start, end, CHUNK_DOCS):
                    own = texts[at : min(end, at + CHUNK_DOCS)]
                    counts, found = [], []
                    for doc, text in enumerate(own):
                        a, b = both.encode(text)
                        if not len(a):
                            counts.append((0, 0, 0, 0, ""))
                            continue
                        in_a, in_b, n = both.groups(a, b)
                        pairs, times = both.links(a, b, in_a, in_b, n)
                        found.append((pairs, np.full(len(pairs), doc), times))
                        digest = hashlib.sha256(both.text_of(a, b, in_a, in_b, n)).hexdigest()
                        counts.append((len(a), len(b), n, int(times.sum()), digest))
                    held = {n: part.column(n).slice(at, len(own)) for n in names}
                    held |= {"chunk": pa.array([chunk] * len(own)), "doc": pa.array(range(len(own)), pa.int32())}
                    held |= {n: pa.array(x, arrow.field(n).type) for n, x in zip(COUNTS.split()[::2], zip(*counts))}
                    yield batch(held, len(own))
                    if found:
                        lists = postings(*(np.concatenate(x) for x in zip(*found)))
                        size = len(lists["pair"])
                        yield batch(lists | {"chunk": pa.array(np.full(size, chunk))}, size)
                    chunk += 1

    kept.mapInArrow(align, schema).write.parquet(path)


def pair_counts(stored: DataFrame) -> DataFrame:
    """``pair, held, links``: in how many documents of the corpus each pair is linked, and how often in all."""
    lists = stored.where("pair is not null").groupBy("pair")
    return lists.agg(F.sum("documents").alias("held"), F.sum("links").alias("links"))


def linked_tokens(stored: DataFrame) -> DataFrame:
    """Every linked pair of ids ``a, b`` with its counts, and whether ``b`` is the one most often linked to ``a``."""
    counts = pair_counts(stored).withColumns({
        "a": F.shiftright("pair", ID_BITS), "b": F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)),
    })
    highest = counts.groupBy("a").agg(F.max("held").alias("highest"))
    return counts.join(highest, "a").select("pair", "a", "b", "held", "links", (F.col("held") == F.col("highest")).alias("best"))


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, the columns of ``COUNTS``, ``n_best`` and ``count_sum`` for every row of ``docs``.

    ``n_best`` counts the links to the id that the corpus links most often to their first id, ties included;
    ``count_sum`` adds up, over all links, the number of documents that hold the pair. A text that is null, empty, or
    not restored by both tokenizers has no tokens, and zeros. Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    path, pairs_path = fresh_folder(spark, "token-postings"), fresh_folder(spark, "token-pairs")
    write_postings(docs, ranks, model, path, keep)
    stored = spark.read.parquet(path)
    linked_tokens(stored).select("pair", "held", "best").write.parquet(pairs_path)
    scored = stored.where("pair is not null").select("chunk", "pair", "planes").join(spark.read.parquet(pairs_path), "pair")
    returned = scored.drop("pair").groupBy("chunk").applyInArrow(
        return_scores, "chunk long, doc int, n_best long, count_sum long"
    )
    names = {f"keep_{i}": c for i, c in enumerate(keep)}
    rows = stored.where("doc is not null").join(returned, ["chunk", "doc"], "left")
    return rows.select(
        *[F.col(n).alias(c) for n, c in names.items()], *COUNTS.split()[:-2:2],
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256",
    )


def align_tokens_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of every document align between the two vocabularies in ``tokenizer_dir``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks, model = (read_ranks(os.path.join(folder, name)) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY))
    return align_tokens(documents(spark, tables_dir), ranks, model)
