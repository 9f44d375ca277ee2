"""Cheapest repairs of chat conversations whose turns are missing, repeated, cut off or mislabelled.

A repaired conversation alternates user and assistant, after one system message at most. Editing one into
shape is a path through a graph: a node is a row and the role that was written last, and an arc keeps, deletes
or relabels the row, or inserts an empty turn. First, costs are worked out from the end. Of the arcs
that lie on cheapest paths, each node takes the one with the least letter. Then pointers are doubled: from one letter to
two, four and so on, each node gets the rank of its next letters among all nodes. Conversations whose starts
have equal ranks share an audit, which is read along the doubled pointers once.

Rows stream through the tasks in order. What is held of a conversation is some bytes for each row, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.runtime import ship_package
from courtside.sources.storage import fresh_folder

BLANKS = " \t\n\v\f\r"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
# What was written last: nothing, a system message, a user's or an assistant's. A conversation may end after the first or last.
START, SYSTEM, USER, ASSISTANT, NOWHERE = range(5)
# Where a new user or assistant turn leads to, and where keeping a row leads to, by its role's initial.
NEW = np.array([USER, USER, ASSISTANT, USER])
KEEP = np.array([
    [SYSTEM, NOWHERE, NOWHERE, NOWHERE], [USER, USER, NOWHERE, USER], [NOWHERE, NOWHERE, ASSISTANT, NOWHERE], [NOWHERE] * 4,
])
INITIALS = "sua"
LETTERS = np.frombuffer(b" DIKR", np.uint8)
DELETE, CHANGE = 4, 3
NEVER = 1 << 40


class Conversation:
    """What has to be known of a conversation's rows, in order, to plan its repair."""

    def __init__(self, key: object):
        self.key, self.codes, self.seen, self.turns, self.last = key, bytearray(), set(), [], None
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        """Count the row's first fault. Its code has the role's initial, and bits for rows to delete and cut-off ones."""
        initial = role[:1]
        if self.last is not None and (self.last, initial) not in {("s", "u"), ("u", "a"), ("a", "u")}:
            self.illegal += 1
        self.last = initial
        if turn is not None:
            if not self.turns or turn != self.turns[1]:
                self.distinct += 1
            self.turns = [self.turns[0] if self.turns else turn, turn]
        code = INITIALS.find(initial) % 4 if initial else 3
        digest = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"))
        shown = text.rstrip(BLANKS)
        if not shown:
            self.blank, code = self.blank + 1, code | 4
        elif digest in self.seen:
            self.duplicate, code = self.duplicate + 1, code | 4
        elif shown[-1] not in ".!?":
            self.truncated, code = self.truncated + 1, code | 8
        self.seen.add(digest)
        self.codes.append(code)

    def gaps(self) -> int:
        return self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0


def cheapest_arcs(codes: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Costs and first nodes of conversations; for every node, the least letter of a cheapest path and the node it leads to.

    All conversations are worked through together, from their ends.
    """
    sizes = np.array([len(c) for c in codes], np.int64)
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    rows = np.frombuffer(b"".join(codes), np.uint8)
    ends = np.cumsum([len(c) for c in codes], dtype=np.int64)[order]
    levels = np.cumsum(sizes + 1)
    letter, follow = np.zeros(4 * levels[-1], np.uint8), np.arange(4 * levels[-1])
    cost = np.full((len(codes), 5), NEVER)
    cost[:, [START, ASSISTANT]] = 0
    for back in range(sizes[0] + 1):
        n = np.searchsorted(-sizes, -back, "right")
        node = 4 * (levels[:n] - 1 - back)[:, None] + np.arange(4)
        if back:
            code, after = rows[ends[:n] - back], cost[:n].copy()
            cut = np.where(code & 8, CHANGE, 0)[:, None]
            kept = np.where((code & 4 > 0)[:, None], NOWHERE, KEEP[code & 3])
            gone = np.where(code & 4, NEVER, 0)[:, None]
            lost = after[:, :4] + DELETE
            stay = np.take_along_axis(after, kept, 1) + cut
            other = after[:, NEW] + CHANGE + cut + gone
            cost[:n, :4] = np.minimum(np.minimum(lost, stay), other)
        else:
            kept = np.full((n, 4), NOWHERE)
            lost = stay = other = np.full((n, 4), NEVER)
        for _ in range(2):
            cost[:n, :4] = np.minimum(cost[:n, :4], cost[:n, NEW] + CHANGE)
        best, new = cost[:n, :4], cost[:n, NEW] + CHANGE
        choice = np.select([lost == best, new == best, stay == best, other == best], [1, 2, 3, 4], 0)
        letter[node] = choice
        # A row has four nodes, and the next row's come right after them.
        own = node[:, :1]
        follow[node] = np.choose(choice, [node, node + 4, own + NEW, own + 4 + kept, own + 4 + NEW])
    back_in_order = np.argsort(order)
    return cost[back_in_order, START], (4 * (levels - 1 - sizes))[back_in_order], letter, follow


def least_audits(starts: np.ndarray, letter: np.ndarray, follow: np.ndarray) -> list[str]:
    """The letters along the path from each of ``starts``, found by doubling pointers and ranks."""
    rank, pointers = letter.astype(np.int64), [follow]
    while letter[pointers[-1][starts]].any():
        step = pointers[-1]
        _, rank = np.unique(rank * (rank.max() + 1) + rank[step], return_inverse=True)
        pointers.append(step[step])
    _, first, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    audits = []
    for start in starts[first]:
        path = np.array([start])
        needed = next(k for k, step in enumerate(pointers) if not letter[step[start]])
        for step in reversed(pointers[: needed + 1]):
            path = np.stack([path, step[path]], axis=1).ravel()
        found = letter[path]
        audits.append(LETTERS[found[found > 0]].tobytes().decode())
    return [audits[i] for i in same]


def _in_order(rows: DataFrame) -> DataFrame:
    """Conversations one after the other in each task: the report if there is one, then the rows by turn."""
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("report").isNull(), F.col("turn").asc_nulls_first(), "role", "text"
    )


def plan_repairs(rows: DataFrame, conversations: DataFrame | None = None, batch_rows: int = 50_000) -> DataFrame:
    """``conv_id`` and the ``REPORT`` columns for every conversation of ``rows`` (``conv_id, turn, role, text``).

    Rows are taken by turn, those without one first, and equal turns by role and text. A null role or text counts as one
    space. A row's first fault counts: ``blank``, ``duplicate`` (role and text were seen earlier) or ``truncated`` (no sentence
    end). ``gaps`` are missing turn numbers, ``illegal`` neighbours whose roles may not follow each other. ``audit`` has
    the letters of the cheapest edits: D delete, I insert, K keep, R relabel; the least text if several cost the same.
    ``conversations`` may name further ``conv_id`` values, which get a row of zeros if no row is left of them.
    """
    ship_package(rows.sparkSession)
    kept = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    if conversations is not None:
        kept = kept.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    schema = T.StructType([rows.schema["conv_id"], *rows.sparkSession.createDataFrame([], REPORT).schema.fields])
    arrow = kept.select("conv_id").limit(0).toArrow().schema.field(0)

    def planned(waiting: list[Conversation]) -> pa.RecordBatch:
        cost, starts, letter, follow = cheapest_arcs([bytes(c.codes) for c in waiting])
        counts = [[c.gaps(), c.blank, c.duplicate, c.truncated, c.illegal] for c in waiting]
        columns = [pa.array([c.key for c in waiting], arrow.type), *map(pa.array, zip(*counts))]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(cost), pa.array(least_audits(starts, letter, follow))], schema.names
        )

    def plan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Conversation] = []
        size = 0
        for part in parts:
            for key, turn, role, text in zip(*(c.to_pylist() for c in part.columns)):
                if not waiting or waiting[-1].key != key:
                    if size >= batch_rows:
                        yield planned(waiting)
                        waiting, size = [], 0
                    waiting.append(Conversation(key))
                if role is not None:
                    waiting[-1].add(turn, role, text)
                size += 1
        if waiting:
            yield planned(waiting)

    ordered = _in_order(kept.withColumn("report", F.lit(None).cast("string"))).drop("report")
    return ordered.mapInArrow(plan, schema)


def replay(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, str, str]]:
    """Each report as it comes, followed by the ``role`` and ``text`` of its repaired conversation's messages."""
    audit, at, last = "", 0, ""
    for part in parts:
        for report, role, text in zip(*(part.column(c).to_pylist() for c in ("report", "role", "text"))):
            if report is not None:
                audit, at, last = report["audit"], 0, ""
                yield report, "", ""
            else:
                if audit[at] in "KR":
                    last = role if audit[at] == "K" else "assistant" if last[:1] == "u" else "user"
                    yield None, last, text
                at += 1
            while audit[at : at + 1] == "I":
                at, last = at + 1, "assistant" if last[:1] == "u" else "user"
                yield None, last, ""


def _with_reports(rows: DataFrame, plans: DataFrame) -> DataFrame:
    kept = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    reports = plans.select("conv_id", F.struct(*plans.columns).alias("report"))
    return _in_order(kept.unionByName(reports, allowMissingColumns=True)).select("report", "role", "text")


def repaired_messages(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, nth, role, text``: the messages of the repaired conversations, by the audits in ``plans``."""
    schema = T.StructType([
        rows.schema["conv_id"], T.StructField("nth", T.LongType()), T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
    ])
    kind = plans.select("conv_id").limit(0).toArrow().schema.field(0).type

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nth, held, size = None, 0, [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*held)
            return pa.RecordBatch.from_arrays([pa.array(next(columns), kind), *map(pa.array, columns)], schema.names)

        for report, role, text in replay(parts):
            if report is not None:
                key, nth = report["conv_id"], 0
                continue
            held.append((key, nth, role, text))
            nth, size = nth + 1, size + len(text) + 50
            if size > 1_000_000:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    return _with_reports(rows, plans).mapInArrow(write, schema)


def repair_digests(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """``plans`` with ``repaired_sha256``: the digest of each repaired conversation as lines of ``role:text``."""
    schema = T.StructType([*plans.schema.fields, T.StructField("repaired_sha256", T.StringType())])
    arrow = plans.limit(0).toArrow().schema

    def batch(done: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*[pa.array([d[f.name] for d in done], f.type) for f in arrow], pa.array([d["digest"].hexdigest() for d in done])],
            schema.names,
        )

    def digest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        between = b""
        for report, role, text in replay(parts):
            if report is not None:
                if len(done) == 10_000:
                    yield batch(done)
                    done = []
                done.append(report | {"digest": hashlib.sha256()})
                between = b""
                continue
            done[-1]["digest"].update(between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            between = b"\n"
        if done:
            yield batch(done)

    return _with_reports(rows, plans).mapInArrow(digest, schema)


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The plan for every conversation (see :func:`plan_repairs`) and a digest of what it becomes."""
    path = fresh_folder(rows.sparkSession, "conversation-repairs")
    plan_repairs(rows, conversations).write.parquet(path)
    return repair_digests(rows, rows.sparkSession.read.parquet(path))
