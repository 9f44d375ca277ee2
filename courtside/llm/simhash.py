"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every text gets a 64-bit fingerprint, and texts whose fingerprints differ in few bits are
near duplicates. Distances between whole fingerprints crowd around 32 bits, where the triangle
inequality prunes little. So the trees index each half of the fingerprint: two fingerprints
within ``max_distance`` bits are within half of that in one of their halves. A small search
radius lets a tree send most fingerprints to one shard and only a few across a boundary.
Each boundary adds visitors, so the shuffled shards are large and grow with the
data, though more slowly, and every shard is split further by a tree of its own in the memory of its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.texts import bounded_sample, documents, map_texts, numbered_columns
from courtside.operators.graph import connected_components
from courtside.sources.storage import fresh_folder

HALVES = (0, 32)
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(_hash, shingles), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 50_000):
        part = hashes[at : at + 50_000].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@dataclass
class Branch:
    """A vantage point; fingerprints within ``radius`` of it go to ``near``. Leaves are numbers."""

    point: int
    radius: int
    near: Branch | int
    far: Branch | int


def grow_tree(points: np.ndarray, leaves: int, numbers: Iterator[int], rng: np.random.Generator) -> Branch | int:
    """A tree over 32-bit ``points`` with about ``leaves`` leaves of equal weight."""
    if leaves > 1 and len(points) > 1:
        best = None
        for point in rng.choice(points, min(8, len(points)), replace=False):
            distance = np.bitwise_count(points ^ point)
            radius = int(np.sort(distance)[(len(points) - 1) // 2])
            near = distance <= radius
            crossing = np.mean((distance == radius) | (distance == radius + 1)) + abs(near.mean() - 0.5)
            if not near.all() and (best is None or crossing < best[0]):
                best = crossing, int(point), radius, near
        if best:
            _, point, radius, near = best
            return Branch(
                point, radius,
                grow_tree(points[near], leaves - leaves // 2, numbers, rng),
                grow_tree(points[~near], leaves // 2, numbers, rng),
            )
    return next(numbers)


def visit(node: Branch | int, points: np.ndarray, rows: np.ndarray, home: np.ndarray, reach: int) -> Iterator[tuple]:
    """``(leaf, rows, home)`` for every leaf that may hold a point within ``reach`` of the rows.

    ``home`` marks the rows that belong to the leaf; the triangle inequality rules out the others.
    """
    if not len(rows):
        return
    if isinstance(node, int):
        yield node, rows, home
        return
    distance = np.bitwise_count(points[rows] ^ np.uint32(node.point)).astype(np.int64)
    inside = distance <= node.radius
    near, far = distance - reach <= node.radius, distance + reach > node.radius
    yield from visit(node.near, points, rows[near], (home & inside)[near], reach)
    yield from visit(node.far, points, rows[far], (home & ~inside)[far], reach)


def link_shard(prints: np.ndarray, home: np.ndarray, max_distance: int, cells: int = 1_000_000) -> np.ndarray:
    """For each row, the first row of its linked group, from links with at least one home row.

    Rows are compared in blocks of ``cells`` pairs, and links are merged at once, so a dense
    group takes no more memory than a sparse one.
    """
    root = np.arange(len(prints))
    own = np.flatnonzero(home)
    step = max(1, cells // max(1, len(own)))
    for at in range(0, len(prints), step):
        i, j = np.nonzero(np.bitwise_count(prints[at : at + step, None] ^ prints[own]) <= max_distance)
        i, j = i + at, own[j]
        while len(i):
            a, b = root[i], root[j]
            open_ = a != b
            i, j, a, b = i[open_], j[open_], a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def shard_links(
    prints: np.ndarray, half: np.ndarray, home: np.ndarray, max_distance: int, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Linked rows of a shard and the rows they link to, searched in blocks of about ``block_rows`` home rows."""
    own = half[home]
    tree = grow_tree(own, max(1, len(own) // block_rows), count(), np.random.default_rng(7))
    found = [np.zeros((2, 0), np.int64)]
    for _, rows, inside in visit(tree, half, np.arange(len(half)), home, max_distance // 2):
        root = link_shard(prints[rows], inside, max_distance)
        linked = root != np.arange(len(root))
        found.append(np.stack([rows[linked], rows[root[linked]]]))
    return tuple(np.concatenate(found, axis=1))


def shard_count(total: int, shard_rows: int) -> int:
    """Shards for ``total`` fingerprints: of ``shard_rows`` each, and from some 350,000 fingerprints on of more, up to 1,000,000."""
    return max(1, total // max(shard_rows, min(1_000_000, int(2 * total ** (2 / 3)))))


def fingerprint_links(
    prints: DataFrame,
    max_distance: int = 3,
    shard_rows: int = 10_000,
    block_rows: int = 1_000,
    sample_rows: int = 50_000,
) -> DataFrame:
    """Links ``(u, v)`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct ``fingerprint`` values, each with a unique ``node``. Every group
    linked in a block comes out as links to its smallest node, not as all its pairs. The shared trees
    grow from at most ``sample_rows`` fingerprints. That bound affects only the size of the shards,
    and a larger shard is split into more blocks.
    """
    spark = prints.sparkSession
    total = prints.count()
    sample = bounded_sample(prints.select("fingerprint"), "fingerprint", sample_rows).toPandas()
    known = np.sort(sample["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    numbers, rng = count(), np.random.default_rng(7)
    leaves = shard_count(total, shard_rows)
    trees = [grow_tree((known >> np.uint64(s)).astype(np.uint32), leaves, numbers, rng) for s in HALVES]
    shared = spark.sparkContext.broadcast(trees)
    reach = max_distance // 2

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values, nodes = frame["fingerprint"].to_numpy(np.int64), frame["node"].to_numpy(np.int64)
            for shift, tree in zip(HALVES, shared.value):
                half = (values.view(np.uint64) >> np.uint64(shift)).astype(np.uint32)
                every = np.arange(len(frame))
                found = list(visit(tree, half, every, np.ones(len(frame), bool), reach))
                if not found:
                    continue
                leaf = np.concatenate([np.full(len(rows), number) for number, rows, _ in found])
                rows = np.concatenate([rows for _, rows, _ in found])
                home = np.concatenate([own for _, _, own in found])
                own_leaf = np.empty(len(frame), np.int64)
                own_leaf[rows[home]] = leaf[home]
                # Of two shards that share a boundary, only the later one gets visitors.
                use = leaf >= own_leaf[rows]
                yield pd.DataFrame({
                    "shard": leaf[use], "half": half[rows[use]].astype(np.int64), "fingerprint": values[rows[use]],
                    "node": nodes[rows[use]], "home": home[use],
                })

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node")
        nodes, values = frame["node"].to_numpy(), frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
        half = frame["half"].to_numpy().astype(np.uint32)
        u, v = shard_links(values, half, frame["home"].to_numpy(), max_distance, block_rows)
        return pd.DataFrame({"u": nodes[u], "v": nodes[v]})

    routed = prints.select("fingerprint", "node").mapInPandas(
        route, "shard long, half long, fingerprint long, node long, home boolean"
    )
    return routed.groupBy("shard").applyInPandas(link, "u long, v long")


def prints_of(texts: list[str], shingle_words: int = 3) -> dict[str, np.ndarray]:
    return {"simhash": np.array([fingerprint(t, shingle_words) for t in texts], np.int64)}


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """``keep`` (with an integer ``doc_id``), ``simhash`` (long) and ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that differ in
    ``max_distance`` bits or fewer. Texts without words share fingerprint 0, and repeated rows
    share a component. A row whose ``doc_id`` is null is linked to nothing, and its component is null.
    Equal fingerprints are collapsed first, so thousands of copies cost one comparison.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "fingerprints")

    map_texts(docs, partial(prints_of, shingle_words=shingle_words), "simhash long", keep).write.parquet(path)
    marked = spark.read.parquet(path)
    classes_path = fresh_folder(spark, "fingerprint-classes")
    marked.where("doc_id is not null").groupBy(F.col("simhash").alias("fingerprint")).agg(
        F.min("doc_id").cast("long").alias("node")
    ).write.parquet(classes_path)
    classes = spark.read.parquet(classes_path)
    groups = connected_components(spark, fingerprint_links(classes, max_distance))
    found = classes.join(groups, "node", "left").select(
        F.col("fingerprint").alias("simhash"), F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(found, "simhash", "left").select(
        *keep, "simhash", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str, max_distance: int = 3) -> DataFrame:
    """One row of each near-duplicate group stays: the one with the smallest ``doc_id``.

    Rows are told apart by a number that is stored with them. So a group keeps exactly one row, whether its rows are repeated,
    share a ``doc_id`` with other texts, or have none (these come last).
    """
    path, classes_path = fresh_folder(spark, "fingerprinted-rows"), fresh_folder(spark, "fingerprint-classes")
    found, names = numbered_columns(docs, prints_of, "simhash long", docs.columns)
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    doc_id = F.col(next(n for n, c in names.items() if c == "doc_id"))
    first = F.min(F.struct(doc_id.isNull().alias("without_id"), doc_id.alias("doc_id"), "row")).alias("first")
    rows.groupBy(F.col("simhash").alias("fingerprint")).agg(first).withColumn("node", F.col("first.row")).write.parquet(classes_path)
    classes = spark.read.parquet(classes_path)
    groups = connected_components(spark, fingerprint_links(classes, max_distance))
    grouped = classes.join(groups, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
    kept = rows.join(grouped.select("first.row"), "row", "left_semi")
    return kept.select(*[F.col(n).alias(c) for n, c in names.items()])
