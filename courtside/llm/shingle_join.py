"""Near-duplicate texts by the exact Jaccard similarity of their word shingles.

Documents and shingles form a sparse 0/1 matrix, and the product of the matrix with its transpose
holds the overlap of every two documents. It is computed in blocks, and never in full:

1. Texts with equal shingle sets are one row of the matrix.
2. Blocks of columns tell how many rows hold each shingle. One held by a single row overlaps nothing.
3. Two linked rows share at least ``similarity`` of either one's shingles. So if each row lists its
   shingles from the rarest to the commonest, they share one among the first few (the bound follows
   from the row's size). Most rows have enough shingles of their own to drop out here. The others
   fall into groups that share such a shingle.
4. Within a group, overlaps are counted row by row, and pairs below the bound of their sizes dropped.
   Rows that are linked already are not compared again, so a large group of near copies costs
   little more than one comparison a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.texts import bounded_sample, chunks, documents, map_texts
from courtside.operators.graph import connected_components
from courtside.runtime import ship_package
from courtside.sources.storage import fresh_folder

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Texts are turned into matrix blocks about this many characters at a time.
PACK_CHARS = 2_000_000
# Stands for the row count of the commonest shingles, which is not taken.
COMMON = 2**31 - 1
PACKED = ["part", "keys", "sizes", "counts", "hashes", "held"]
PACKED_TYPES = [pa.int64(), *[pa.binary()] * 5]
PACKED_SCHEMA = "part long, keys binary, sizes binary, counts binary, hashes binary, held binary"


class WordHashes(dict):
    """The hash of every word asked for lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


_hashes = WordHashes()


def shingle_set(text: str, words_each: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; a shorter text is one shingle as a whole."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    width = min(words_each, len(words))
    each = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    n = len(words) - width + 1
    found = np.full(n, width, np.uint64)
    for i in range(width):
        found = (found ^ each[i : i + n]) * _FACTOR
        found ^= found >> np.uint64(32)
    return np.unique(found)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit hash that stands for a whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start in columns that are sorted together."""
    size = len(sorted_columns[0])
    new = np.zeros(size, bool)
    new[:1] = True
    for values in sorted_columns:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def packed(parts: np.ndarray, keys: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, held: np.ndarray) -> pa.Table:
    """One row for each part of the matrix: keys and sizes of its rows, how many shingles of each, and these.

    The shingles come sorted by row. ``held`` has the number of rows that hold each one, or nothing before that is known.
    """
    order = np.argsort(parts, kind="stable")
    parts, keys, sizes, hashes = (x[order] for x in (parts, keys, sizes, hashes))
    held = held[order] if len(held) else held
    found = []
    starts = runs(parts)
    for a, b in zip(starts, [*starts[1:], len(parts)]):
        first = a + runs(keys[a:b])
        columns = keys[first], sizes[first], np.diff([*first, b]).astype(np.int32), hashes[a:b], held[a:b]
        found.append([int(parts[a]), *(x.tobytes() for x in columns)])
    return pa.table([pa.array(x, t) for x, t in zip(zip(*found), PACKED_TYPES)] if found else [pa.array([], t) for t in PACKED_TYPES], PACKED)


def unpacked(part: pa.Table) -> list[np.ndarray]:
    """``keys, sizes, hashes, held`` of all shingles in a part of the matrix."""
    keys, sizes, counts, hashes, held = (
        np.frombuffer(b"".join(part[name].to_pylist()), kind)
        for name, kind in zip(PACKED[1:], (np.int64, np.int32, np.int32, np.uint64, np.int32))
    )
    return [np.repeat(keys, counts), np.repeat(sizes, counts), hashes, held]


def matrix_blocks(docs: DataFrame, blocks: int, common: np.ndarray, words_each: int) -> DataFrame:
    """The matrix in blocks of columns, packed.

    Columns go to blocks by their hash. Those in ``common`` would fill their block, so they are dealt
    by row instead. A task sends each set once, however many copies it has read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for part in parts:
            texts = ["" if t is None else t for t in part.column(0).to_pylist()]
            for start, end in chunks(texts, PACK_CHARS):
                rows = {}
                for text in texts[start:end]:
                    if len(found := shingle_set(text, words_each)) and (key := set_key(found)) not in sent:
                        rows[key] = found
                if not rows:
                    continue
                sent.update(rows)
                keys, sizes = np.array(list(rows), np.int64), np.array([len(r) for r in rows.values()], np.int32)
                hashes, owner = np.concatenate(list(rows.values())), np.repeat(np.arange(len(rows)), sizes)
                keys, sizes = keys[owner], sizes[owner]
                block = np.where(np.isin(hashes, shared.value), keys.astype(np.uint64), hashes) % np.uint64(blocks)
                yield from packed(block, keys, sizes, hashes, np.zeros(0, np.int32)).to_batches()

    return docs.select("text").mapInArrow(pack, PACKED_SCHEMA)


def shared_shingles(block: pa.Table, common: np.ndarray, parts: int) -> pa.Table:
    """The shingles of a block that several rows hold, with the number of rows, dealt into parts by row."""
    keys, sizes, hashes, _ = unpacked(block)
    order = np.lexsort((keys, hashes))
    # Several tasks may have sent copies of one set.
    order = order[runs(hashes[order], keys[order])]
    keys, sizes, hashes = keys[order], sizes[order], hashes[order]
    held = np.diff([*runs(hashes), len(hashes)])
    held = np.where(np.isin(hashes, common), COMMON, np.repeat(held, held)).astype(np.int32)
    use = np.flatnonzero(held > 1)
    use = use[np.argsort(keys[use], kind="stable")]
    keys, sizes, hashes, held = keys[use], sizes[use], hashes[use], held[use]
    return packed(keys.astype(np.uint64) % np.uint64(parts), keys, sizes, hashes, held)


def leading_shingles(part: pa.Table, percent: int) -> pa.Table:
    """Rows that may be linked: ``key, size``, all ``hashes`` that others share, rarest first, and how many are ``leading``.

    A linked row shares so many of its shingles that one is among its first few, counting those of its own first.
    """
    keys, sizes, hashes, held = unpacked(part)
    order = np.lexsort((hashes, held, keys))
    keys, sizes, hashes = keys[order], sizes[order].astype(np.int64), hashes[order]
    starts = runs(keys)
    counts = np.diff([*starts, len(keys)])
    size = sizes[starts]
    leading = size - (size * percent + 99) // 100 + 1 - (size - counts)
    use = leading > 0
    hashes, counts = hashes[np.repeat(use, counts)], counts[use]
    lists = pa.ListArray.from_arrays(pa.array([0, *np.cumsum(counts)], pa.int32()), pa.array(hashes.view(np.int64)))
    return pa.table({
        "key": keys[starts][use], "size": size[use].astype(np.int32), "hashes": lists, "leading": leading[use].astype(np.int32),
    })


def overlap_links(
    sizes: np.ndarray, counts: np.ndarray, columns: np.ndarray, percent: int, compare: np.ndarray | None = None
) -> np.ndarray:
    """For each row, the first row of its linked group, from the rows' overlaps.

    ``columns`` holds the rows' shingles one after the other, ``counts`` of them each. With ``compare``, those rows are compared
    with all others. Without it, only as many are compared as it takes for all links between groups to be known:
    every row outside the largest group.
    """
    n = len(sizes)
    root, done = np.arange(n), np.zeros(n, bool)
    _, columns = np.unique(columns, return_inverse=True)
    owner = np.repeat(np.arange(n), counts)
    by_column = owner[np.argsort(columns, kind="stable")]
    ends = np.cumsum(np.bincount(columns, minlength=1))
    begins = np.concatenate([[0], ends[:-1]])
    first = np.cumsum(counts) - counts
    todo = iter(()) if compare is None else iter(np.flatnonzero(compare))
    largest = None
    while True:
        if compare is not None:
            row = next(todo, None)
        else:
            left = np.flatnonzero(~done & (root != largest)) if largest is not None else np.arange(min(n, 1))
            row = left[0] if len(left) else None
        if row is None:
            return root
        # One row of the product: how often each row stands in the columns of this one.
        own = columns[first[row] : first[row] + counts[row]]
        lengths = ends[own] - begins[own]
        at = np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        overlap = np.bincount(by_column[at], minlength=n)
        linked = np.flatnonzero((100 + percent) * overlap >= percent * (sizes + sizes[row]))
        done[row] = True
        groups = np.unique(root[[row, *linked]])
        if len(groups) > 1:
            root[np.isin(root, groups)] = groups[0]
        if compare is None:
            largest = np.bincount(root).argmax()


def _tile_links(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by("key")
    keys, groups = tile["key"].to_numpy(), tile["group"].to_numpy()
    lists = tile["hashes"].combine_chunks()
    counts = np.asarray(lists.value_lengths(), np.int64)
    # Groups in one tile have nothing to compare with each other, so their columns are told apart.
    columns = lists.flatten().to_numpy().view(np.uint64) ^ (np.repeat(groups, counts).view(np.uint64) * _FACTOR)
    compare = tile["compare"].to_numpy(zero_copy_only=False)
    root = overlap_links(tile["size"].to_numpy().astype(np.int64), counts, columns, percent, compare if compare.any() else None)
    linked = root != np.arange(len(root))
    return pa.table({"u": keys[linked], "v": keys[root[linked]]})


def group_links(rows: DataFrame, percent: int, tile_rows: int) -> DataFrame:
    """Links ``(u, v)`` that connect all similar rows of each group.

    ``rows`` has ``group, key, size, hashes``. Small groups share a task. A group of more than ``tile_rows`` rows is
    dealt into tiles at random, twice, which joins nearly all that belongs together. The rows that are then still outside
    the group's largest part are compared with all others, tile by tile.
    """
    spark = rows.sparkSession

    def links(tiles: DataFrame) -> DataFrame:
        path = fresh_folder(spark, "shingle-links")
        tiles.groupBy("tile").applyInArrow(lambda t: _tile_links(t, percent), "u long, v long").write.parquet(path)
        return spark.read.parquet(path)

    def dealt(key: str, of: Column, seed: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(seed)), F.ceil(of / tile_rows))

    sizes = rows.groupBy("group").agg(F.count("*").alias("members"))
    rows = rows.join(sizes, "group").withColumn("compare", F.lit(False))
    small, large = rows.where(F.col("members") <= tile_rows), rows.where(F.col("members") > tile_rows)
    tasks = sizes.agg(F.ceil(F.sum("members") / tile_rows)).first()[0] or 1
    found = links(small.withColumn("tile", F.pmod(F.xxhash64("group"), F.lit(tasks))))
    if large.isEmpty():
        return found
    first, second = (links(large.withColumn("tile", F.xxhash64("group", dealt("key", F.col("members"), s)))) for s in (1, 2))
    near = first.unionByName(second)
    parts = large.join(connected_components(spark, near).withColumnRenamed("node", "key"), "key", "left").withColumn(
        "part", F.coalesce("component", "key")
    )
    largest = parts.groupBy("group", "part").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max(F.struct("n", "part")).alias("largest"), F.sum("n").alias("members")
    ).select("group", F.col("largest.part").alias("largest"), F.ceil((F.col("members") - F.col("largest.n")) / tile_rows).alias("others"))
    parts = parts.join(largest, "group").where("others > 0")
    tiles = F.ceil(F.col("members") / tile_rows)
    outside = parts.where("part != largest").withColumns({
        "row": dealt("key", F.col("others") * tile_rows, 3), "column": F.explode(F.sequence(F.lit(0), tiles - 1)), "compare": F.lit(True),
    })
    every = parts.withColumns({
        "column": dealt("key", F.col("members"), 4), "row": F.explode(F.sequence(F.lit(0), F.col("others") - 1)),
    })
    crossed = outside.unionByName(every).withColumn("tile", F.xxhash64("group", "row", "column"))
    return found.unionByName(near).unionByName(links(crossed.select(*rows.columns, "tile")))


def similar_sets(
    docs: DataFrame, total: int, words_each: int, percent: int, block_shingles: int, tile_rows: int, sample_rows: int
) -> DataFrame:
    """``key, component`` for every shingle set that is linked to a different one."""
    spark = docs.sparkSession
    sampled = map_texts(
        bounded_sample(docs, "doc_id", sample_rows),
        lambda texts: {"found": [shingle_set(t, words_each).view(np.int64) for t in texts]}, "found array<long>", (),
    )
    often = sampled.select(F.explode("found").alias("hash")).groupBy("hash").count().where(F.col("count") > sample_rows // 100)
    often = often.orderBy(F.desc("count"), "hash").limit(100_000).toPandas()
    common = np.sort(often["hash"].to_numpy(np.int64).view(np.uint64))
    shared, parts = spark.sparkContext.broadcast(common), total // block_shingles + 1
    held = matrix_blocks(docs, parts, common, words_each).groupBy("part").applyInArrow(
        lambda block: shared_shingles(block, shared.value, parts), PACKED_SCHEMA
    )
    path = fresh_folder(spark, "shingle-rows")
    held.groupBy("part").applyInArrow(
        lambda part: leading_shingles(part, percent), "key long, size int, hashes array<long>, leading int"
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    leading = rows.select("key", F.explode(F.slice("hashes", F.lit(1), F.col("leading"))).alias("hash"))
    hubs = leading.groupBy("hash").agg(F.min("key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = leading.join(hubs, "hash").where("key != hub").select(F.col("key").alias("u"), F.col("hub").alias("v"))
    groups = connected_components(spark, near).select(F.col("node").alias("key"), F.col("component").alias("group"))
    links = group_links(rows.drop("leading").join(groups, "key"), percent, tile_rows)
    return connected_components(spark, links).withColumnRenamed("node", "key")


def similar_texts(
    docs: DataFrame,
    words_each: int = 5,
    percent: int = 80,
    block_shingles: int = 2_000_000,
    tile_rows: int = 10_000,
    sample_rows: int = 10_000,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """``keep`` (with an integer ``doc_id``), ``n_shingles`` and ``component_id`` for every row.

    Two texts are linked if their sets' intersection is ``percent`` percent of their union or more, and
    ``component_id`` is the smallest ``doc_id`` reachable. Repeated rows and copies share a component. A
    text without words is linked to nothing. A row without a ``doc_id`` is linked to nothing, and its component
    is null. ``sample_rows`` bounds a sample that only finds the commonest shingles, to spread them evenly.
    """
    spark = docs.sparkSession

    def sets_of(texts: list[str]) -> dict[str, list[int]]:
        found = [shingle_set(t, words_each) for t in texts]
        return {"set_key": [set_key(f) for f in found], "n_shingles": [len(f) for f in found]}

    path = fresh_folder(spark, "shingle-sets")
    map_texts(docs, sets_of, "set_key long, n_shingles long", keep).write.parquet(path)
    marked = spark.read.parquet(path)
    linkable = marked.where("doc_id is not null and n_shingles > 0")
    sets = linkable.groupBy("set_key").agg(F.min("doc_id").alias("least"), F.max("n_shingles").alias("n"))
    total = sets.agg(F.sum("n")).first()[0] or 0
    similar = similar_sets(
        docs.where("doc_id is not null"), total, words_each, percent, block_shingles, tile_rows, sample_rows
    ).select(F.col("key").alias("set_key"), "component")
    classes = sets.join(similar, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    found = classes.join(least, "component").select("set_key", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return marked.join(found, "set_key", "left").select(
        *keep, "n_shingles", F.when(F.col("doc_id").isNotNull(), alone).alias("component_id")
    )


def similar_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return similar_texts(documents(spark, tables_dir))
