"""Running Python text functions over a documents table, in bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.runtime import ship_package
from courtside.sources.tables import read_table

# Characters a worker turns into arrays at once; larger single texts form their own batch.
CHUNK_CHARS = 200_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def column(name: str) -> Column:
    """The column of that very name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def fold_of(key: str, folds: int) -> Column:
    """A stable fold number of each row, from the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def chunks(texts: Sequence[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ``(start, end)`` index ranges holding about ``limit`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def numbered_columns(docs: DataFrame, fn: Callable, schema: str, keep: Sequence[str]) -> tuple[DataFrame, dict[str, str]]:
    """The rows with ``keep`` under numbered names beside the new columns, and those names' originals."""
    spark = docs.sparkSession
    ship_package(spark)
    names = {f"keep_{i}": c for i, c in enumerate(keep)}
    kept = docs.select(*[column(c).alias(n) for n, c in names.items()], F.col("text").alias("whole_text"))
    added = spark.createDataFrame([], schema).toArrow().schema

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = ["" if t is None else t for t in part.column("whole_text").to_pylist()]
            for start, end in chunks(texts):
                columns = [part.column(n).slice(start, end - start) for n in names]
                found = fn(texts[start:end])
                columns += [pa.array(found[f.name], f.type) for f in added]
                yield pa.RecordBatch.from_arrays(columns, [*names, *added.names])

    fields = [*kept.drop("whole_text").schema.fields, *spark.createDataFrame([], schema).schema.fields]
    return kept.mapInArrow(batches, T.StructType(fields)), names


def map_texts(
    docs: DataFrame,
    fn: Callable[[list[str]], dict[str, Sequence]],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add the columns ``fn`` computes from whole texts to the ``keep`` columns.

    ``fn`` gets a list of texts (null as an empty text) and returns one sequence for each
    column of ``schema``. It runs inside the scan's tasks, so nothing is shuffled, and
    each call sees about ``CHUNK_CHARS`` characters, so memory follows the longest text.
    """
    found, names = numbered_columns(docs, fn, schema, keep)
    return found.withColumnsRenamed(names)


def filter_texts(
    docs: DataFrame, fn: Callable[[list[str]], dict[str, Sequence]], schema: str, condition: str
) -> DataFrame:
    """The rows of ``docs``, unchanged, whose columns computed by ``fn`` meet ``condition``.

    Columns of ``docs`` may have the same names as the computed ones.
    """
    found, names = numbered_columns(docs, fn, schema, docs.columns)
    return found.where(condition).select(*[F.col(n).alias(c) for n, c in names.items()])


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of ``key``, so every run picks the same.

    The count reads only the columns its filters need. Rows with a null key are left out.
    """
    rows = rows.where(F.col(key).isNotNull())
    total = rows.count()
    if total <= limit:
        return rows
    # The cut aims below the limit. So limit(), which may drop any row, acts only where many rows share a key.
    cut = int(0.9 * limit / total * 1_000_000_000)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000_000)) < cut).limit(limit)


def training_sample(labelled: DataFrame, rows: int, text_bytes: int) -> DataFrame:
    """A :func:`bounded_sample` of texts of at most ``text_bytes`` each, so what the Spark driver trains on has a fixed size."""
    return bounded_sample(labelled.where(F.octet_length("text") <= text_bytes), "doc_id", rows)
