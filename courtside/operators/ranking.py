"""Ordering helpers shared by every ranked report.

Ties never depend on the engine: a list is ordered by its measure, largest first with
nulls last, then by its group keys ascending in code-point order with nulls last.
A one-row report is the first row of that order, which Spark plans as a single
``TakeOrderedAndProject`` (a per-task top-1 and a merge), not a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_order(measure: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]


def ranked(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """All rows, best measure first; ties by group keys ascending, nulls last."""
    return df.orderBy(*rank_order(measure, keys))


def top_one(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """The single best row of :func:`ranked` (no rows for empty input)."""
    return ranked(df, measure, keys).limit(1)


def number_in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows of ``df`` with ``line_no`` 1..n in ``order``, numbered without one global partition.

    The sorted rows keep their range-partitioned order; each row gets its partition and
    its position inside it, and a partition's offset is the number of rows in the
    partitions before it. The offsets table has one row per partition (bounded by the
    shuffle partition count), so it is broadcast. The tagged rows are checkpointed so
    both uses see the same partitioning.
    """
    from courtside.sources.storage import checkpoint_root

    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
        .checkpoint()
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
    )
