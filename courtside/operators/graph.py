"""Iterative graph algorithms over team-to-team edges, written as DataFrame loops.

Each round is a join of the edge table with the current per-node values and an
aggregation by node, so every round is a distributed job whose size follows the number
of distinct edges, never the number of games. Lineage is cut with reliable
``checkpoint()`` into the session's shared checkpoint folder, so a lost executor
recomputes at most a few rounds. Only one number per round (a change count or a
residual) travels to the driver to decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.storage import checkpoint_root


def undirected_pairs(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct unordered ``(u, v)`` node pairs of an edge list, self-loops dropped."""
    return (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .distinct()
    )


def connected_components(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``pairs`` holds undirected edges ``(u, v)``; self-loops and nulls are ignored. The edges are
    rewired until each node points straight at its component's smallest node. A round first
    links the larger neighbours of every node to the node's smallest neighbour, then does the
    same with the smaller ones. Distances to the smallest node shrink geometrically, so even
    a long chain takes few rounds. The loop ends when a round leaves the edges as they were;
    there is no limit on rounds. Output: ``node, component``.
    """
    checkpoint_root(spark)

    def signature(edges: DataFrame) -> tuple:
        # Order-free digest of the edge set; decimals keep the sum of hashes exact.
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    # Every edge points from its larger node u to its smaller node v.
    edges = undirected_pairs(pairs, "u", "v").select(F.col("v").alias("u"), F.col("u").alias("v")).checkpoint()
    before = signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        edges = (
            both.join(least, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        )
        edges = edges.checkpoint()
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        linked = edges.join(least, "u")
        edges = (
            linked.where(F.col("v") != F.col("least")).select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(least.select("u", F.col("least").alias("v"))).distinct().checkpoint()
        )
        after = signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def next_scores(edges: DataFrame, current: DataFrame, n: int, damping: float) -> DataFrame:
    """One PageRank round over ``n`` nodes, from the ``node, dangling, score`` rows of the round before.

    The joins are hash joins of exchanged rows: a broadcast would bring the scores to the driver in every round.
    """
    # Score held by nodes without outgoing edges, as a scalar subquery of the round.
    dangling_mass = current.where(F.col("dangling")).agg(F.sum("score")).scalar()
    scores = current.select(F.col("node").alias("src"), "score").hint("shuffle_hash")
    flow = edges.join(scores, "src").groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.col("score") * F.col("weight")).alias("inflow")
    )
    spread = F.coalesce(dangling_mass, F.lit(0.0)) / F.lit(float(n))
    return current.select("node", "dangling").join(flow.hint("shuffle_hash"), "node", "left").select(
        "node",
        "dangling",
        (
            F.lit((1.0 - damping) / n)
            + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + spread)
        ).alias("score"),
    )


def pagerank(
    spark: SparkSession,
    weighted_edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_rounds: int = 500,
    rounds_per_check: int = 10,
) -> DataFrame:
    """Weighted PageRank by power iteration; scores sum to 1.

    ``weighted_edges`` holds ``(src, dst, weight)`` with the weights leaving each source
    summing to 1; ``nodes`` holds every ``node``. A node without outgoing edges spreads
    its score evenly over all nodes. Rounds are planned lazily in blocks of
    ``rounds_per_check``; each block is checkpointed and the L1 change of its last
    round is compared with ``tolerance``.
    """
    checkpoint_root(spark)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    edges = weighted_edges.select("src", "dst", "weight").checkpoint()
    has_out = edges.select(F.col("src").alias("node")).distinct()
    dangling = nodes.join(has_out, "node", "left_anti").withColumn("dangling", F.lit(True))
    state = nodes.join(dangling, "node", "left").select(
        "node", F.coalesce("dangling", F.lit(False)).alias("dangling"), F.lit(1.0 / n).alias("score")
    ).checkpoint()

    for _ in range(0, max_rounds, rounds_per_check):
        prev = cur = state
        for _ in range(rounds_per_check):
            prev, cur = cur, next_scores(edges, cur, n, damping).checkpoint()
        change = (
            cur.join(prev.select("node", F.col("score").alias("old")).hint("shuffle_hash"), "node")
            .agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("d"))
            .first()["d"]
        )
        state = cur
        if change is None or change < tolerance:
            return state.select("node", "score")
    raise RuntimeError(f"PageRank has not converged after {max_rounds} rounds")
