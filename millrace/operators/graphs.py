"""Iterative graph operators. Iterations are materialized, so executor loss only repeats one."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from millrace.operators.joins import broadcast_if_small, total_bytes
from millrace.operators.ordered import RangeBuckets
from millrace.session import (
    cached,
    materialize,
    materialize_measured,
    get_shuffle_partitions,
    drop_size_estimate,
)

MAX_PAGE_RANK_ITERATIONS = 300


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of edges ``(a, b)`` with its ``component``, the minimum reachable node.

    Alternates large-star and small-star steps until every component is a star centered on its
    minimum node. This takes a logarithmic number of iterations even on a long chain (Kiveris et
    al., "Connected components in MapReduce and beyond", 2014). The edge count never grows, and
    no node's adjacency list is collected in one place.
    """
    edges = materialize(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    for step in cycle((_large_star, _small_star)):
        endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, below)")
        is_leaf = (count("*") == 1).alias("is_leaf")
        parents, metrics = materialize_measured(
            endpoints.groupBy("node").agg(F.min("below").alias("parent"), is_leaf),
            nodes=count("*"),
            name_bytes=total_bytes("node") + total_bytes("parent"),
            inner_nodes=count_if(col("parent").isNotNull() & ~col("is_leaf")),
        )
        parents = parents.select("node", coalesce("parent", "node").alias("parent"))
        parents = drop_size_estimate(parents)
        if not metrics["inner_nodes"]:
            return parents.toDF("node", "component")
        parents = broadcast_if_small(parents, metrics["nodes"], metrics["name_bytes"])
        edges = materialize(step(edges, parents).distinct())


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return edges.join(parents.toDF("low", "parent"), "low").selectExpr(
        "high", "parent AS low"
    )


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return edges.join(parents.toDF("high", "parent"), "high").selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over edges ``(source, target, weight)``.

    The random walk follows an edge with probability ``damping``. Otherwise, and from dangling
    nodes, it teleports to a random node. The relative error of every score is guaranteed to be
    within ``tolerance``: if an iteration changes no score by more than a fraction f of the
    per-node teleport mass, every score is within f of a multiple of its limit.

    Edges are partitioned once by source, with a salt for high-degree sources, so each iteration
    shuffles only scores. After executor loss, the cache is rebuilt from the materialized edges.
    """
    edges, metrics = materialize_measured(edges, count=count("*"))
    buckets = RangeBuckets.fit(edges, ["source"], ["target"], metrics["count"])
    num_salts = buckets.slice_count() if buckets.is_split else lit(1)
    partitioned_edges = (
        edges.withColumn("salt", pmod(F.hash("target"), num_salts))
        .repartition(get_shuffle_partitions(edges.sparkSession), "source", "salt")
        .sortWithinPartitions("source", "salt")
    )
    with cached(partitioned_edges):
        return _run_power_iteration(
            nodes, partitioned_edges, num_salts, damping, tolerance
        )


def _run_power_iteration(
    nodes: DataFrame,
    edges: DataFrame,
    num_salts: Column,
    damping: float,
    tolerance: float,
) -> DataFrame:
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    nodes, node_stats = materialize_measured(
        nodes.select("node").join(out_weights, "node", "left"),
        nodes=count("*"),
        linked=count("outflow"),
        name_bytes=total_bytes("node"),
    )
    num_nodes = max(node_stats["nodes"], 1)
    scores = nodes.withColumn("score", lit(1 / num_nodes))
    non_dangling_mass = node_stats["linked"] / num_nodes
    for _ in range(MAX_PAGE_RANK_ITERATIONS):
        teleport_mass = (1 - damping * non_dangling_mass) / num_nodes
        source_scores = scores.selectExpr(
            "node AS source", "score / outflow AS per_weight"
        )
        source_scores = source_scores.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        source_scores = broadcast_if_small(
            source_scores, num_nodes, node_stats["name_bytes"]
        )
        contributions = edges.join(source_scores, ["source", "salt"]).selectExpr(
            "target AS node", "weight * per_weight AS inflow"
        )
        next_scores = (
            contributions.unionByName(
                scores.select("node", "outflow", "score"), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(
                F.max("outflow").alias("outflow"),
                F.max("score").alias("previous"),
                (teleport_mass + damping * zeroifnull(F.sum("inflow"))).alias("score"),
            )
        )
        scores, metrics = materialize_measured(
            next_scores,
            change=expr("max(abs(score - previous))"),
            linked_share=expr("sum(if(outflow IS NULL, 0, score))"),
        )
        if (metrics["change"] or 0) <= teleport_mass * tolerance / (2 + tolerance):
            return scores.select("node", "score")
        non_dangling_mass = metrics["linked_share"]
    raise RuntimeError(f"scores did not settle within {MAX_PAGE_RANK_ITERATIONS} steps")
