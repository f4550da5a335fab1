"""Iterative graph algorithms on DataFrames: PageRank, breadth-first hops and
connected components.

Each iteration is a join of an edge table with a per-node table followed by a
grouped aggregate; per-node tables are checkpointed every iteration so the
plan stays short. Only scalars (a node count, a convergence measure) come
back to the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nodes_of(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct endpoints of the edges as ``node``."""
    return (edges.select(F.col(src).alias("node"))
            .unionByName(edges.select(F.col(dst).alias("node"))).distinct())


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """Weighted PageRank over ``(src, dst, weight)`` edges: every node gets
    ``(1 - damping) / N`` plus ``damping`` times the rank flowing in along its
    weighted in-edges and an equal share of the rank of nodes without
    out-edges. Iterates to a fixed point (largest relative change below
    ``tol``); ranks sum to 1. Returns ``(node, rank)``.

    Each iteration is one job writing the new ranks (next to the old ones) as
    a checkpoint and one aggregate over that small checkpoint, which returns
    the convergence measure and the rank held by sink nodes."""
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = (edges.join(out_w, "src")
             .select("src", "dst", (F.col("weight") / F.col("out")).alias("p")).checkpoint())
    nodes = (nodes_of(edges)
             .join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("sink")), "node", "left")
             .select("node", F.coalesce(F.col("sink"), F.lit(True)).alias("sink")).checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    sink_mass = ranks.where("sink").agg(F.sum("rank")).first()[0] or 0.0
    while True:
        flow = (links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new = (ranks.select("node", "sink", F.col("rank").alias("old"))
               .join(flow, "node", "left")
               .select("node", "sink", "old",
                       (F.lit(base) + damping * (F.coalesce(F.col("inflow"), F.lit(0.0))
                                                 + F.lit(sink_mass / n))).alias("rank"))
               .checkpoint())
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("change"),
                        F.sum(F.when(F.col("sink"), F.col("rank"))).alias("sink_mass")).first()
        ranks = new.select("node", "sink", "rank")
        sink_mass = stats["sink_mass"] or 0.0
        if stats["change"] is None or stats["change"] < tol:
            break
    return ranks.select("node", "rank")


def bfs_hops(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest directed edges from the single node in ``source`` (column
    ``node``) to every reachable node, as ``(node, hops)``."""
    links = edges.select("src", "dst").distinct().checkpoint()
    visited = source.select("node", F.lit(0).alias("hops")).checkpoint()
    frontier = visited
    for step in count(1):
        reached = (links.join(frontier.select(F.col("node").alias("src")), "src")
                   .select(F.col("dst").alias("node")).distinct())
        new = reached.join(visited, "node", "left_anti").withColumn("hops", F.lit(step)).checkpoint()
        if new.isEmpty():
            break
        visited = visited.unionByName(new).checkpoint()
        frontier = new
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph of ``(src, dst)`` edges as
    ``(node, component)``, the component named by its smallest node in byte
    order. Minimum-label propagation until no label changes."""
    und = (edges.select("src", "dst")
           .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .distinct().checkpoint())
    labels = nodes_of(und).select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = (und.join(labels.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        new = (labels.join(offered, "node", "left")
               .select("node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label")))
                       .alias("label")).checkpoint())
        stable = (new.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).isEmpty())
        labels = new
        if stable:
            break
    return labels.select("node", F.col("label").alias("component"))
