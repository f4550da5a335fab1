"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; connected nodes share a root.

    Each round every node points to the neighbour (or itself) that comes first in a random
    order, and the graph shrinks to the nodes pointed to. Only one row for each node and
    the remaining links are kept, so no neighbourhood is ever gathered, and the number of
    rounds grows with the logarithm of the largest component.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    rounds = []
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        draw = lambda node: F.struct(F.xxhash64(F.lit(len(rounds)), node).alias("draw"), F.col(node).alias("node"))
        first = ends.groupBy("a").agg(F.min(draw("b")).alias("other"))
        chosen = stored(first.select(F.col("a").alias("node"), F.least(draw("a"), F.col("other"))["node"].alias("root")), "pointers")
        rounds.append(chosen)
        to = lambda end: chosen.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        moved = links.join(to("a"), "a").join(to("b"), "b").where("a_root != b_root")
        links = stored(moved.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    # A node that nobody pointed to left the graph; its root moved on in later rounds.
    roots = rounds[-1]
    for chosen in reversed(rounds[:-1]):
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("final"))
        roots = chosen.join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return stored(roots, "roots")
