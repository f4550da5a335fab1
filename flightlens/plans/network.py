"""Route-network queries: PageRank importance, hops from the busiest hub,
connected airport groups, and approximate heavy-hitter routes.

The graph is built from flown flights (not cancelled, origin differing from
destination) reduced to one weighted edge per directed route, so the
iterative part works on routes, not flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.flights import not_header
from flightlens.operators.aggregate import count_by, most_common
from flightlens.operators.graph import bfs_hops, connected_components, pagerank
from flightlens.session import work_root
from flightlens.sources.tables import read_flight_records


def flown_rows(records: DataFrame) -> DataFrame:
    """Non-header, not cancelled flights whose origin differs from their destination."""
    return records.where(not_header() & ~F.col("Cancelled").eqNullSafe("1")
                         & (F.col("Origin") != F.col("Dest")))


def route_edges(records: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: flown flights per directed route."""
    flown = flown_rows(records).select(F.col("Origin").alias("src"), F.col("Dest").alias("dst"))
    return count_by(flown, ["src", "dst"], "weight")


def stored_edges(spark: SparkSession, records: DataFrame) -> DataFrame:
    """The route edges, kept in the session's shared work folder like every
    step of the iterations over them."""
    work_root(spark)
    return route_edges(records).checkpoint()


def route_network_pagerank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """Importance of each airport in the route network: PageRank with routes
    weighted by flights flown."""
    edges = stored_edges(spark, read_flight_records(spark, folder))
    ranks = pagerank(edges, damping)
    return ranks.select(F.col("node").alias("airport"), "rank")


def airport_hops_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest flight legs from the busiest hub (the origin with most flown
    flights, ties to the smallest code) to every reachable airport."""
    records = read_flight_records(spark, folder)
    flown = flown_rows(records)
    departures = count_by(flown.select(F.col("Origin").alias("node")), ["node"], "n")
    hub = most_common(departures, "node", "n", default_item=None).select("node") \
        .where(F.col("node").isNotNull())
    edges = stored_edges(spark, records)
    hops = bfs_hops(edges, hub)
    return hops.select(F.col("node").alias("airport"), F.col("hops").cast("int"))


def route_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of airports linked by flown routes, ignoring direction; each
    group is named by its smallest airport code."""
    edges = stored_edges(spark, read_flight_records(spark, folder))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("airport"), "component", "component_size"))


def approx_top_routes(spark: SparkSession, folder: str, share: float = 0.01,
                      tracked: int = 10_000) -> DataFrame:
    """Directed routes carrying about ``share`` of all flights or more, with
    estimated counts from a mergeable sketch that tracks ``tracked`` routes. At
    most ``1 / share`` routes can have that share; twice as many are looked at."""
    rows = read_flight_records(spark, folder).where(not_header()) \
        .select(F.to_json(F.struct(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"))).alias("route"))
    top = rows.agg(F.expr(f"approx_top_k(route, {int(2 / share)}, {tracked})").alias("top"),
                   F.count(F.lit(1)).alias("n"))
    route = F.from_json("item.item", "origin string, dest string")
    return (top.select("n", F.explode("top").alias("item"))
            .where(F.col("item.count") >= share * F.col("n"))
            .select(route["origin"].alias("origin"), route["dest"].alias("dest"),
                    F.col("item.count").cast("double").alias("flights")))
