"""Graph algorithms against direct computations, and the approximate
queries against their exact answers and error bounds."""

from __future__ import annotations

import math

import numpy as np

from flightlens.operators.graph import bfs_hops, connected_components, pagerank
from flightlens.plans import network, taxi, traffic
from flightlens.sources.tables import read_flight_records
from tests.compare import duck


def dense_pagerank(edges, damping=0.85, iters=2000):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for u, _, w in edges:
        out[idx[u]] += w
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w / out[idx[u]]
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        sink = r[out == 0].sum()
        r = (1 - damping) / n + damping * (m @ r + sink / n)
    return dict(zip(nodes, r))


def test_pagerank_small_graph_with_a_sink(spark):
    # Made-up graph: D has no out-edges.
    edges = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "D", 1), ("B", "D", 5)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = dense_pagerank(edges)
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-6)


def test_route_pagerank_matches_dense_solution(spark, small):
    records = read_flight_records(spark, small)
    edges = [(r["src"], r["dst"], r["weight"]) for r in network.route_edges(records).collect()]
    want = dense_pagerank(edges)
    got = {r["airport"]: r["rank"] for r in network.route_network_pagerank(spark, small).collect()}
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-4)


def test_bfs_and_components_on_made_up_graph(spark):
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "A"), ("D", "E"), ("X", "Y")],
                                  "src string, dst string")
    hops = {r["node"]: r["hops"] for r in
            bfs_hops(edges, spark.createDataFrame([("B",)], "node string")).collect()}
    assert hops == {"B": 0, "C": 1, "A": 2}
    comp = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert comp == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "D", "X": "X", "Y": "X"}


def test_approx_top_routes_bounds(spark, medium):
    con = duck(medium)
    exact = dict(((o, d), c) for o, d, c in con.execute(
        "SELECT Origin, Dest, COUNT(*) FROM flight_records WHERE Year IS DISTINCT FROM 'Year' "
        "GROUP BY 1, 2").fetchall())
    n = sum(exact.values())
    got = {(r["origin"], r["dest"]): r["flights"] for r in
           network.approx_top_routes(spark, medium, share=0.002).collect()}
    for route, c in exact.items():
        if c >= 0.002 * n:
            assert route in got
    for route, f in got.items():
        assert exact[route] >= 0.001 * n
        assert abs(f - exact[route]) <= 0.001 * n


def test_approx_quantiles_within_rank_tolerance(spark, small):
    got = {r["origin"]: r for r in taxi.approx_taxi_out_quantiles_by_origin(spark, small).collect()}
    con = duck(small)
    vals = {}
    for o, v in con.execute(
            "SELECT Origin, TRY_CAST(TaxiOut AS DOUBLE) FROM flight_records "
            "WHERE Year IS DISTINCT FROM 'Year' AND regexp_full_match(TaxiOut, "
            "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')").fetchall():
        vals.setdefault(o, []).append(v)
    for o, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert got[o]["observations"] == n
        tol = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == got[o][col]]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_approx_distinct_tails_within_five_percent(spark, medium):
    got = {(r["year"], r["carrier"]): r["distinct_tails"] for r in
           traffic.approx_distinct_tails_by_carrier_year(spark, medium).collect()}
    con = duck(medium)
    exact = {(y, c): n for y, c, n in con.execute(
        "SELECT CAST(Year AS INTEGER), UniqueCarrier, COUNT(DISTINCT TailNum) FROM flight_records "
        "WHERE Year IS DISTINCT FROM 'Year' AND regexp_full_match(Year, '[+-]?[0-9]+') "
        "AND TailNum IS NOT NULL AND TailNum NOT IN ('NA', '0', 'UNKNOW', '') GROUP BY 1, 2").fetchall()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n
