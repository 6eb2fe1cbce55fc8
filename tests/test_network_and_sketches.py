"""Graph algorithms against brute-force versions, sketches against exact counts, and the delay model."""

from __future__ import annotations

import math
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import network
from flightdeck.plans import flight_queries as q


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    return q.enriched_input(spark, sf001).checkpoint()


@pytest.fixture(scope="module")
def edge_list(enriched):
    return [(r["src"], r["dst"], r["w"]) for r in network.route_edges(enriched).collect()]


def test_components_match_union_find(enriched, edge_list):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edge_list:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r[0]: (r[1], r[2]) for r in network.airport_components(enriched).collect()}
    assert got == expected


def test_components_on_a_small_graph(spark):
    # Two separate networks and a chain longer than one hop.
    rows = [("B", "C"), ("C", "D"), ("D", "E"), ("X", "Y")]
    df = spark.createDataFrame(rows, "Origin string, Dest string")
    got = {r[0]: (r[1], r[2]) for r in network.airport_components(df).collect()}
    assert got == {"B": ("B", 4), "C": ("B", 4), "D": ("B", 4), "E": ("B", 4), "X": ("X", 2), "Y": ("X", 2)}


def brute_force_rank(edges, damping=0.85, iterations=500):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    rank = {n: 1 / len(nodes) for n in nodes}
    for _ in range(iterations):
        dangling = sum(rank[n] for n in nodes if out[n] == 0)
        new = {n: (1 - damping) / len(nodes) + damping * dangling / len(nodes) for n in nodes}
        for s, d, w in edges:
            new[d] += damping * rank[s] * w / out[s]
        rank = new
    return rank


def test_rank_matches_power_iteration(enriched, edge_list):
    expected = brute_force_rank(edge_list)
    got = {r[0]: r[1] for r in network.airport_rank(enriched).collect()}
    assert set(got) == set(expected)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for node, value in expected.items():
        assert math.isclose(got[node], value, rel_tol=1e-6), node


def test_rank_with_dangling_airport(spark):
    rows = [("A", "B"), ("A", "B"), ("B", "C"), ("A", "C")]
    df = spark.createDataFrame(rows, "Origin string, Dest string")
    expected = brute_force_rank([("A", "B", 2), ("B", "C", 1), ("A", "C", 1)])
    got = {r[0]: r[1] for r in network.airport_rank(df).collect()}
    for node, value in expected.items():
        assert math.isclose(got[node], value, rel_tol=1e-6)


def test_hops_match_breadth_first_search(enriched, edge_list):
    adjacency = defaultdict(set)
    for s, d, _ in edge_list:
        adjacency[s].add(d)
    source = network.busiest_origin(network.route_edges(enriched))
    hops = {source: 0}
    queue = deque([source])
    while queue:
        node = queue.popleft()
        for nxt in adjacency[node]:
            if nxt not in hops:
                hops[nxt] = hops[node] + 1
                queue.append(nxt)
    got = {r[0]: r[1] for r in network.hub_min_hops(enriched).collect()}
    assert got == hops


def test_distinct_estimates_within_five_percent(spark, sf001):
    enriched = q.enriched_input(spark, sf001)
    est = {r[0]: r[1] for r in q.approx_distinct_tails_per_airline(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in enriched.groupBy("Reporting_Airline").agg(F.count_distinct("Tail_Number")).collect()}
    for airline, n in exact.items():
        assert abs(est[airline] - n) <= 0.05 * n, airline
    routes = q.approx_distinct_routes_by_month(spark, sf001).collect()
    exact_routes = {
        (r[0], r[1]): r[2]
        for r in enriched.filter("Year IS NOT NULL").groupBy("Year", "Month").agg(F.count_distinct("RouteID")).collect()
    }
    assert len(routes) == len(exact_routes)
    for r in routes:
        assert abs(r["routes_est"] - exact_routes[(r["Year"], r["Month"])]) <= 0.05 * exact_routes[(r["Year"], r["Month"])]


def test_percentiles_by_rank(spark, sf001):
    enriched = q.enriched_input(spark, sf001)
    values = defaultdict(list)
    for r in enriched.select("Reporting_Airline", "ArrDelayMinutes").collect():
        if r[1] is not None:
            values[r[0]].append(r[1])
    for r in q.approx_arrival_delay_percentiles(spark, sf001).collect():
        data = sorted(values[r["Reporting_Airline"]])
        n = len(data)
        assert r["n_values"] == n
        for q_, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q_ * n)
            positions = [i + 1 for i, v in enumerate(data) if v == got]
            assert any(abs(p - target) <= 0.01 * n for p in positions), (r["Reporting_Airline"], q_)


def test_delay_model_beats_chance(spark, sf001):
    row = q.delay_risk_model(spark, sf001).first()
    enriched = q.enriched_input(spark, sf001)
    flown = enriched.filter("NOT coalesce(Cancelled = 1, false) AND ArrDelayMinutes IS NOT NULL")
    assert row["train_rows"] == flown.filter("Year BETWEEN 2021 AND 2023").count()
    assert row["test_rows"] == flown.filter("Year = 2024").count()
    assert row["test_auc"] >= 0.60
