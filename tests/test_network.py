"""Graph jobs against a brute-force search over the same edges."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

import numpy as np
import pytest

from paysight.operators.graph import (component_sizes, connected_components, hops_from_seeds, influence, kept_arcs,
                                      triangles, user_pairs)
from paysight.plans import network
from paysight.sources.tables import open_tables


def brute_components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for start in adj:
        if start in comp:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    queue.append(v)
        root = min(seen)
        for v in seen:
            comp[v] = (root, len(seen))
    return comp


def brute_hops(edges, seeds, max_hops):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    best = {}
    for s in seeds:
        dist, queue = {s: 0}, deque([s])
        while queue:
            u = queue.popleft()
            if dist[u] == max_hops:
                continue
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
        for v, d in dist.items():
            if v not in best or (d, s) < best[v]:
                best[v] = (d, s)
    return best


def test_components_small_graph(spark):
    # a chain, a star around a hub, an isolated pair and a cycle
    edges = [(5, 9), (9, 12), (12, 20), (1, 30), (1, 31), (1, 32), (1, 33), (40, 41), (50, 51), (51, 52), (50, 52)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: (r.component_id, r.component_size) for r in component_sizes(connected_components(df)).collect()}
    assert got == brute_components(edges)


def test_hops_small_graph(spark):
    edges = [(1, 2), (2, 3), (3, 4), (4, 5), (10, 3), (10, 11)]
    df = spark.createDataFrame(edges, "a long, b long")
    seeds = spark.createDataFrame([(1,), (10,)], "user_id long")
    got = {r.node: (r.hops, r.nearest_seed) for r in hops_from_seeds(df, seeds, 3).collect()}
    assert got == brute_hops(edges, [1, 10], 3)


def test_components_and_proximity_on_tables(spark, sf001):
    t = open_tables(spark, sf001)
    from paysight.operators.graph import user_edges
    edges = [(r.a, r.b) for r in user_edges(t.transactions, t.wallets, t.users).collect()]
    comps = {r.user_id: (r.component_id, r.component_size)
             for r in network.payment_network_components(t).collect()}
    assert comps == brute_components(edges)
    seeds = [r.user_id for r in network.fraud_seeds(t).collect()]
    near = {r.user_id: (r.hops, r.nearest_seed) for r in network.fraud_proximity(t).collect()}
    assert near == brute_hops(edges, seeds, 3)


def test_long_shuffled_chain_is_one_component(spark):
    order = random.Random(4).sample(range(5000), 5000)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a bigint, b bigint")
    found = connected_components(links)
    assert found.filter("component_id = 0").count() == found.count() == 5000


def random_edges(draw, nodes, count, hub):
    """Distinct edges with a hub that is linked to every other node."""
    edges = {tuple(sorted(draw.sample(range(nodes), 2))) for _ in range(count)}
    return sorted(edges | {(min(hub, k), max(hub, k)) for k in range(nodes) if k != hub})


def test_triangles_around_a_hub(spark):
    edges = random_edges(random.Random(5), 80, 300, hub=17)
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    wanted = {k: (len(n), sum(len(near[v] & n) for v in n) // 2) for k, n in near.items()}
    found = triangles(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: (r.neighbours, r.triangles) for r in found.collect()} == wanted


def dense_influence(edges, seeds, follow=0.85):
    """Nodes, weights and the exact solution of the linear equations."""
    nodes = sorted({k for a, b, _ in edges for k in (a, b)})
    place = {k: i for i, k in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, w in edges:
        weights[place[a], place[b]] = weights[place[b], place[a]] = w
    start = np.zeros(len(nodes))
    start[[place[s] for s in seeds if s in place]] = 1 - follow
    start /= max(1, (start > 0).sum())
    total = weights.sum(axis=0)
    return nodes, total, np.linalg.solve(np.eye(len(nodes)) - follow * weights / total, start)


def test_influence_matches_the_linear_equations(spark):
    draw = random.Random(6)
    # A cluster with a hub, a long chain that leaves it, and an island without seeds.
    edges = random_edges(draw, 40, 90, hub=3) + [(k, k + 1) for k in range(39, 60)] + [(100, 101), (101, 102)]
    rows = [(a, b, draw.choice([1, 1, 2, 30])) for a, b in edges]
    found = influence(spark.createDataFrame(rows, "a long, b long, weight long"),
                      spark.createDataFrame([(5,), (7,), (999,)], "user_id long")).collect()
    nodes, weights, values = dense_influence(rows, [5, 7, 999])
    wanted = {k: (w, v) for k, w, v in zip(nodes, weights, values) if v > 0}
    assert {r.node for r in found} == set(wanted) == set(range(61))
    for r in found:
        assert r.weight == wanted[r.node][0] and r.influence == pytest.approx(wanted[r.node][1], rel=0.002)
    none = influence(spark.createDataFrame(rows, "a long, b long, weight long"), spark.createDataFrame([(999,)], "user_id long"))
    assert none.count() == 0


def test_joins_leave_the_arcs_in_place(spark):
    arcs = kept_arcs(spark.createDataFrame([(1, 2, 1), (2, 3, 1)], "a long, b long, weight long"))
    try:
        assert arcs.count() == 4
        joined = arcs.join(spark.createDataFrame([(1,), (2,)], "src long").hint("merge"), "src")
        assert sorted(joined.collect()) == [(1, 2, 1), (2, 1, 1), (2, 3, 1)]
        # Only the other side is shuffled.
        assert joined._jdf.queryExecution().executedPlan().executedPlan().toString().count("ENSURE_REQUIREMENTS") == 1
    finally:
        arcs.unpersist()


def test_influence_and_triangles_of_the_tables(spark, sf0001):
    t = open_tables(spark, sf0001)
    edges = Counter((r.a, r.b) for r in user_pairs(t.transactions, t.wallets, t.users).collect())
    seeds = [r.user_id for r in network.fraud_seeds(t).collect()]
    nodes, weights, values = dense_influence([(*e, n) for e, n in edges.items()], seeds)
    found = {r.user_id: r for r in network.fraud_influence(t).collect()}
    whole = sum(w for w, v in zip(weights, values) if v > 1e-15)
    assert sum(r.influence for r in found.values()) == pytest.approx(1, rel=0.01)
    for k, w, v in zip(nodes, weights, values):
        assert (k in found) == (v > 1e-15)
        if k in found:
            assert found[k].influence == pytest.approx(v, rel=0.01) and found[k].lift == pytest.approx(v * whole / w, rel=0.01)
    rows = network.payment_triangles(t).collect()
    assert {r.user_id for r in rows} == set(nodes) and sum(r.triangles for r in rows) % 3 == 0
    assert all(r.clustering is None if r.neighbours < 2 else 0 <= r.clustering <= 1 for r in rows)
