"""Graph operators against brute-force versions on small random graphs."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.operators import graph
from ledgerlake.operators.graph import connected_components, pagerank, reachable_within
from tests.plans import split_joins


def _random_graph(seed, n=40, m=45):
    rnd = random.Random(seed)
    names = [f"w{i:02d}" for i in range(n)]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(m)]
    edges += [("w00", rnd.choice(names)) for _ in range(15)]  # a hub
    return names, edges


def _frames(spark, names, edges):
    v = spark.createDataFrame([(x,) for x in names], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return v, e


def test_components_match_union_find(spark):
    names, edges = _random_graph(3)
    parent = {x: x for x in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in names:
        groups[find(x)].append(x)
    want = {x: min(g) for g in groups.values() for x in g}
    got = {r.id: r.component for r in connected_components(*_frames(spark, names, edges)).collect()}
    assert got == want


def test_pagerank_matches_dense_power_iteration(spark):
    names, edges = _random_graph(5, n=25, m=60)
    edges += edges[:10]  # repeats add weight
    idx = {x: i for i, x in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        new = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
        if np.abs(new - r).max() < 1e-15:
            break
        r = new
    got = {row.id: row.rank for row in pagerank(*_frames(spark, names, edges)).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for x in names:
        assert abs(got[x] - r[idx[x]]) / r[idx[x]] < 1e-3


def test_reachable_within_matches_bfs(spark):
    names, edges = _random_graph(8, n=50, m=70)
    seeds = ["w01", "w07"]
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    want = {}
    queue = deque((s, 0) for s in seeds)
    while queue:
        x, h = queue.popleft()
        if x in want and want[x] <= h:
            continue
        want[x] = h
        if h < 3:
            queue.extend((y, h + 1) for y in adj[x])
    e = spark.createDataFrame(edges, "src string, dst string")
    s = spark.createDataFrame([(x,) for x in seeds], "address string")
    got = {r.address: r.hops for r in reachable_within(e, s, 3).collect()}
    assert got == want


def test_joins_split_a_hub_over_tasks(spark):
    hub = spark.range(200_000).select((F.col("id") % 1000).alias("other"), F.col("id").alias("leaf"))
    name = lambda c: F.lpad(F.col(c).cast("string"), 30, "0")
    down = hub.select(name("leaf").alias("u"), F.when(F.col("other") < 900, "z").otherwise(name("other")).alias("v"))
    with split_joins(spark) as is_split:
        assert is_split(graph._small_star(down))
        assert is_split(graph._shares(down.select(F.col("v").alias("src"), F.col("u").alias("dst"), F.lit(1.0).alias("w")))[0])


def test_iterations_do_not_move_the_edges(spark):
    links = graph.kept_by_source(spark.range(1000).select((F.col("id") % 7).alias("src"), F.col("id").alias("dst")))
    ranks = spark.range(7).select(F.col("id").alias("src"), F.lit(0.5).alias("rank"))
    plan = links.join(ranks.hint("merge"), "src")._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    links.unpersist()
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
