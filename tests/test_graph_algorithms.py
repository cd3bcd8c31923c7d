"""Graph algorithms against small in-memory plain-Python implementations."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from conftest import data_root
from agora import jobs
from agora.operators import graph_algorithms
from agora.session import cut_lineage
from agora.operators import graph

FOLDERS = ["sf0.01", "odd"]


def _graph(folder):
    tables = os.path.join(data_root(), folder)
    edges = duckdb_rows(tables, graph.COMMENT_EDGES_SQL)[1]
    verts = [r[0] for r in duckdb_rows(tables, graph.COMMENT_VERTICES_SQL)[1]]
    return tables, edges, verts


def _undirected(edges):
    adj = defaultdict(set)
    for s, _, d in edges:
        if s != d:
            adj[s].add(d)
            adj[d].add(s)
    return adj


@pytest.mark.parametrize("folder", FOLDERS)
def test_components(spark, folder):
    tables, edges, verts = _graph(folder)
    adj = _undirected(edges)
    comp = {}
    for v in sorted(verts):
        if v in comp:
            continue
        seen, queue = {v}, deque([v])
        while queue:
            x = queue.popleft()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    queue.append(y)
        for x in seen:
            comp[x] = min(seen)
    got = {r.id: r.component_id for r in jobs.comment_graph_components(spark, tables).collect()}
    assert got == comp


@pytest.mark.parametrize("folder", FOLDERS)
def test_hop_distance(spark, folder):
    tables, edges, _ = _graph(folder)
    out = defaultdict(int)
    for s, w, _ in edges:
        out[s] += w
    source = min(out, key=lambda k: (-out[k], k))
    adj = defaultdict(set)
    for s, _, d in edges:
        adj[s].add(d)
    dist, queue = {source: 0}, deque([source])
    while queue:
        x = queue.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    got = {r.id: r.hops for r in jobs.comment_graph_hop_distance(spark, tables).collect()}
    assert got == dist


@pytest.mark.parametrize("folder", FOLDERS)
def test_pagerank(spark, folder):
    tables, edges, verts = _graph(folder)
    n = len(verts)
    out_w = defaultdict(int)
    for s, w, _ in edges:
        out_w[s] += w
    r = {v: 1.0 / n for v in verts}
    for _ in range(500):
        dangling = sum(r[v] for v in verts if v not in out_w)
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in verts}
        for s, w, d in edges:
            nxt[d] += 0.85 * r[s] * w / out_w[s]
        r = nxt
    got = {row.id: row.rank for row in jobs.comment_graph_pagerank(spark, tables).collect()}
    assert set(got) == set(r)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
    for v, x in r.items():
        assert got[v] == pytest.approx(x, rel=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_triangles(spark, folder):
    tables, edges, _ = _graph(folder)
    adj = _undirected(edges)
    expected = {}
    for s, _, d in edges:
        for v in (s, d):
            nb = adj[v]
            expected[v] = sum(1 for a in nb for b in nb if a < b and b in adj[a])
    got = {r.id: r.triangles for r in jobs.comment_graph_triangles(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_kcore(spark, folder):
    tables, edges, _ = _graph(folder)
    adj = {v: set(n) for v, n in _undirected(edges).items()}
    nodes = {v for s, _, d in edges for v in (s, d)}
    core, deg, k = {}, {v: len(adj.get(v, ())) for v in nodes}, 0
    remaining = set(nodes)
    while remaining:
        v = min(remaining, key=lambda x: deg[x])
        k = max(k, deg[v])
        core[v] = k
        remaining.remove(v)
        for u in adj.get(v, ()):
            if u in remaining:
                deg[u] -= 1
    got = {r.id: r.core for r in jobs.comment_graph_kcore(spark, tables).collect()}
    assert got == core


def test_communities_form(spark, sf001):
    rows = jobs.comment_graph_communities(spark, sf001).collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    assert {r.community for r in rows} <= set(ids)
    assert len({r.community for r in rows}) < len(ids)


def test_pagerank_sends_no_table_of_vertices_through_the_driver(spark, monkeypatch, capsys):
    def explained(df):
        df.explain()
        return cut_lineage(df)

    monkeypatch.setattr(graph_algorithms, "cut_lineage", explained)
    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 1, 2), (1, 4, 1)], "comment_user_id long, number_of_comments long, post_user_id long")
    graph_algorithms.pagerank(spark.range(1, 5), edges)
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_core_numbers_leave_settled_vertices_alone(spark, shuffled):
    """A large ring of settled vertices with a tail that comes off one vertex a round."""
    ring, tail = 200_000, 8
    edges = spark.range(ring + tail).select(F.col("id").alias("comment_user_id"), F.lit(1).alias("number_of_comments"),
                                            F.when(F.col("id") == ring - 1, 0).otherwise(F.col("id") + 1).alias("post_user_id"))
    edges = edges.union(spark.createDataFrame([(0, 1, ring)], edges.schema))
    found = []
    sent = shuffled(lambda: found.extend(graph_algorithms.core_numbers(edges).groupBy("core").count().collect()))
    assert {r.core: r["count"] for r in found} == {1: tail + 1, 2: ring}
    assert sent < 4_000_000


def test_triangles_pair_neighbours_once(spark, shuffled):
    """Everyone linked to everyone: the pairs of neighbours far outnumber the edges."""
    n = 150
    ids = spark.range(1, n + 1)
    edges = ids.select(F.col("id").alias("comment_user_id"), F.lit(1).alias("number_of_comments")).crossJoin(ids.withColumnRenamed("id", "post_user_id"))
    found = []
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more edges than can be broadcast
    try:
        sent = shuffled(lambda: found.extend(graph_algorithms.triangle_counts(edges).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert {(r.id, r.triangles) for r in found} == {(i, (n - 1) * (n - 2) // 2) for i in range(1, n + 1)}
    assert sent < 6_000_000


def test_triangles_of_odd_edges(spark):
    """Repeated, mutual, one-sided and looped edges, one without an owner, and none at all."""
    rows = [(1, 1, 2), (1, 1, 2), (2, 1, 1), (2, 1, 3), (3, 1, -1), (3, 1, 1), (4, 2, 4), (5, 1, None)]
    schema = "comment_user_id long, number_of_comments long, post_user_id long"
    got = {r.id: r.triangles for r in graph_algorithms.triangle_counts(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, -1: 0, 4: 0, 5: 0, None: 0}
    assert graph_algorithms.triangle_counts(spark.createDataFrame([], schema)).count() == 0
