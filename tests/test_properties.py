"""Graph operators against brute-force Python models on small random graphs."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from callweave.operators.components import component_labels
from callweave.operators.graph import Graph
from callweave.operators.pagerank import delta_pagerank
from callweave.operators.ranking import positions
from callweave.operators.triangles import triangle_counts
from pyspark.sql import functions as F

edge_lists = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _graph(spark, edges):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    return Graph.from_edges(df)


def _brute_triangles(edges):
    adj = {}
    for a, b in edges:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    verts = {v for e in edges for v in e}
    count = {v: 0 for v in verts}
    for a, b, c in itertools.combinations(sorted(adj), 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            for v in (a, b, c):
                count[v] += 1
    return count


def _brute_components(edges):
    parent = {v: v for e in edges for v in e}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def _brute_pagerank(edges, tol):
    verts = sorted({v for e in edges for v in e})
    out = {}
    for a, _ in edges:
        out[a] = out.get(a, 0) + 1
    rank = {v: 0.15 for v in verts}
    delta = dict(rank)
    while any(delta[v] > tol and out.get(v) for v in verts):
        recv = {}
        for a, b in edges:
            if delta[a] > tol:
                recv[b] = recv.get(b, 0.0) + delta[a] / out[a]
        delta = {v: 0.85 * recv.get(v, 0.0) for v in verts}
        for v in verts:
            rank[v] += delta[v]
    total = sum(rank.values())
    return {v: r * len(verts) / total for v, r in rank.items()}


@SETTINGS
@given(edge_lists)
def test_triangles_match_brute_force(spark, edges):
    got = {r["id"]: r["triangles"] for r in triangle_counts(_graph(spark, edges).edges).collect()}
    assert got == _brute_triangles(edges)


@SETTINGS
@given(edge_lists)
def test_triangles_ignore_direction_and_repeats(spark, edges):
    noisy = edges + [(b, a) for a, b in edges] + edges[:3] + [(e[0], e[0]) for e in edges[:2]]
    got = {r["id"]: r["triangles"] for r in triangle_counts(_graph(spark, noisy).edges).collect()}
    assert got == _brute_triangles(edges)


@SETTINGS
@given(edge_lists)
def test_components_match_union_find(spark, edges):
    g = _graph(spark, edges)
    got = {r["id"]: r["component"] for r in component_labels(g.edges, g.vertices).collect()}
    assert got == _brute_components(edges)


@SETTINGS
@given(edge_lists)
def test_pagerank_matches_model_and_sums_to_vertex_count(spark, edges):
    g = _graph(spark, edges)
    got = {r["id"]: r["rank"] for r in delta_pagerank(g.edges, g.vertices, tol=0.01).collect()}
    exp = _brute_pagerank(edges, 0.01)
    assert set(got) == set(exp)
    assert all(abs(got[v] - exp[v]) < 1e-9 for v in exp)
    assert abs(sum(got.values()) - len(exp)) < 1e-9


@SETTINGS
@given(edge_lists)
def test_degrees_sum_to_twice_edges_and_reverse_twice_is_identity(spark, edges):
    g = _graph(spark, edges)
    assert g.degrees().agg(F.sum("degree")).first()[0] == 2 * len(edges)
    back = sorted(tuple(r) for r in g.reverse().reverse().edges.collect())
    assert back == sorted(edges)


def test_long_chain_converges(spark):
    edges = [(i, i + 1) for i in range(300)]
    g = _graph(spark, edges)
    labels = component_labels(g.edges, g.vertices)
    assert labels.where("component <> 0").count() == 0


def test_star_hub_and_isolated_vertex(spark):
    edges = [(0, i) for i in range(1, 400)] + [(1000, 1001), (1001, 1002), (1002, 1000)]
    g = _graph(spark, edges)
    verts = g.vertices.unionByName(spark.createDataFrame([(5000, 1)], "id bigint, attr int"))
    labels = {r["id"]: r["component"] for r in component_labels(g.edges, verts).collect()}
    assert labels[5000] == 5000 and labels[399] == 0 and labels[1002] == 1000
    tri = {r["id"]: r["triangles"] for r in triangle_counts(g.edges).collect()}
    assert tri[0] == 0 and tri[1000] == 1


def test_two_triangles_bridge_vs_shared_middle_vertex(spark):
    from callweave.plans.call_graph import communities
    bridged = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4), (3, 4)]
    through = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4), (3, 9), (9, 4)]
    c1 = {r["community"] for r in communities(_graph(spark, bridged)).collect()}
    c2 = {r["community"] for r in communities(_graph(spark, through)).collect()}
    assert c1 == {1} and c2 == {1, 4}


def test_empty_graph(spark):
    g = _graph(spark, [(1, 2)])
    empty = Graph(g.vertices.where("false"), g.edges.where("false"))
    assert triangle_counts(empty.edges).count() == 0
    assert component_labels(empty.edges, empty.vertices).count() == 0
    assert delta_pagerank(empty.edges, empty.vertices).count() == 0
    assert empty.max_degrees().count() == 0


def test_positions_span_partitions_for_one_hot_group(spark):
    df = spark.range(0, 5000).select(F.lit(7).alias("g"), F.col("id"))
    ranked = positions(df, ["g"], [F.col("id").desc()])
    got = {r["id"]: r["position"] for r in ranked.collect()}
    assert all(got[i] == 5000 - i for i in range(5000))


def test_lognormal_graph_is_seeded_and_partition_independent(spark):
    from callweave.operators.generators import lognormal_graph
    a = lognormal_graph(spark, 100, seed=3)
    b = lognormal_graph(spark, 100, seed=3)
    b = Graph(b.vertices.repartition(7), b.edges.repartition(5))
    assert sorted(tuple(r) for r in a.edges.collect()) == sorted(tuple(r) for r in b.edges.collect())
    degs = {r["id"]: r["attr"] for r in a.vertices.collect()}
    assert len(degs) == 100 and all(0 <= d < 100 for d in degs.values())
    out = {r["id"]: r["out_degree"] for r in a.out_degrees().collect()}
    assert all(out.get(v, 0) == d for v, d in degs.items())
    assert a.edges.where("dst < 0 or dst >= 100").count() == 0
    # Median of floor(exp(4 + 1.3 Z)) is about e^4 = 55 before the < n redraw.
    assert 20 <= sorted(degs.values())[50] <= 60


def test_pagerank_bucketed_path_matches_broadcast_path(spark):
    edges = [(i, (i * 7 + 3) % 40) for i in range(40)] + [(0, i) for i in range(1, 40)]
    g = _graph(spark, edges)
    small = {r["id"]: r["rank"] for r in delta_pagerank(g.edges, g.vertices, tol=0.001).collect()}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = {r["id"]: r["rank"] for r in delta_pagerank(g.edges, g.vertices, tol=0.001,
                                                              edges_per_salt=4).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert set(small) == set(large)
    assert all(abs(small[v] - large[v]) < 1e-9 for v in small)


def test_positions_keep_null_groups(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), (1, 2), (1, 5)], "g int, id int")
    got = sorted((r["g"] is None, r["id"], r["position"]) for r in positions(df, ["g"], [F.col("id").asc()]).collect())
    assert got == [(False, 2, 1), (False, 5, 2), (True, 1, 1), (True, 3, 2)]


def test_pagerank_several_rounds_per_check_is_exact(spark):
    edges = [(i, (i * 5 + 1) % 30) for i in range(30)] + [(i, (i + 2) % 30) for i in range(0, 30, 3)]
    g = _graph(spark, edges)
    got = {r["id"]: r["rank"] for r in delta_pagerank(g.edges, g.vertices, tol=0.001, rounds_per_check=3).collect()}
    exp = _brute_pagerank(edges, 0.001)
    assert set(got) == set(exp) and all(abs(got[v] - exp[v]) < 1e-9 for v in exp)
