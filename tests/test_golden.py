"""Known answers: the bundled follower graph, a two-component edge list, a small
property graph and hand-made call records covering each direction rule."""

import os

import pyspark
import pytest
from pyspark.sql import functions as F

from callweave.operators import calls as call_ops
from callweave.operators.components import component_labels, members_of
from callweave.operators.graph import Graph
from callweave.operators.pagerank import delta_pagerank
from callweave.operators.ranking import positions
from callweave.operators.triangles import triangle_counts
from callweave.plans.call_graph import communities
from callweave.sources.files import edge_list, user_csv

GRAPHX_DATA = os.path.join(os.path.dirname(pyspark.__file__), "data", "graphx")


def _tree(spark, files):
    return spark.createDataFrame([(p, c) for p, c in files.items()], "path string, content string")


@pytest.fixture(scope="module")
def followers(spark):
    with open(os.path.join(GRAPHX_DATA, "followers.txt")) as fh:
        edges_text = fh.read()
    with open(os.path.join(GRAPHX_DATA, "users.txt")) as fh:
        users_text = fh.read()
    edges, rejects = edge_list(_tree(spark, {"/g/graphs/followers.txt": edges_text}))
    users = user_csv(_tree(spark, {"/g/graphs/users.csv": users_text}))
    return Graph.from_edges(edges.select("src", "dst")), users, rejects


def _as_dict(df, key="id", value=None):
    cols = df.columns
    value = value or cols[1]
    return {r[key]: r[value] for r in df.collect()}


def test_follower_pagerank_matches_recorded_ranks(followers):
    g, _, _ = followers
    ranks = _as_dict(delta_pagerank(g.edges, g.vertices, tol=0.0001))
    recorded = {1: 1.4596227918476916, 2: 1.3907556008752426, 3: 0.9998520559494657,
                4: 0.15007622780470478, 6: 0.7017164142469724, 7: 1.2979769092759237}
    assert set(ranks) == set(recorded)
    for k, v in recorded.items():
        assert ranks[k] == pytest.approx(v, abs=1e-12)


def test_follower_triangles_components_degrees(followers):
    g, _, rejects = followers
    assert rejects.count() == 0
    assert _as_dict(triangle_counts(g.edges, g.vertices)) == {1: 0, 2: 0, 3: 1, 4: 0, 6: 1, 7: 1}
    assert _as_dict(component_labels(g.edges, g.vertices)) == {1: 1, 2: 1, 4: 1, 3: 3, 6: 3, 7: 3}
    assert _as_dict(g.in_degrees()) == {1: 2, 2: 1, 3: 2, 6: 1, 7: 2}
    assert _as_dict(g.out_degrees()) == {1: 1, 2: 1, 3: 1, 4: 1, 6: 2, 7: 2}
    assert _as_dict(g.degrees()) == {1: 3, 2: 2, 3: 3, 4: 1, 6: 3, 7: 4}
    best = {r["kind"]: (r["id"], r["degree"]) for r in g.max_degrees().collect()}
    assert best == {"in": (1, 2), "out": (6, 2), "total": (7, 4)}


def test_older_follower_mean_with_age_equal_to_id(followers):
    g, _, _ = followers
    aged = g.map_vertices({"age": F.col("id").cast("double")})
    msgs = aged.aggregate_messages(F.when(F.col("src_age") > F.col("dst_age"), F.col("src_age")), None,
                                   [F.avg("msg").alias("mean")])
    assert _as_dict(msgs) == {1: 3.0, 3: 6.5, 6: 7.0}


def test_users_file_inner_join_drops_user_without_edges(followers):
    g, users, _ = followers
    assert users.where("id = 8").select("full_name").first()[0] is None
    named = users.join(triangle_counts(g.edges, g.vertices), "id")
    assert sorted(r["id"] for r in named.collect()) == [1, 2, 3, 4, 6, 7]


def test_follower_triangle_community_and_ranking(followers):
    g, _, _ = followers
    found = communities(g)
    ranked = positions(found, ["community"], [F.col("triangles").desc(), F.col("id").asc()])
    rows = sorted((r["community"], r["id"], r["position"]) for r in ranked.collect())
    assert rows == [(3, 3, 1), (3, 6, 2), (3, 7, 3)]


@pytest.fixture(scope="module")
def two_components(spark):
    text = "1 2\n2 3\n3 1\n4 5\n5 6\n6 7"
    edges, _ = edge_list(_tree(spark, {"/e/graphs/edge.txt": text}))
    return Graph.from_edges(edges.select("src", "dst"))


def test_two_component_labels_and_seed(spark, two_components):
    g = two_components
    labels = component_labels(g.edges, g.vertices)
    assert _as_dict(labels) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 4}
    seeds = spark.createDataFrame([(2,), (2,), (99,)], "seed bigint")
    members = members_of(labels, seeds).collect()
    assert sorted((r["seed"], r["id"], r["component"]) for r in members) == [(2, 1, 1), (2, 2, 1), (2, 3, 1)]
    tri = triangle_counts(g.edges, g.vertices).join(members_of(labels, seeds).select("id"), "id", "left_semi") \
        .where("triangles > 0")
    ordered = positions(tri, [], [F.col("id").desc()]).orderBy("position").collect()
    assert [(r["id"], r["triangles"]) for r in ordered] == [(3, 1), (2, 1), (1, 1)]


@pytest.fixture(scope="module")
def property_graph(spark):
    """Six made-up relations between the staff of a small firm."""
    v = spark.createDataFrame([(11, "ada", "lead"), (12, "ben", "clerk"), (14, "cat", "clerk"), (15, "dan", "lead"),
                               (20, "eve", "driver")], "id bigint, name string, role string")
    e = spark.createDataFrame([(11, 12, "manages"), (11, 14, "manages"), (12, 14, "helps"), (15, 20, "hires"),
                               (20, 11, "drives"), (14, 11, "reports to")], "src bigint, dst bigint, relation string")
    return Graph.from_tables(v, e, {"role": "Missing"})


def test_property_graph_counts_degrees_weights(property_graph):
    g = property_graph
    counts = g.counts(F.col("role") == "clerk", F.col("src") > F.col("dst")).first()
    assert (counts["n_vertices"], counts["n_edges"]) == (2, 2)
    filled = g.outer_join_vertices(g.out_degrees(), {"out_degree": F.coalesce("out_degree", F.lit(0))})
    assert _as_dict(filled.vertices, value="out_degree") == {11: 2, 12: 1, 14: 1, 15: 1, 20: 1}
    weighted = filled.map_triplets({"w": F.lit(1.0) / F.col("src_out_degree")}).edges
    assert sorted((r["src"], r["dst"], r["w"]) for r in weighted.collect()) == \
        [(11, 12, 0.5), (11, 14, 0.5), (12, 14, 1.0), (14, 11, 1.0), (15, 20, 1.0), (20, 11, 1.0)]
    assert set(_as_dict(component_labels(g.edges, g.vertices)).values()) == {11}


def test_property_graph_missing_vertex_subgraph_and_mask(spark, property_graph):
    extra = spark.createDataFrame([(12, 3, "owes")], "src bigint, dst bigint, relation string")
    g = Graph.from_tables(property_graph.vertices, property_graph.edges.unionByName(extra), {"role": "Missing"})
    assert g.vertices.where("id = 3").first()["role"] == "Missing"
    labels = component_labels(g.edges, g.vertices)
    assert set(_as_dict(labels).values()) == {3}
    real = g.subgraph(vpred=F.col("role") != "Missing")
    assert real.edges.count() == 6
    masked = Graph(labels, g.edges).mask(real).vertices
    assert _as_dict(masked) == {11: 3, 12: 3, 14: 3, 15: 3, 20: 3}


# Made-up call records: subscriber 13800000001 and one other party per row.
CALL_CASES = [
    ("13800000002", "主叫", [(1, 2)], [(1, 2)]),
    ("13800000002", "被叫", [(2, 1)], [(2, 1)]),
    ("13800000002", "国内被叫", [(2, 1)], [(1, 2)]),
    ("13800000002", "呼转", [], [(1, 2)]),
    ("13800000002", "主叫被叫", [(1, 2), (2, 1)], [(1, 2)]),
    ("13800000002", None, [], [(1, 2)]),
    ("18100000002", "主叫", [(1, 2)], []),
    ("17100000002", "主叫", [], [(1, 2)]),
    ("013800000002", "主叫", [], [(1, 2)]),
    ("01000000002", "主叫", [], []),
    ("unknown", "主叫", [], []),
    ("1,000000000", "主叫", [], []),
    ("13800000002\n", "主叫", [], []),
]


@pytest.mark.parametrize("other,label,rule_a,rule_b", CALL_CASES)
def test_call_direction_rules(spark, other, label, rule_a, rule_b):
    me = 13800000001
    calls = spark.createDataFrame([(1, str(me), other, label)],
                                  "call_id bigint, cell_phone string, other_cell_phone string, init_type string")
    other_id = int(other.strip()) if other.strip().isdigit() else None

    def ids(pairs):
        return sorted((me if a == 1 else other_id, me if b == 1 else other_id) for a, b in pairs)

    got_a = sorted((r["src"], r["dst"]) for r in call_ops.rule_a_edges(calls).collect())
    got_b = sorted((r["src"], r["dst"]) for r in call_ops.rule_b_edges(calls).collect())
    assert got_a == ids(rule_a)
    assert got_b == ids(rule_b)
