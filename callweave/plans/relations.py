"""Property-graph jobs over the subscriber relations multigraph.

The property graph has the ``subscribers`` table as vertices (``id`` is the
subscriber number, with ``username``, ``role`` and ``age``) and every
``relations`` row as a directed edge; repeats and self-loops count. Edge
endpoints without a subscriber row become vertices with role ``Missing`` and
NULL attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.operators.components import component_labels
from callweave.operators.graph import Graph, describe_edges
from callweave.operators.triangles import triangle_counts
from callweave.session import cut_lineage
from callweave.sources.tables import read_table

MISSING_ROLE = "Missing"


def _relations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relations")


def _subscriber_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers").select(
        F.col("subscriber_id").alias("id"), "username", "role", "age")


def property_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Subscribers plus missing endpoints (role ``Missing``) and all relations."""
    return Graph.from_tables(_subscriber_vertices(spark, data_dir), _relations(spark, data_dir),
                             {"role": MISSING_ROLE})


def _relations_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(_relations(spark, data_dir).select(F.explode(F.array("src", "dst")).alias("id")).distinct(),
                 _relations(spark, data_dir))


def _passes(role: str = "role"):
    return F.col(role).isNull() | (F.col(role) != F.lit(MISSING_ROLE))


def vertices_with_role(spark: SparkSession, data_dir: str, role: str = "business") -> DataFrame:
    """Subscribers whose role equals ``role`` exactly."""
    return read_table(spark, data_dir, "subscribers").where(F.col("role") == F.lit(role)) \
        .select("subscriber_id", "username", "role")


def descending_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations pointing from a larger to a smaller id."""
    return _relations_graph(spark, data_dir).filter_edges(F.col("src") > F.col("dst"))


def vertex_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """New vertex attributes from old ones; ids unchanged."""
    g = Graph(_subscriber_vertices(spark, data_dir), _relations(spark, data_dir))
    return g.map_vertices({"name_tag": F.concat("username", F.lit("-1")),
                           "role_tag": F.concat("role", F.lit("-2"))}).vertices.select("id", "name_tag", "role_tag")


def out_degree_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each relation weighted by one over its source's out-degree."""
    g = _relations_graph(spark, data_dir)
    g = g.outer_join_vertices(g.out_degrees(), {"out_degree": F.coalesce("out_degree", F.lit(0))})
    # Stored before its joins with the edges, so that adaptive execution can split a hub's edges.
    g = Graph(cut_lineage(g.vertices), g.edges)
    weighted = g.map_triplets({"weight": F.lit(1.0) / F.col("src_out_degree")})
    return weighted.edges.select("src", "dst", "relation", "weight")


def reversed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _relations_graph(spark, data_dir).reverse().edges


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _relations_graph(spark, data_dir).canonical().edges


def relation_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _relations_graph(spark, data_dir)
    return triangle_counts(g.edges, g.vertices)


def max_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _relations_graph(spark, data_dir).max_degrees()


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _relations_graph(spark, data_dir).in_degrees()


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _relations_graph(spark, data_dir).out_degrees()


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _relations_graph(spark, data_dir).degrees()


def describe_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """'A is the R of B' for relations between two named subscribers."""
    g = Graph(_subscriber_vertices(spark, data_dir), _relations(spark, data_dir))
    t = g.triplets().where(F.col("relation").isNotNull() & F.col("src_username").isNotNull()
                           & F.col("dst_username").isNotNull())
    return t.select("src", "dst", F.format_string("%s is the %s of %s", "src_username", "relation",
                                                  "dst_username").alias("text"))


def relation_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each relation with both endpoints' attributes, and a dash-joined rendering."""
    t = property_graph(spark, data_dir).triplets()
    line = describe_edges(t, [F.col("src"), F.col("src_username"), F.col("dst"), F.col("dst_username"),
                              F.col("relation")])
    return t.select("src", "dst", "relation", "src_username", "src_role", "dst_username", "dst_role",
                    line.alias("line"))


def out_degrees_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every property-graph vertex, 0 when it has no outgoing edge."""
    g = property_graph(spark, data_dir)
    return g.outer_join_vertices(g.out_degrees(), {"out_degree": F.coalesce("out_degree", F.lit(0))}) \
        .vertices.select("id", F.col("out_degree").cast("bigint"))


def relation_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose two ends are real subscribers (role not ``Missing``)."""
    return property_graph(spark, data_dir).subgraph(vpred=_passes()).edges


def subgraph_by_ids(spark: SparkSession, data_dir: str, region: str = "北京") -> DataFrame:
    """Relations induced by the subscribers of one region."""
    ids = read_table(spark, data_dir, "subscribers").where(F.col("region") == F.lit(region)) \
        .select(F.col("subscriber_id").alias("id"))
    return _relations_graph(spark, data_dir).subgraph_by_ids(ids).edges


def masked_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the whole property graph, masked to real subscribers."""
    g = property_graph(spark, data_dir)
    labels = component_labels(g.edges, g.vertices)
    labelled = Graph(labels, g.edges)
    real = g.subgraph(vpred=_passes())
    return labelled.mask(real).vertices.select("id", "component")


def graph_counts(spark: SparkSession, data_dir: str, role: str = "vip") -> DataFrame:
    """Vertices with ``role`` and edges from a larger to a smaller id."""
    return property_graph(spark, data_dir).counts(F.col("role") == F.lit(role), F.col("src") > F.col("dst"))


def neighbour_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of neighbour ages along relations in both directions."""
    g = Graph(_subscriber_vertices(spark, data_dir), _relations(spark, data_dir))
    both = F.col("src_age").isNotNull() & F.col("dst_age").isNotNull()
    return g.aggregate_messages(
        to_dst=F.when(both, F.col("src_age")), to_src=F.when(both, F.col("dst_age")),
        aggs=[F.count(F.lit(1)).alias("n_messages"), F.max("msg").alias("max_age"),
              F.sum("msg").cast("bigint").alias("sum_age")])


def older_follower_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean age of strictly older followers over incoming edges."""
    g = Graph(_subscriber_vertices(spark, data_dir), _relations(spark, data_dir))
    return g.aggregate_messages(
        to_dst=F.when(F.col("src_age") > F.col("dst_age"), F.col("src_age")), to_src=None,
        aggs=[F.count(F.lit(1)).alias("n_older"), F.avg("msg").cast("double").alias("mean_age")])


def relation_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return property_graph(spark, data_dir).vertices.select("id", "username", "role")


# -- reference SQL -------------------------------------------------------------------

_PROPERTY_VERTICES = """
WITH v AS (
  SELECT subscriber_id AS id, username, role, age FROM subscribers
  UNION ALL
  SELECT id, NULL, 'Missing', NULL FROM (SELECT src AS id FROM relations UNION SELECT dst FROM relations)
  WHERE id NOT IN (SELECT subscriber_id FROM subscribers)
)
"""

VERTICES_WITH_ROLE_SQL = "SELECT subscriber_id, username, role FROM subscribers WHERE role = 'business'"
DESCENDING_EDGES_SQL = "SELECT * FROM relations WHERE src > dst"
VERTEX_DISPLAY_NAMES_SQL = """
SELECT subscriber_id AS id, username || '-1' AS name_tag, role || '-2' AS role_tag FROM subscribers
"""
OUT_DEGREE_EDGE_WEIGHTS_SQL = """
SELECT src, dst, relation, 1.0 / count(*) OVER (PARTITION BY src) AS weight FROM relations
"""
REVERSED_EDGES_SQL = "SELECT dst AS src, src AS dst, relation, since_ts FROM relations"
CANONICAL_EDGES_SQL = "SELECT least(src, dst) AS src, greatest(src, dst) AS dst, relation, since_ts FROM relations"
RELATION_TRIANGLE_COUNT_SQL = """
WITH und AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM relations WHERE src <> dst),
verts AS (SELECT src AS id FROM relations UNION SELECT dst FROM relations),
tri AS (SELECT x.a AS u, x.b AS v, y.b AS w FROM und x JOIN und y ON x.a = y.a AND x.b < y.b
        JOIN und z ON z.a = x.b AND z.b = y.b),
per AS (SELECT id, count(*) AS c FROM (SELECT u AS id FROM tri UNION ALL SELECT v FROM tri UNION ALL SELECT w FROM tri)
        GROUP BY id)
SELECT verts.id, CAST(coalesce(per.c, 0) AS BIGINT) AS triangles FROM verts LEFT JOIN per USING (id)
"""
MAX_DEGREES_SQL = """
WITH d AS (
  SELECT 'in' AS kind, dst AS id, count(*) AS degree FROM relations GROUP BY dst
  UNION ALL SELECT 'out', src, count(*) FROM relations GROUP BY src
  UNION ALL SELECT 'total', id, count(*) FROM (SELECT src AS id FROM relations UNION ALL SELECT dst FROM relations)
            GROUP BY id
)
SELECT kind, arg_min(id, struct_pack(neg := -degree, id := id)) AS id, max(degree) AS degree FROM d GROUP BY kind
"""
IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM relations GROUP BY dst"
OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM relations GROUP BY src"
DEGREES_SQL = """
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM relations UNION ALL SELECT dst FROM relations) GROUP BY id
"""
DESCRIBE_RELATIONS_SQL = """
SELECT r.src, r.dst, a.username || ' is the ' || r.relation || ' of ' || b.username AS text
FROM relations r JOIN subscribers a ON r.src = a.subscriber_id JOIN subscribers b ON r.dst = b.subscriber_id
WHERE r.relation IS NOT NULL AND a.username IS NOT NULL AND b.username IS NOT NULL
"""
RELATION_TRIPLETS_SQL = _PROPERTY_VERTICES + """
SELECT r.src, r.dst, r.relation, a.username AS src_username, a.role AS src_role,
       b.username AS dst_username, b.role AS dst_role,
       concat_ws('-', CAST(r.src AS VARCHAR), coalesce(a.username, 'null'), CAST(r.dst AS VARCHAR),
                 coalesce(b.username, 'null'), coalesce(r.relation, 'null')) AS line
FROM relations r JOIN v a ON r.src = a.id JOIN v b ON r.dst = b.id
"""
OUT_DEGREES_FILLED_SQL = _PROPERTY_VERTICES + """
SELECT v.id, CAST(count(r.src) AS BIGINT) AS out_degree FROM v LEFT JOIN relations r ON r.src = v.id GROUP BY v.id
"""
RELATION_SUBGRAPH_SQL = _PROPERTY_VERTICES + """
SELECT r.* FROM relations r
WHERE r.src IN (SELECT id FROM v WHERE role IS NULL OR role <> 'Missing')
  AND r.dst IN (SELECT id FROM v WHERE role IS NULL OR role <> 'Missing')
"""
SUBGRAPH_BY_IDS_SQL = """
SELECT r.* FROM relations r
WHERE r.src IN (SELECT subscriber_id FROM subscribers WHERE region = '北京')
  AND r.dst IN (SELECT subscriber_id FROM subscribers WHERE region = '北京')
"""
MASKED_GRAPH_SQL = _PROPERTY_VERTICES + """,
und AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM relations WHERE src <> dst),
nb AS (SELECT a AS x, b AS y FROM und UNION SELECT b, a FROM und),
reach AS (
  WITH RECURSIVE r(id, comp) AS (
    SELECT id, id FROM v
    UNION
    SELECT nb.y, r.comp FROM r JOIN nb ON r.id = nb.x WHERE r.comp < nb.y
  )
  SELECT id, min(comp) AS component FROM r GROUP BY id
)
SELECT id, component FROM reach WHERE id IN (SELECT id FROM v WHERE role IS NULL OR role <> 'Missing')
"""
GRAPH_COUNTS_SQL = _PROPERTY_VERTICES + """
SELECT (SELECT count(*) FROM v WHERE role = 'vip') AS n_vertices,
       (SELECT count(*) FROM relations WHERE src > dst) AS n_edges
"""
NEIGHBOUR_MESSAGES_SQL = """
WITH m AS (
  SELECT r.dst AS id, a.age AS msg FROM relations r JOIN subscribers a ON r.src = a.subscriber_id
    JOIN subscribers b ON r.dst = b.subscriber_id WHERE a.age IS NOT NULL AND b.age IS NOT NULL
  UNION ALL
  SELECT r.src AS id, b.age FROM relations r JOIN subscribers a ON r.src = a.subscriber_id
    JOIN subscribers b ON r.dst = b.subscriber_id WHERE a.age IS NOT NULL AND b.age IS NOT NULL
)
SELECT id, count(*) AS n_messages, max(msg) AS max_age, CAST(sum(msg) AS BIGINT) AS sum_age FROM m GROUP BY id
"""
OLDER_FOLLOWER_MEAN_SQL = """
SELECT r.dst AS id, count(*) AS n_older, avg(a.age) AS mean_age
FROM relations r JOIN subscribers a ON r.src = a.subscriber_id JOIN subscribers b ON r.dst = b.subscriber_id
WHERE a.age > b.age GROUP BY r.dst
"""
RELATION_GRAPH_VERTICES_SQL = _PROPERTY_VERTICES + "SELECT id, username, role FROM v"
