"""Call-graph jobs: from the call-detail export to per-number graph metrics.

Each job takes a session and the folder holding the raw tables, reads
``call_records`` with its declared schema, builds the rule-A or rule-B call
graph as a lazy DataFrame plan and returns the result. Jobs that publish a
table write it to a fresh run folder under the shared checkpoint folder and
return what was written.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.operators import calls as call_ops
from callweave.operators.components import component_labels, component_sizes, members_of
from callweave.operators.distances import hops_from
from callweave.operators.graph import Graph, sort_vertices, vertex_lookup
from callweave.operators.pagerank import delta_pagerank
from callweave.operators.ranking import positions
from callweave.operators.triangles import triangle_counts
from callweave.session import cut_lineage, run_folder
from callweave.sinks.files import write_parquet, write_tuple_text
from callweave.sources.tables import read_table

DEFAULT_SEED = 13800000000


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_records")


def rule_a_graph(spark: SparkSession, data_dir: str, materialise: bool = False) -> Graph:
    """The rule-A call graph; ``materialise`` checkpoints its edges for reuse."""
    g = call_ops.rule_a_graph(_calls(spark, data_dir))
    if materialise:
        edges = cut_lineage(g.edges)
        g = Graph.from_edges(edges).map_vertices({"attr": F.lit(1).cast("bigint")})
    return g


# -- scans and edges ------------------------------------------------------------

def mobile_calls_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records whose other party's raw text is a pattern-A mobile number."""
    return call_ops.mobile_calls_text(_calls(spark, data_dir))


def mobile_calls_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records whose other party, parsed as a number, is a pattern-B mobile."""
    return call_ops.mobile_calls_numeric(_calls(spark, data_dir))


def call_edges_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-A edges per record, without deduplication."""
    return call_ops.rule_a_edges(_calls(spark, data_dir), keep=["call_id"])


def call_edges_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-B edges per record, without deduplication."""
    return call_ops.rule_b_edges(_calls(spark, data_dir), keep=["call_id"])


def call_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rule-B edges with attribute 1."""
    return call_ops.rule_b_graph(_calls(spark, data_dir)).edges.select("src", "dst", "attr")


def call_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of the rule-A call graph with attribute 1."""
    return rule_a_graph(spark, data_dir).vertices.select("id", "attr")


# -- metrics ----------------------------------------------------------------------

def call_triangles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Triangles through every number of the rule-A call graph, written as a table."""
    g = rule_a_graph(spark, data_dir, materialise=True)
    result = triangle_counts(g.edges, g.vertices)
    out = out or run_folder(spark, "call_triangles")
    write_parquet(result, out)
    return spark.read.parquet(out)


def top_degree_numbers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` numbers with the highest total degree, and their share of all endpoints.

    Degree counts distinct rule-A edges in and out (a self-loop counts twice);
    ties go to the lower number. The share is degree over twice the edge
    count, so the report shows how much of the graph hangs on its hubs. The
    top-k is a distributed ``TakeOrderedAndProject``: each task keeps its own
    best ``k``, never a sort of all vertices.
    """
    g = rule_a_graph(spark, data_dir, materialise=True)
    deg = g.degrees()
    total = deg.agg(F.sum("degree").alias("t")).first()["t"] or 0
    top = deg.orderBy(F.col("degree").desc(), F.col("id").asc()).limit(k)
    share = F.col("degree") / F.lit(float(total)) if total else F.lit(0.0)
    return top.select("id", "degree", share.alias("endpoint_share"))


def call_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected component label of every number."""
    g = rule_a_graph(spark, data_dir, materialise=True)
    return component_labels(g.edges, g.vertices)


def call_graph_metrics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Triangles and component label per number, written as one table."""
    g = rule_a_graph(spark, data_dir, materialise=True)
    result = triangle_counts(g.edges, g.vertices).join(component_labels(g.edges, g.vertices), "id")
    out = out or run_folder(spark, "call_graph_metrics")
    write_parquet(result.select("id", "triangles", "component"), out)
    return spark.read.parquet(out)


def call_pagerank(spark: SparkSession, data_dir: str, tol: float = 0.01) -> DataFrame:
    """Delta-form PageRank of every number."""
    g = rule_a_graph(spark, data_dir, materialise=True)
    return delta_pagerank(g.edges, g.vertices, tol=tol)


def call_graph_features(spark: SparkSession, data_dir: str, tol: float = 0.01) -> DataFrame:
    """Degrees, triangles, component and PageRank per number, from one edge table."""
    g = rule_a_graph(spark, data_dir, materialise=True)
    ind = g.in_degrees()
    outd = g.out_degrees()
    result = g.vertices.select("id") \
        .join(ind, "id", "left").join(outd, "id", "left") \
        .join(triangle_counts(g.edges, g.vertices), "id") \
        .join(component_labels(g.edges, g.vertices), "id") \
        .join(delta_pagerank(g.edges, g.vertices, tol=tol), "id")
    return result.select("id", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                         F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                         "triangles", "component", "rank")


def component_size_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and distinct edges per component."""
    g = rule_a_graph(spark, data_dir, materialise=True)
    return component_sizes(component_labels(g.edges, g.vertices), g.edges)


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices in a triangle, labelled by component of the subgraph they induce.

    Two triangles joined by an edge form one community; one joined only
    through a vertex outside any triangle do not.
    """
    g = rule_a_graph(spark, data_dir, materialise=True)
    return communities(g)


def communities(g: Graph) -> DataFrame:
    """``(id, triangles, community)`` for the vertices of ``g`` lying in a triangle."""
    tri = cut_lineage(triangle_counts(g.edges, g.vertices))
    kept = tri.where(F.col("triangles") > 0)
    sub = Graph(kept, g.edges).subgraph()
    labels = component_labels(sub.edges, kept.select("id"))
    return kept.join(labels, "id").select("id", "triangles", F.col("component").alias("community"))


def seed_component_members(spark: SparkSession, data_dir: str, seeds: list[int] | None = None) -> DataFrame:
    """Every number in the same component as each seed."""
    seeds = seeds if seeds is not None else [DEFAULT_SEED]
    g = rule_a_graph(spark, data_dir, materialise=True)
    seed_df = spark.createDataFrame([(int(s),) for s in seeds], "seed bigint")
    return members_of(component_labels(g.edges, g.vertices), seed_df, max_seeds=len(seeds))


def seed_component_triangles(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Members of the seed's component lying in a triangle, highest id first."""
    g = rule_a_graph(spark, data_dir, materialise=True)
    labels = component_labels(g.edges, g.vertices)
    seed_df = spark.createDataFrame([(int(seed),)], "seed bigint")
    members = members_of(labels, seed_df, max_seeds=1).select("id")
    tri = triangle_counts(g.edges, g.vertices).join(members, "id", "left_semi").where(F.col("triangles") > 0)
    return positions(tri, [], [F.col("id").desc()]).select("id", "triangles", "position")


def numbers_by_triangles(spark: SparkSession, data_dir: str, key: str = "triangles", descending: bool = True) -> DataFrame:
    """All numbers in order of ``key`` (``triangles`` or ``id``), with their position; ties by number."""
    g = rule_a_graph(spark, data_dir, materialise=True)
    order = F.col(key).desc() if descending else F.col(key).asc()
    placed = positions(triangle_counts(g.edges, g.vertices), [], [order, F.col("id").asc()])
    return sort_vertices(placed, "position").select("id", "triangles", "position")


def component_of_number(spark: SparkSession, data_dir: str, number: int = DEFAULT_SEED) -> DataFrame:
    """The component label of one number; no row if it isn't in the graph."""
    return vertex_lookup(call_components(spark, data_dir), number)


def seed_component_rank(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, tol: float = 0.01) -> DataFrame:
    """PageRank within the connected component of ``seed``.

    No message leaves a component, so the edges of the others are left out first.
    The labels hold every vertex once, so the graph takes its vertices from them.
    """
    g = rule_a_graph(spark, data_dir, materialise=True)
    labels = cut_lineage(component_labels(g.edges, g.vertices))
    g = Graph(labels.select("id"), g.edges.select("src", "dst"))
    members = members_of(labels, spark.createDataFrame([(int(seed),)], "seed bigint"), max_seeds=1).select("id")
    part = g.subgraph_by_ids(cut_lineage(members))
    return delta_pagerank(cut_lineage(part.edges), part.vertices, tol=tol)


def call_distances(spark: SparkSession, data_dir: str, seeds: list[int] | None = None) -> DataFrame:
    """Fewest calls between each seed and every number connected to it, direction ignored."""
    g = rule_a_graph(spark, data_dir, materialise=True)
    found = spark.createDataFrame([(int(s),) for s in ([DEFAULT_SEED] if seeds is None else seeds)], "seed bigint").distinct()
    return hops_from(g.edges, found.join(g.vertices, found["seed"] == g.vertices["id"], "left_semi"))


def write_component_results(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write ``(id,count)`` lines, one folder per component, into a new run folder.

    Returns the written lines with their component, read back from the run.
    """
    g = rule_a_graph(spark, data_dir, materialise=True)
    result = triangle_counts(g.edges, g.vertices).join(component_labels(g.edges, g.vertices), "id")
    lines = result.select("component", F.format_string("(%d,%d)", "id", "triangles").alias("line"))
    out = out or run_folder(spark, "component_results")
    write_tuple_text(lines, out, "line", partition_by="component")
    return spark.read.text(out).select(F.col("component").cast("bigint"), F.col("value").alias("line"))


# -- reference SQL -------------------------------------------------------------------

# Rule-A distinct edges, the prefix of every rule-A reference query.
RULE_A_EDGES_SQL = """
WITH kept AS (
  SELECT TRY_CAST(cell_phone AS BIGINT) AS me, TRY_CAST(other_cell_phone AS BIGINT) AS other, init_type
  FROM call_records
  WHERE regexp_full_match(cell_phone, '[0-9]+')
    AND regexp_full_match(other_cell_phone, '(1[358][0-9]|14[57]|17[0678]|197)[0-9]{8}')
),
edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT other AS src, me AS dst FROM kept WHERE contains(init_type, '被叫')
    UNION ALL
    SELECT me AS src, other AS dst FROM kept WHERE contains(init_type, '主叫')
  ) WHERE src IS NOT NULL AND dst IS NOT NULL
),
verts AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
und AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst)
"""

_TRIANGLES_CTE = """,
tri AS (
  SELECT x.a AS u, x.b AS v, y.b AS w
  FROM und x JOIN und y ON x.a = y.a AND x.b < y.b
  JOIN und z ON z.a = x.b AND z.b = y.b
),
per AS (
  SELECT id, count(*) AS c FROM (
    SELECT u AS id FROM tri UNION ALL SELECT v FROM tri UNION ALL SELECT w FROM tri) GROUP BY id
),
tcount AS (SELECT verts.id, CAST(coalesce(per.c, 0) AS BIGINT) AS triangles FROM verts LEFT JOIN per USING (id))
"""

_COMPONENTS_CTE = """,
nb AS (SELECT a AS x, b AS y FROM und UNION SELECT b, a FROM und),
reach AS (
  WITH RECURSIVE r(id, comp) AS (
    SELECT id, id FROM verts
    UNION
    SELECT nb.y, r.comp FROM r JOIN nb ON r.id = nb.x WHERE r.comp < nb.y
  )
  SELECT id, min(comp) AS component FROM r GROUP BY id
)
"""

# Triangles per number of the rule-A call graph.
CALL_TRIANGLES_SQL = RULE_A_EDGES_SQL + _TRIANGLES_CTE + "SELECT id, triangles FROM tcount"

# Component label per number of the rule-A call graph.
CALL_COMPONENTS_SQL = RULE_A_EDGES_SQL + _COMPONENTS_CTE + "SELECT id, component FROM reach"

# Triangles and component per number.
CALL_GRAPH_METRICS_SQL = RULE_A_EDGES_SQL + _TRIANGLES_CTE + _COMPONENTS_CTE + \
    "SELECT id, triangles, component FROM tcount JOIN reach USING (id)"

# Vertices and distinct edges per component.
COMPONENT_SIZES_SQL = RULE_A_EDGES_SQL + _COMPONENTS_CTE + """
SELECT component, count(*) AS n_vertices,
       (SELECT count(*) FROM edges JOIN reach r2 ON edges.src = r2.id WHERE r2.component = reach.component) AS n_edges
FROM reach GROUP BY component
"""

# Triangle communities: components of the subgraph induced by vertices in a triangle.
TRIANGLE_COMMUNITIES_SQL = RULE_A_EDGES_SQL + _TRIANGLES_CTE + """,
tri_kept AS (SELECT id, triangles FROM tcount WHERE triangles > 0),
kund AS (SELECT a, b FROM und WHERE a IN (SELECT id FROM tri_kept) AND b IN (SELECT id FROM tri_kept)),
knb AS (SELECT a AS x, b AS y FROM kund UNION SELECT b, a FROM kund),
kreach AS (
  WITH RECURSIVE r(id, comp) AS (
    SELECT id, id FROM tri_kept
    UNION
    SELECT knb.y, r.comp FROM r JOIN knb ON r.id = knb.x WHERE r.comp < knb.y
  )
  SELECT id, min(comp) AS community FROM r GROUP BY id
)
SELECT id, triangles, community FROM tri_kept JOIN kreach USING (id)
"""

# Delta-form PageRank at tolerance 0.01, each round's deltas summed per vertex.
CALL_PAGERANK_SQL = RULE_A_EDGES_SQL + """,
od AS (SELECT src, count(*) AS n FROM edges GROUP BY src),
pr AS (
  WITH RECURSIVE d(r, id, delta) AS (
    SELECT 0, id, CAST(0.15 AS DOUBLE) FROM verts
    UNION ALL
    SELECT d.r + 1, edges.dst, 0.85 * sum(d.delta / od.n)
    FROM d JOIN edges ON edges.src = d.id JOIN od ON od.src = d.id
    WHERE d.delta > 0.01
    GROUP BY d.r + 1, edges.dst
  )
  SELECT id, sum(delta) AS rank FROM d GROUP BY id
)
SELECT id, rank * (SELECT count(*) FROM pr) / (SELECT sum(rank) FROM pr) AS rank FROM pr
"""

# Vertices of the rule-A call graph.
CALL_GRAPH_VERTICES_SQL = RULE_A_EDGES_SQL + "SELECT id, CAST(1 AS BIGINT) AS attr FROM verts"

# Rule-A edges per record, no deduplication.
CALL_EDGES_CONTAINS_SQL = """
WITH kept AS (
  SELECT call_id, TRY_CAST(cell_phone AS BIGINT) AS me, TRY_CAST(other_cell_phone AS BIGINT) AS other, init_type
  FROM call_records
  WHERE regexp_full_match(cell_phone, '[0-9]+')
    AND regexp_full_match(other_cell_phone, '(1[358][0-9]|14[57]|17[0678]|197)[0-9]{8}')
)
SELECT call_id, src, dst FROM (
  SELECT call_id, other AS src, me AS dst FROM kept WHERE contains(init_type, '被叫')
  UNION ALL
  SELECT call_id, me AS src, other AS dst FROM kept WHERE contains(init_type, '主叫')
) WHERE src IS NOT NULL AND dst IS NOT NULL
"""

_RULE_B_KEPT = """
WITH parsed AS (
  SELECT call_id, init_type,
         CASE WHEN regexp_full_match(cell_phone, '\\+?[0-9]+') THEN TRY_CAST(cell_phone AS BIGINT) END AS me,
         CASE WHEN regexp_full_match(other_cell_phone, '\\+?[0-9]+') THEN TRY_CAST(other_cell_phone AS BIGINT) END AS other
  FROM call_records
),
kept AS (
  SELECT * FROM parsed
  WHERE me IS NOT NULL AND other IS NOT NULL
    AND regexp_full_match(CAST(other AS VARCHAR), '(1[347][0-9]|15[0-35-9]|18[05-9])[0-9]{8}')
)
"""

# Rule-B edges per record, no deduplication.
CALL_EDGES_EQUALS_SQL = _RULE_B_KEPT + """
SELECT call_id,
       CASE WHEN init_type = '被叫' THEN other ELSE me END AS src,
       CASE WHEN init_type = '被叫' THEN me ELSE other END AS dst
FROM kept
"""

# Distinct rule-B edges with attribute 1.
CALL_GRAPH_EDGES_SQL = _RULE_B_KEPT + """
SELECT DISTINCT CASE WHEN init_type = '被叫' THEN other ELSE me END AS src,
       CASE WHEN init_type = '被叫' THEN me ELSE other END AS dst,
       CAST(1 AS BIGINT) AS attr
FROM kept
"""

# Records whose other party's raw text matches pattern A.
MOBILE_CALLS_TEXT_SQL = """
SELECT * FROM call_records
WHERE regexp_full_match(other_cell_phone, '(1[358][0-9]|14[57]|17[0678]|197)[0-9]{8}')
"""

# Records whose other party parses as a number matching pattern B.
MOBILE_CALLS_NUMERIC_SQL = """
SELECT * FROM call_records
WHERE regexp_full_match(other_cell_phone, '\\+?[0-9]+')
  AND regexp_full_match(CAST(TRY_CAST(other_cell_phone AS BIGINT) AS VARCHAR),
                        '(1[347][0-9]|15[0-35-9]|18[05-9])[0-9]{8}')
"""

# Members of the default seed's component.
SEED_COMPONENT_MEMBERS_SQL = RULE_A_EDGES_SQL + _COMPONENTS_CTE + """
SELECT s.id AS seed, m.id, m.component
FROM reach s JOIN reach m ON s.component = m.component
WHERE s.id = 13800000000
"""

# Triangle members of the default seed's component, by id descending.
SEED_COMPONENT_TRIANGLES_SQL = RULE_A_EDGES_SQL + _TRIANGLES_CTE + _COMPONENTS_CTE + """
SELECT id, triangles, CAST(row_number() OVER (ORDER BY id DESC) AS BIGINT) AS position
FROM tcount JOIN reach USING (id)
WHERE triangles > 0 AND component = (SELECT component FROM reach WHERE id = 13800000000)
"""

# (id,count) lines with their component.
WRITE_COMPONENT_RESULTS_SQL = RULE_A_EDGES_SQL + _TRIANGLES_CTE + _COMPONENTS_CTE + """
SELECT component, '(' || CAST(id AS VARCHAR) || ',' || CAST(triangles AS VARCHAR) || ')' AS line
FROM tcount JOIN reach USING (id)
"""

# Degrees over distinct edges, triangles, component and PageRank per number.
CALL_GRAPH_FEATURES_SQL = RULE_A_EDGES_SQL + _TRIANGLES_CTE + _COMPONENTS_CTE + """,
od AS (SELECT src, count(*) AS n FROM edges GROUP BY src),
idg AS (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst),
pr AS (
  WITH RECURSIVE d(r, id, delta) AS (
    SELECT 0, id, CAST(0.15 AS DOUBLE) FROM verts
    UNION ALL
    SELECT d.r + 1, edges.dst, 0.85 * sum(d.delta / od.n)
    FROM d JOIN edges ON edges.src = d.id JOIN od ON od.src = d.id
    WHERE d.delta > 0.01
    GROUP BY d.r + 1, edges.dst
  )
  SELECT id, sum(delta) AS rank FROM d GROUP BY id
),
scaled AS (SELECT id, rank * (SELECT count(*) FROM pr) / (SELECT sum(rank) FROM pr) AS rank FROM pr)
SELECT verts.id, coalesce(idg.n, 0) AS in_degree, coalesce(od.n, 0) AS out_degree, tcount.triangles,
       reach.component, scaled.rank
FROM verts LEFT JOIN idg ON idg.id = verts.id LEFT JOIN od ON od.src = verts.id
  JOIN tcount ON tcount.id = verts.id JOIN reach ON reach.id = verts.id JOIN scaled ON scaled.id = verts.id
"""

# The 20 numbers with the highest total degree and their share of endpoints.
TOP_DEGREE_NUMBERS_SQL = RULE_A_EDGES_SQL + """,
deg AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id)
SELECT id, degree, degree / (SELECT sum(degree) FROM deg) AS endpoint_share
FROM deg ORDER BY degree DESC, id LIMIT 20
"""

NUMBERS_BY_TRIANGLES_SQL = f"""
SELECT id, triangles, row_number() OVER (ORDER BY triangles DESC, id) AS position FROM ({CALL_TRIANGLES_SQL})
"""
COMPONENT_OF_NUMBER_SQL = f"SELECT * FROM ({CALL_COMPONENTS_SQL}) WHERE id = 13800000000"
