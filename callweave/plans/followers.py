"""Follower-graph jobs: edge-list files and user files under ``/graphs/``.

Edges come from ``/graphs/*.txt`` edge lists (one edge per line, repeats
kept); users from ``/graphs/*.csv`` lines of ``id,username,full name``.
Metrics are reported by username through an inner join on the id, so ids
without a user line and users without edges drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.operators.components import component_labels
from callweave.operators.graph import Graph, distinct_labels
from callweave.operators.pagerank import delta_pagerank
from callweave.operators.ranking import positions
from callweave.operators.triangles import triangle_counts
from callweave.plans.call_graph import communities
from callweave.session import cut_lineage
from callweave.sources import files as fsrc
from callweave.sources.tables import read_table


def follower_graph(spark: SparkSession, data_dir: str) -> Graph:
    tree = read_table(spark, data_dir, "file_tree")
    edge_files = tree.where(F.col("path").contains("/graphs/") & F.col("path").endswith(".txt"))
    edges, _ = fsrc.edge_list(edge_files)
    edges = cut_lineage(edges.select("src", "dst"))
    return Graph.from_edges(edges)


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user lines ``(id, username, full_name)``."""
    tree = read_table(spark, data_dir, "file_tree")
    csv_files = tree.where(F.col("path").contains("/graphs/") & F.col("path").endswith(".csv"))
    return fsrc.user_csv(csv_files).distinct()


def _by_username(spark: SparkSession, data_dir: str, metric: DataFrame, cols: list[str]) -> DataFrame:
    named = users(spark, data_dir).select("id", "username").distinct()
    return named.join(metric, "id").select("id", "username", *cols)


def triangles_by_username(spark: SparkSession, data_dir: str) -> DataFrame:
    g = follower_graph(spark, data_dir)
    return _by_username(spark, data_dir, triangle_counts(g.edges, g.vertices), ["triangles"])


def pagerank_by_username(spark: SparkSession, data_dir: str, tol: float = 0.0001) -> DataFrame:
    g = follower_graph(spark, data_dir)
    return _by_username(spark, data_dir, delta_pagerank(g.edges, g.vertices, tol=tol), ["rank"])


def components_by_username(spark: SparkSession, data_dir: str) -> DataFrame:
    g = follower_graph(spark, data_dir)
    return _by_username(spark, data_dir, component_labels(g.edges, g.vertices), ["component"])


def community_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangle communities ranked by triangle count (descending), then id."""
    found = communities(follower_graph(spark, data_dir))
    ranked = positions(found, ["community"], [F.col("triangles").desc(), F.col("id").asc()])
    return ranked.select("community", "id", "triangles", "position")


def component_and_community_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(kind, label)``: the distinct labels of the follower graph's components and triangle communities."""
    g = follower_graph(spark, data_dir)
    kinds = {"component": distinct_labels(component_labels(g.edges, g.vertices), "component"),
             "community": distinct_labels(communities(g), "community")}
    found = [labels.select(F.lit(kind).alias("kind"), "label") for kind, labels in kinds.items()]
    return found[0].unionByName(found[1])


# -- reference SQL -------------------------------------------------------------------

_EDGES = """
WITH lines AS (
  SELECT path, unnest(string_split(regexp_replace(content, '\\n$', ''), chr(10))) AS value
  FROM file_tree WHERE content <> '' AND contains(path, '/graphs/')
),
ef AS (
  SELECT regexp_split_to_array(regexp_replace(value, '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+') AS f FROM lines
  WHERE path LIKE '%.txt' AND value <> '' AND NOT starts_with(value, '#')
),
edges AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS src, TRY_CAST(f[2] AS BIGINT) AS dst FROM ef
  WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
),
uf AS (SELECT string_split(value, ',') AS f FROM lines WHERE path LIKE '%.csv'),
users AS (SELECT DISTINCT CAST(f[1] AS BIGINT) AS id, f[2] AS username FROM uf WHERE regexp_full_match(f[1], '[0-9]+')),
verts AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
und AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
tri AS (SELECT x.a AS u, x.b AS v, y.b AS w FROM und x JOIN und y ON x.a = y.a AND x.b < y.b
        JOIN und z ON z.a = x.b AND z.b = y.b),
per AS (SELECT id, count(*) AS c FROM (SELECT u AS id FROM tri UNION ALL SELECT v FROM tri UNION ALL SELECT w FROM tri)
        GROUP BY id),
tcount AS (SELECT verts.id, CAST(coalesce(per.c, 0) AS BIGINT) AS triangles FROM verts LEFT JOIN per USING (id)),
nb AS (SELECT a AS x, b AS y FROM und UNION SELECT b, a FROM und),
reach AS (
  WITH RECURSIVE r(id, comp) AS (
    SELECT id, id FROM verts UNION
    SELECT nb.y, r.comp FROM r JOIN nb ON r.id = nb.x WHERE r.comp < nb.y
  )
  SELECT id, min(comp) AS component FROM r GROUP BY id
)
"""

TRIANGLES_BY_USERNAME_SQL = _EDGES + "SELECT id, username, triangles FROM users JOIN tcount USING (id)"

COMPONENTS_BY_USERNAME_SQL = _EDGES + "SELECT id, username, component FROM users JOIN reach USING (id)"

PAGERANK_BY_USERNAME_SQL = _EDGES + """,
od AS (SELECT src, count(*) AS n FROM edges GROUP BY src),
pr AS (
  WITH RECURSIVE d(r, id, delta) AS (
    SELECT 0, id, CAST(0.15 AS DOUBLE) FROM verts
    UNION ALL
    SELECT d.r + 1, edges.dst, 0.85 * sum(d.delta / od.n)
    FROM d JOIN edges ON edges.src = d.id JOIN od ON od.src = d.id
    WHERE d.delta > 0.0001
    GROUP BY d.r + 1, edges.dst
  )
  SELECT id, sum(delta) AS rank FROM d GROUP BY id
),
scaled AS (SELECT id, rank * (SELECT count(*) FROM pr) / (SELECT sum(rank) FROM pr) AS rank FROM pr)
SELECT id, username, rank FROM users JOIN scaled USING (id)
"""

COMMUNITY_RANKING_SQL = _EDGES + """,
kept AS (SELECT id, triangles FROM tcount WHERE triangles > 0),
kund AS (SELECT a, b FROM und WHERE a IN (SELECT id FROM kept) AND b IN (SELECT id FROM kept)),
knb AS (SELECT a AS x, b AS y FROM kund UNION SELECT b, a FROM kund),
kreach AS (
  WITH RECURSIVE r(id, comp) AS (
    SELECT id, id FROM kept UNION
    SELECT knb.y, r.comp FROM r JOIN knb ON r.id = knb.x WHERE r.comp < knb.y
  )
  SELECT id, min(comp) AS community FROM r GROUP BY id
)
SELECT community, id, triangles,
       CAST(row_number() OVER (PARTITION BY community ORDER BY triangles DESC, id) AS BIGINT) AS position
FROM kept JOIN kreach USING (id)
"""
