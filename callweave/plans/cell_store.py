"""Jobs over the wide-column call store (``call_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callweave.operators import calls as call_ops
from callweave.plans.call_graph import CALL_TRIANGLES_SQL
from callweave.operators.graph import Graph
from callweave.operators.triangles import triangle_counts
from callweave.session import cut_lineage
from callweave.sources.cells import call_rows, typed_calls
from callweave.sources.tables import read_table


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_cells")


def pivot_call_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per call, newest version of every cell."""
    return typed_calls(_cells(spark, data_dir))


def cell_store_call_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rule-B edges from the newest cells of family basic."""
    return call_ops.rule_b_graph(call_rows(_cells(spark, data_dir))).edges.select("src", "dst", "attr")


def cell_store_call_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles per number of the rule-A graph built from the newest cells."""
    edges = cut_lineage(call_ops.rule_a_graph(call_rows(_cells(spark, data_dir))).edges)
    return triangle_counts(edges, Graph.from_edges(edges).vertices)


# -- reference SQL -------------------------------------------------------------------

# Rule-B edges from the newest cells. Labels that are not valid UTF-8 never
# equal the "was called" word, so they count as outgoing like any other label.
CELL_STORE_CALL_EDGES_SQL = """
WITH picked AS (
  SELECT row_key, qualifier, arg_max(value, struct_pack(v := version, x := value)) AS value
  FROM call_cells WHERE family = 'basic' AND qualifier IN ('cell_phone', 'other_cell_phone', 'init_type')
  GROUP BY row_key, qualifier
),
calls AS (
  SELECT row_key,
    max(CASE WHEN qualifier = 'cell_phone' THEN value END) AS cp,
    max(CASE WHEN qualifier = 'other_cell_phone' THEN value END) AS ocp,
    max(CASE WHEN qualifier = 'init_type' THEN value END) = encode('被叫') AS incoming
  FROM picked GROUP BY row_key
),
parsed AS (
  SELECT CASE WHEN regexp_full_match(decode(cp), '\\+?[0-9]+') THEN TRY_CAST(decode(cp) AS BIGINT) END AS me,
         CASE WHEN regexp_full_match(decode(ocp), '\\+?[0-9]+') THEN TRY_CAST(decode(ocp) AS BIGINT) END AS other,
         coalesce(incoming, false) AS incoming
  FROM calls
)
SELECT DISTINCT CASE WHEN incoming THEN other ELSE me END AS src,
       CASE WHEN incoming THEN me ELSE other END AS dst, CAST(1 AS BIGINT) AS attr
FROM parsed
WHERE me IS NOT NULL AND other IS NOT NULL
  AND regexp_full_match(CAST(other AS VARCHAR), '(1[347][0-9]|15[0-35-9]|18[05-9])[0-9]{8}')
"""

# Rule-A triangles from the newest cells. Under rule A a value that is not
# valid UTF-8 can never pass (it is neither all digits nor a direction word),
# so decoding it to NULL gives the same edges as decoding it with U+FFFD.
CELL_STORE_CALL_TRIANGLES_SQL = """
WITH picked AS (
  SELECT row_key, qualifier, arg_max(value, struct_pack(v := version, x := value)) AS value
  FROM call_cells WHERE family = 'basic' AND qualifier IN ('cell_phone', 'other_cell_phone', 'init_type')
  GROUP BY row_key, qualifier
),
call_records AS (
  SELECT row_key,
    max(CASE WHEN qualifier = 'cell_phone' THEN try(decode(value)) END) AS cell_phone,
    max(CASE WHEN qualifier = 'other_cell_phone' THEN try(decode(value)) END) AS other_cell_phone,
    max(CASE WHEN qualifier = 'init_type' THEN try(decode(value)) END) AS init_type
  FROM picked GROUP BY row_key
),
""" + CALL_TRIANGLES_SQL.replace("WITH kept AS", "kept AS", 1)
