"""Exact triangle counting.

A triangle is three distinct vertices pairwise joined by an edge in either
direction; self-loops, repeats and opposite edges add nothing.

The count uses degree ordering (Suri and Vassilvitskii, "Counting Triangles
and the Curse of the Last Reducer", WWW 2011): each undirected edge is
oriented from the endpoint with the smaller ``(degree, id)`` to the larger.
Every vertex then has at most O(sqrt(m)) out-neighbours, so the wedge
self-join stays O(m^1.5) even with a hub that touches a third of all edges,
and each triangle is found exactly once, at its lowest-ranked vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.operators.graph import undirected_simple_edges
from callweave.session import cut_lineage


def oriented_edges(edges: DataFrame) -> DataFrame:
    """``(u, v, ru, rv)``: simple undirected edges oriented by ``(degree, id)``.

    ``ru`` and ``rv`` are the ``(degree, id)`` ranks of the endpoints.
    """
    und = undirected_simple_edges(edges)
    # Stored first: joined straight from the aggregate, a hub's edges could not be split over tasks.
    deg = cut_lineage(und.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("deg")))
    da = deg.select(F.col("id").alias("a"), F.struct(F.col("deg").alias("d"), F.col("id").alias("i")).alias("ra"))
    db = deg.select(F.col("id").alias("b"), F.struct(F.col("deg").alias("d"), F.col("id").alias("i")).alias("rb"))
    ranked = und.join(da, "a").join(db, "b")
    a_first = F.col("ra") < F.col("rb")
    return ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        F.when(a_first, F.col("ra")).otherwise(F.col("rb")).alias("ru"),
        F.when(a_first, F.col("rb")).otherwise(F.col("ra")).alias("rv"),
    )


def triangles(edges: DataFrame) -> DataFrame:
    """Every triangle once, as ``(u, v, w)`` with ``rank(u) < rank(v) < rank(w)``.

    The oriented edge table is read three times, so it is checkpointed once
    rather than recomputed from the raw records for each read.
    """
    o = cut_lineage(oriented_edges(edges))
    first = o.select("u", "v", "rv")
    second = o.select(F.col("u"), F.col("v").alias("w"), F.col("rv").alias("rw"))
    wedges = first.join(second, "u").where(F.col("rv") < F.col("rw")).select("u", "v", "w")
    closing = o.select(F.col("u").alias("v"), F.col("v").alias("w"))
    return wedges.join(closing, ["v", "w"], "left_semi")


def triangle_counts(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``(id, triangles)`` for every vertex, zeros included.

    ``vertices`` (column ``id``) defaults to all edge endpoints. The per-vertex
    count is a hash aggregate with map-side combining, so a vertex in many
    triangles does not make one hot task.
    """
    if vertices is None:
        vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    per_vertex = triangles(edges).select(F.explode(F.array("u", "v", "w")).alias("id")) \
        .groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return vertices.select("id").join(per_vertex, "id", "left") \
        .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))

