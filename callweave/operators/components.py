"""Weakly connected components, labelled by each component's lowest vertex id.

Plain min-label propagation needs one round per hop of the graph's diameter.
This module alternates the large-star and small-star operations of Kiveris et
al. ("Connected Components in MapReduce and Beyond", SoCC 2014), which
converges in O(log^2 n) rounds whatever the diameter. Each round is a few
joins and aggregates on the edge table; the edge table is checkpointed every
round so plans stay small and a lost executor recomputes one round at most.
The minima of a round are checkpointed before they are joined, because
adaptive execution splits a hub's edges only if both sides of the join are
shuffled for it.

The first rounds are simpler: each node is merged into its smallest neighbour.
In graphs with hubs, such as calls, two such rounds leave a small part of the
edges and nodes to the star operations, which then bound the rounds for any
other graph. Merged nodes get the label of the node they went into at the end.

Edges are kept as ``(hi, lo)`` pairs with ``hi > lo``. The loop stops when
the pairs form a forest of stars: every ``hi`` has exactly one ``lo`` and no
``lo`` is itself a ``hi``, which the minima of the next round show. Each star is then one component and its centre is
the component's minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.session import cut_lineage


# Rounds that merge nodes before the star operations take over.
MERGING_ROUNDS = 2


def _nearest(e: DataFrame) -> DataFrame:
    """Per node ``id``: ``m``, the smallest of its neighbours and itself, and whether it ``breaks`` a star.

    In a forest of stars every node is the larger end of one edge at most, and none
    is both a larger and a smaller end. Counts and minima are combined in each task,
    so a star centre with millions of leaves costs no more than another.
    """
    ends = e.select(F.col("lo").alias("id"), F.col("hi").alias("n"), F.lit(0).alias("up")) \
        .unionByName(e.select(F.col("hi").alias("id"), F.col("lo").alias("n"), F.lit(1).alias("up")))
    nearest = ends.groupBy("id").agg(F.least(F.min("n"), F.col("id")).alias("m"), F.sum("up").alias("up"), F.count(F.lit(1)).alias("all"))
    return nearest.select("id", "m", ((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("all") > F.col("up")))).alias("breaks"))


def _large_star(e: DataFrame, nearest: DataFrame | None = None) -> DataFrame:
    """Connect every larger neighbour of u to u's smallest neighbour (or u)."""
    m = (nearest or cut_lineage(_nearest(e))).select("id", "m")
    return e.join(m, e["lo"] == m["id"]).select(F.col("hi"), F.col("m").alias("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    m = cut_lineage(e.groupBy("hi").agg(F.min("lo").alias("m")))
    joined = e.join(m, "hi")
    moved = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = m.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(centre).distinct()


def _merge(e: DataFrame, nearest: DataFrame) -> DataFrame:
    """The edges left when every node is merged into ``m``, the smallest of its neighbours and itself."""
    into_a = nearest.select(F.col("id").alias("hi"), F.col("m").alias("a"))
    into_b = nearest.select(F.col("id").alias("lo"), F.col("m").alias("b"))
    return e.join(into_a, "hi").join(into_b, "lo").where(F.col("a") != F.col("b")) \
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def component_labels(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``(id, component)`` for every vertex; direction is ignored.

    ``vertices`` (column ``id``) defaults to all edge endpoints; isolated
    vertices label themselves.
    """
    if vertices is None:
        vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    e = edges.where(F.col("src") != F.col("dst")) \
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct()
    e = cut_lineage(e)
    merged: list[DataFrame] = []
    while not (nearest := cut_lineage(_nearest(e))).where("breaks").isEmpty():
        if len(merged) < MERGING_ROUNDS:
            merged.append(nearest)
            e = cut_lineage(_merge(e, nearest))
        else:
            e = cut_lineage(_small_star(cut_lineage(_large_star(e, nearest))))
    labels = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    for nearest in reversed(merged):
        labels = cut_lineage(nearest.join(labels.withColumnRenamed("id", "m"), "m", "left")
                             .select("id", F.coalesce("component", "m").alias("component")))
    return vertices.select("id").join(labels, "id", "left") \
        .select("id", F.coalesce("component", "id").alias("component"))


def component_sizes(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``(component, n_vertices, n_edges)``; edges are counted as given."""
    labels = cut_lineage(labels)
    nv = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = edges.join(labels.select(F.col("id").alias("src"), "component"), "src") \
        .groupBy("component").agg(F.count(F.lit(1)).alias("n_edges"))
    return nv.join(ne, "component", "left") \
        .select("component", "n_vertices", F.coalesce("n_edges", F.lit(0)).alias("n_edges"))


# Seed lists up to this many rows are broadcast to the label table.
BROADCAST_SEEDS = 100_000


def members_of(labels: DataFrame, seeds: DataFrame, max_seeds: int | None = None) -> DataFrame:
    """``(seed, id, component)`` for every vertex sharing a seed's component.

    ``seeds`` has one column ``seed``; unknown seeds give no rows and repeats
    count once. All members of one component share its label, so a giant
    component would put all of them in one join task; when the caller
    bounds the seed list (``max_seeds``), the seed side is broadcast instead
    and the label table is never shuffled for this join.
    """
    seeds = seeds.select(F.col("seed").cast("bigint")).distinct()
    seed_comp = seeds.join(labels, seeds["seed"] == labels["id"]).select("seed", "component")
    if max_seeds is not None and max_seeds <= BROADCAST_SEEDS:
        seed_comp = F.broadcast(seed_comp)
    return labels.join(seed_comp, "component").select("seed", "id", "component")
