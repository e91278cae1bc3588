"""Seeded synthetic graphs, generated in parallel.

``lognormal_graph`` draws each vertex's out-degree from a log-normal
distribution (``floor(exp(mu + sigma * Z))``, redrawn until below ``n``) and
picks each edge's target uniformly, so loops and repeated edges occur. Every
draw is a hash of ``(vertex, draw index, seed)``, so the graph depends only
on its parameters, never on how Spark partitions the work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from callweave.operators.graph import Graph

_UNIT = float(1 << 52)


def _uniform(*parts: Column) -> Column:
    """A deterministic draw in (0, 1) from the hash of ``parts``."""
    return (F.pmod(F.xxhash64(*parts), F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(_UNIT)


def lognormal_graph(spark: SparkSession, n: int, mu: float = 4.0, sigma: float = 1.3, seed: int = 0,
                    max_draws: int = 64) -> Graph:
    """A graph on ids ``0 .. n-1``; each vertex's attribute is its out-degree.

    A degree is redrawn up to ``max_draws`` times until it is below ``n``;
    should every draw fail, the degree is ``n - 1``.
    """
    s = F.lit(seed)
    ids = spark.range(n)

    def degree_of(k: Column) -> Column:
        u1 = _uniform(F.col("id"), k, F.lit(1), s)
        u2 = _uniform(F.col("id"), k, F.lit(2), s)
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
        return F.floor(F.exp(F.lit(mu) + F.lit(sigma) * z)).cast("bigint")

    draws = F.transform(F.sequence(F.lit(0), F.lit(max_draws - 1)), degree_of)
    ok = F.filter(draws, lambda d: d < F.lit(n))
    deg = F.coalesce(F.try_element_at(ok, F.lit(1)), F.lit(n - 1).cast("bigint"))
    vertices = ids.select("id", deg.alias("attr"))
    # sequence(1, 0) counts down, so degree 0 gets an empty array explicitly.
    slots = F.when(F.col("attr") > 0, F.sequence(F.lit(1).cast("bigint"), F.col("attr"))) \
        .otherwise(F.array().cast("array<bigint>"))
    edges = vertices.select(F.col("id").alias("src"), F.explode(slots).alias("j")).select(
        "src", F.floor(_uniform(F.col("src"), F.col("j"), F.lit(3), s) * F.lit(n)).cast("bigint").alias("dst"),
        F.lit(1).alias("attr"))
    return Graph(vertices, edges)
