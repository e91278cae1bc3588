"""What can be reached from a few seeds: by the fewest edges, or at the earliest time.

Both go round by round and write only what a round adds, as one part of a table
that is read again as a whole at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.operators.graph import undirected_simple_edges
from callweave.session import cut_lineage, run_folder


def _add_round(rows: DataFrame, folder: str, number: int) -> DataFrame:
    path = f"{folder}/round={number}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def hops_from(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(seed, id, hops)`` for every vertex connected to a seed; direction is ignored.

    Breadth first: a round joins only the vertices reached last with the edges. Their
    neighbours are new unless one of the last two rounds reached them. There are as
    many rounds as the farthest vertex is away.
    """
    simple = undirected_simple_edges(edges)
    both = cut_lineage(simple.select(F.col("a").alias("id"), F.col("b").alias("next"))
                       .unionByName(simple.select(F.col("b").alias("id"), F.col("a").alias("next"))))
    folder = run_folder(edges.sparkSession, "distances")
    last = _add_round(seeds.select("seed", F.col("seed").alias("id"), F.lit(0).cast("bigint").alias("hops")), folder, 0)
    before, number = last.limit(0), 0
    while not last.isEmpty():
        number += 1
        steps = last.join(both, "id").select("seed", F.col("next").alias("id")).distinct()
        seen = last.select("seed", "id").unionByName(before.select("seed", "id"))
        fresh = steps.join(seen, ["seed", "id"], "left_anti").withColumn("hops", F.lit(number).cast("bigint"))
        before, last = last, _add_round(fresh, folder, number)
    return edges.sparkSession.read.schema(last.schema).parquet(folder).select("seed", "id", "hops")


def earliest_times(contacts: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(id, at)``: when something that ``seeds`` (``id``, ``at``) have can have reached each vertex at the earliest.

    ``contacts`` holds ``(a, b, ts)``. A contact passes it on, in either direction, if
    one side has had it since before ``ts``. A round follows only the vertices
    that the last one reached, or reached earlier than before.
    """
    both = cut_lineage(contacts.select(F.col("a").alias("id"), F.col("b").alias("next"), "ts")
                       .unionByName(contacts.select(F.col("b").alias("id"), F.col("a").alias("next"), "ts")).distinct())
    spark, folder = contacts.sparkSession, run_folder(contacts.sparkSession, "earliest_times")
    last, number = _add_round(seeds.select("id", "at"), folder, 0), 0
    while not last.isEmpty():
        number += 1
        told = last.join(both, "id").where("ts > at").groupBy(F.col("next").alias("id")).agg(F.min("ts").alias("at"))
        known = spark.read.schema(last.schema).parquet(folder).groupBy("id").agg(F.min("at").alias("known"))
        earlier = told.join(known, "id", "left").where("known IS NULL OR at < known").select("id", "at")
        last = _add_round(earlier, folder, number)
    return spark.read.schema(last.schema).parquet(folder).groupBy("id").agg(F.min("at").alias("at"))
