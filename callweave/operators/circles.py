"""Communities by label propagation with fixed rounds and ties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.operators.graph import undirected_simple_edges
from callweave.session import bucketed_table, cut_lineage, remove_own_folder, run_folder


def circle_labels(edges: DataFrame, vertices: DataFrame, max_rounds: int = 20) -> DataFrame:
    """``(id, circle)`` for every vertex of ``vertices``; direction and repeats are ignored.

    Every vertex starts with its own id. In a round all vertices at once take the
    label that is most frequent among their neighbours and themselves, the lowest
    one of several. It ends after a round without a change, or after ``max_rounds``.

    Votes are counted per vertex and label before the best is picked, so those for
    a hub are combined in the tasks that cast them. Who votes for whom is written once
    as a table bucketed by voter, so a round shuffles labels and counts only.

    A round depends on nothing but the labels before it. Once they equal those of two
    rounds ago, the rest only repeats these two rounds, and the last one is known.
    """
    spark = edges.sparkSession
    simple = undirected_simple_edges(edges)
    voters = simple.select(F.col("a").alias("id"), F.col("b").alias("voter")) \
        .unionByName(simple.select(F.col("b").alias("id"), F.col("a").alias("voter"))) \
        .unionByName(vertices.select("id", F.col("id").alias("voter")))
    folder = run_folder(spark, "circle_voters")
    voters, table = bucketed_table(voters, ["voter"], int(spark.conf.get("spark.sql.shuffle.partitions")), folder)
    past = [cut_lineage(vertices.select(F.col("id").alias("voter"), F.col("id").alias("circle")))]
    sums = [None]
    try:
        for done in range(1, max_rounds + 1):
            votes = voters.join(past[-1].hint("shuffle_hash"), "voter").groupBy("id", "circle").agg(F.count(F.lit(1)).alias("n"))
            best = F.max(F.struct("n", (-F.col("circle")).alias("low")))
            past = past[-2:] + [cut_lineage(votes.groupBy("id").agg(best.alias("best")).select(F.col("id").alias("voter"), (-F.col("best.low")).alias("circle")))]
            sums = sums[-2:] + [past[-1].agg(F.bit_xor(F.xxhash64("voter", "circle"))).first()[0]]
            if len(past) == 3 and sums[0] == sums[2] and _same(past[0], past[2]):
                past = past[:2] if (max_rounds - done) % 2 else past
                break
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        remove_own_folder(spark, folder)
    return past[-1].withColumnRenamed("voter", "id")


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether all labels are equal."""
    return a.join(b.withColumnRenamed("circle", "other"), "voter").where("circle <> other").isEmpty()
