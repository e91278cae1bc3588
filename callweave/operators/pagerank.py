"""PageRank in delta form, to a tolerance.

1. Every vertex starts with ``rank = delta = reset`` (0.15).
2. Each vertex with ``delta > tol`` sends ``delta / out_degree`` along each
   outgoing edge (repeated edges each carry a share).
3. Each receiver sets ``delta = (1 - reset) * sum received`` and adds it to
   its rank; every other delta becomes 0.
4. Repeat until nothing is sent, then scale ranks to sum to the vertex count.

A vertex's rank is ``reset`` plus ``1 - reset`` times all it was ever sent. So a
round keeps only the vertices that send next, and leaves out edges to sinks;
one pass over all edges at the end turns what each vertex sent in total into
ranks. Late rounds with few senders are cheap. The weighted edges are written once as a table
bucketed by ``(src, salt)``, so each round shuffles only the senders and the
map-side-combined message sums, never the edges. Senders meet the edges in a
shuffled hash join: a broadcast would pass them through the driver in every
round, and a merge join would sort all edges in every round. Sources with very many out-edges get several salt buckets
(chosen by the hash of the target), so a hub's edges are spread over several
tasks instead of one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.session import bucketed_table, cut_lineage, remove_own_folder, run_folder

# Rounds planned together between convergence checks. Once nothing is sent,
# a further round changes no rank, so planning several rounds per check is
# exact; measured, one round per check is fastest, as longer plans cost more
# to run than the checks they save.
ROUNDS_PER_CHECK = 1
# Out-edges per salt bucket before a source's edges are split further.
EDGES_PER_SALT = 1 << 17
# Rounds of senders' deltas kept apart before they are summed.
FOLD_EVERY = 8


def delta_pagerank(edges: DataFrame, vertices: DataFrame | None = None, tol: float = 0.01,
                   reset: float = 0.15,
                   edges_per_salt: int = EDGES_PER_SALT, rounds_per_check: int = ROUNDS_PER_CHECK,
                   fold_every: int = FOLD_EVERY) -> DataFrame:
    """``(id, rank)`` for every vertex.

    ``vertices`` (column ``id``) defaults to all edge endpoints. Each round
    leaves at most ``1 - reset`` of all deltas, so the vertex count bounds the
    rounds that any graph can take; ``RuntimeError`` beyond them.

    Each round works on the frontier only: the vertices whose new delta is
    large enough to be sent. Every edge carries its target's salt count, so
    the frontier never has to be joined back to the full vertex table. The
    deltas sent are summed every ``fold_every`` rounds.

    ``edges`` are read twice; store them first if they are costly to compute.
    """
    spark = edges.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.select("src", "dst")
    if vertices is None:
        vertices = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    out = e.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    out = out.withColumn("n_salt", F.greatest(F.lit(1), F.ceil(F.col("out_degree") / F.lit(edges_per_salt))).cast("int"))
    # Stored before its join with the edges, so that adaptive execution can split a hub's out-edges.
    out = cut_lineage(out)
    info = cut_lineage(vertices.select("id").join(out.select(F.col("src").alias("id"), "n_salt"), "id", "left")
                       .select("id", F.coalesce("n_salt", F.lit(0)).alias("n_salt")))
    weighted = e.join(out, "src").join(info.select(F.col("id").alias("dst"), F.col("n_salt").alias("dst_n_salt")),
                                       "dst").select(
        "src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("w"), "dst_n_salt",
        F.pmod(F.xxhash64("dst"), F.col("n_salt")).cast("int").alias("salt"))
    folder = run_folder(spark, "pagerank_edges")
    weighted, table = bucketed_table(weighted, ["src", "salt"], n_parts, folder)

    sending = (F.col("delta") > F.lit(tol)) & (F.col("n_salt") > 0)
    frontier = info.select("id", "n_salt", F.lit(reset).alias("delta")).where(sending)

    def sent_along(e: DataFrame, fr: DataFrame) -> DataFrame:
        senders = fr.select(F.col("id").alias("src"), "delta",
                            F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt"))
        msgs = e.join(senders.hint("shuffle_hash"), ["src", "salt"]).select(
            F.col("dst").alias("id"), (F.col("delta") * F.col("w")).alias("m"), F.col("dst_n_salt").alias("n_salt"))
        return msgs.groupBy("id").agg(F.max("n_salt").alias("n_salt"),
                                      (F.lit(1.0 - reset) * F.sum("m")).alias("delta"))

    def fold(parts: list[DataFrame]) -> DataFrame:
        union = parts[0]
        for f in parts[1:]:
            union = union.unionByName(f)
        return cut_lineage(union.groupBy("id").agg(F.sum("delta").alias("delta"), F.max("n_salt").alias("n_salt")))

    max_rounds = 2 + math.ceil(math.log(max(1.0, reset * info.count() / tol)) / -math.log(1 - reset))
    inner = weighted.where(F.col("dst_n_salt") > 0)
    sent, rounds = [frontier], 0
    try:
        while not frontier.isEmpty():
            if rounds > max_rounds + rounds_per_check:
                raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
            for _ in range(max(1, rounds_per_check)):
                frontier = sent_along(inner, frontier).where(sending)
                sent.append(frontier)
                rounds += 1
            frontier = sent[-1] = cut_lineage(frontier)
            if len(sent) > fold_every:
                sent = [fold(sent)]
        received = sent_along(weighted, fold(sent)).select("id", "delta")
        ranks = cut_lineage(info.select("id").join(received, "id", "left")
                            .select("id", (F.lit(reset) + F.coalesce("delta", F.lit(0.0))).alias("rank")))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        remove_own_folder(spark, folder)

    total = ranks.agg(F.sum("rank").alias("t"), F.count(F.lit(1)).alias("n")).first()
    if not total["n"]:
        return ranks
    return ranks.select("id", (F.col("rank") * F.lit(float(total["n"]) / total["t"])).alias("rank"))
