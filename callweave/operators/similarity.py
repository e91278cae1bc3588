"""Pairs of sets that overlap, found without comparing all sets that share a member."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callweave.session import cut_lineage


def similar_sets(members: DataFrame, min_common: int, min_similarity: float) -> DataFrame:
    """``(a, b, common, similarity)`` with ``a < b`` for every pair of sets that overlaps enough.

    ``members`` holds distinct rows ``(id, member)``. The similarity is the number of
    common members over the number of all members of both (Jaccard).

    A set's members are ordered from rare to frequent. Two sets of ``n`` members or
    more that share ``k`` of them must already share one of their first ``n - k + 1``,
    so only those meet in a join. A member that a third of all sets hold comes last
    in every order and hardly ever takes part. Where two sets meet for the first time,
    all else they share comes later in both, so a pair with too few members left is
    no candidate. Nor is one whose smaller set surely has too many members that the
    other lacks: each member marks one of 64 bits of its set, and a bit that only the
    smaller set has stands for at least one such member. The others are counted row by
    row, from the smaller set of each pair, so a very large set never becomes one value.
    """
    members = cut_lineage(members.where(F.col("id").isNotNull() & F.col("member").isNotNull()))
    held = members.groupBy("member").agg(F.count(F.lit(1)).alias("held"))
    bit = F.expr("shiftleft(1L, CAST(pmod(hash(member), 64) AS INT))")
    sizes = members.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.bit_or(bit).alias("bits")).where(F.col("n") >= min_common)
    # The small margin keeps a product such as 0.1 * 30 from being rounded up.
    least = F.greatest(F.ceil(F.col("n") * F.lit(min_similarity) - F.lit(1e-9)), F.lit(min_common))
    place = F.row_number().over(Window.partitionBy("id").orderBy("held", "member"))
    # Places come before sizes, so that one shuffle and one sort by ``id`` serve both.
    first = cut_lineage(members.join(cut_lineage(held), "member").withColumn("place", place).join(cut_lineage(sizes), "id")
                        .where(F.col("place") <= F.col("n") - least + 1)
                        .select("member", "id", "n", "bits", (F.col("n") - F.col("place")).alias("left")))
    # ``a`` is the smaller set of a pair here.
    a, b = first.toDF("member", "a", "n_a", "bits_a", "left_a"), first.toDF("member", "b", "n_b", "bits_b", "left_b")
    both = F.col("n_a") + F.col("n_b")
    needed = F.greatest(both * F.lit(min_similarity / (1 + min_similarity)) - F.lit(1e-6), F.lit(min_common))
    pairs = cut_lineage(a.join(b, "member").where("struct(n_a, a) < struct(n_b, b)").where(1 + F.least("left_a", "left_b") >= needed)
                        .where(F.expr("n_a - bit_count(bits_a & ~bits_b)") >= needed)
                        .select("a", "b", both.alias("both")).distinct())
    of_a, of_b = members.select(F.col("id").alias("a"), "member"), members.select(F.col("id").alias("b"), "member")
    common = pairs.join(of_a, "a").join(of_b, ["b", "member"], "left_semi") \
        .groupBy("a", "b", "both").agg(F.count(F.lit(1)).alias("common"))
    similarity = F.col("common") / (F.col("both") - F.col("common"))
    return common.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "common", similarity.alias("similarity")) \
        .where((F.col("common") >= min_common) & (F.col("similarity") >= min_similarity))
