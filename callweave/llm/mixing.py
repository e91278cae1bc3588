"""Mixing sources to target weights by repeating and dropping documents.

The words of each source are summed, which gives the rate at which the source
must be repeated to reach its target. A document is then emitted floor(rate)
times, plus once more with a chance equal to the fraction. The draw is a hash of
the document and a seed, so reruns and lost tasks give the same mix. Few or very
uneven documents can miss a target by far under one seed, so each source uses the
one of several seeds that comes closest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.session import cut_lineage
from callweave.sources.tables import table_path

WORD = r"[^ \t-\r]+"

#: No document is taken more often than this, so no target exceeds its source's size times this.
MAX_REPEATS = 3
#: Seeds that are tried for every source.
SEEDS = 32
#: Source tables up to this many bytes are sent to every task; larger ones are joined by shuffling.
BROADCAST_BYTES = 8 << 20


def cyclic_weight(place: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by a source's place (from 0) in the order of names."""
    return place % 3 + 1


def source_targets(sizes: DataFrame, weight=cyclic_weight, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` for every source.

    ``sizes`` holds ``source`` and ``size`` per document. The targets share the
    total of all sizes by weight. A target above ``max_repeats`` times its
    source's size stops there, and the rest is shared again by weight among the
    others: all open targets are one level times their weight. Sources are
    filled up in the order in which a rising level meets their limits, so the
    level follows from running sums. The windows hold one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.select("source", "source_size", weight(F.row_number().over(by_name) - 1).cast("double").alias("w"))
    filled = Window.orderBy((F.col("source_size") / F.col("w")), F.col("source").asc_nulls_last())
    earlier, rest = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    limit = max_repeats * F.col("source_size")
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum(limit).over(earlier), F.lit(0))) / F.sum("w").over(rest)
    leveled = sources.withColumns({"limit": limit.cast("double"), "level": level})
    # The level that holds is the one at the first source whose limit it does not pass; later ones are lower.
    final = F.max(F.when(F.col("level") * F.col("w") <= F.col("limit"), F.col("level"))).over(Window.partitionBy())
    target = F.least(F.col("limit"), F.coalesce(final * F.col("w"), F.col("limit")))
    return leveled.withColumn("target", target).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("rate"))


def _copies(key: str, seed: Column) -> Column:
    """How often a document is taken: its source's rate, rounded up or down at random."""
    draw = F.pmod(F.xxhash64(key, seed), F.lit(1 << 52)) / (1 << 52)
    whole = F.floor("rate")
    return (whole + (draw < F.col("rate") - whole).cast("int")).cast("int")


def _best_seeds(docs: DataFrame, key: str, seed: int) -> DataFrame:
    """``_source`` and the seed under which its taken words come closest to its target."""
    taken = F.array(*[F.struct(F.abs(F.sum(F.col("size") * _copies(key, F.lit(s))) - F.first("target")).alias("miss"), F.lit(s).alias("seed"))
                      for s in range(seed, seed + SEEDS)])
    return docs.groupBy("_source").agg(F.array_min(taken)["seed"].alias("_seed"))


def with_copies(docs: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the number of words of ``text``, 0 for null. Null is a source of
    its own. Sources without words have rate 0, so their documents are left out.
    Input columns with one of these names are replaced.
    """
    docs = docs.drop("source_size", "target", "rate", "copies").withColumn(
        "size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"))
    targets = cut_lineage(source_targets(docs.select("source", "size"))).withColumnRenamed("source", "_source")
    bytes_held = targets.agg(F.sum(F.coalesce(F.octet_length("_source"), F.lit(0)) + 64)).first()[0] or 0
    sent = F.broadcast if bytes_held <= BROADCAST_BYTES else lambda df: df
    same = F.col("source").eqNullSafe(F.col("_source"))
    seeds = _best_seeds(docs.select(key, "source", "size").join(sent(targets), same), key, seed).withColumnRenamed("_source", "_name")
    seeded = cut_lineage(targets.join(seeds, F.col("_source").eqNullSafe(F.col("_name"))).drop("_name"))
    return docs.join(sent(seeded), same).withColumn("copies", _copies(key, F.col("_seed"))).drop("_source", "rate", "_seed")


def mix_documents(docs: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    names = docs.columns
    counted = with_copies(docs.select(F.struct(*names).alias("_doc"), key, "source", "text"), key, seed)
    return counted.where("copies > 0").select("_doc", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    return with_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
