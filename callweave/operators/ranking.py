"""Positions within groups that stay distributed when one group is huge.

``row_number()`` over a window partitioned by a group puts each whole group
in one task, and a window without a partition puts everything in one task.
Here the rows are range partitioned on ``(group, order)`` instead, so a hot
group is spread over as many tasks as its size needs. Each row's global
index is its partition's offset plus its index inside the partition; the
per-partition row counts are one small row per partition. A row's position
is its global index minus the smallest global index of its group, plus one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.session import cut_lineage

_PART_SHIFT = 1 << 33


def positions(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based rank in ``group_cols`` by ``order``.

    ``order`` must make rows unique within a group (add an id as the last
    key), so positions are deterministic.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + order
    sorted_df = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    tagged = sorted_df.withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    })
    # The partition id and row ids are fixed by the checkpoint, so the counts
    # below and the rows they index agree even if a task is re-run.
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    # One row per partition: bounded by the partition count, not the data.
    indexed = tagged.join(F.broadcast(offsets), "_pid").select(
        "*", (F.coalesce("_off", F.lit(0)) + F.col("_mid") - F.col("_pid").cast("bigint") * F.lit(_PART_SHIFT))
        .alias("_gidx"))
    if group_cols:
        first = indexed.groupBy(*group_cols).agg(F.min("_gidx").alias("_first"))
        first = first.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)], "_first")
        same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group_cols)]
        cond = same[0]
        for c in same[1:]:
            cond = cond & c
        indexed = indexed.join(first, cond)
    else:
        indexed = indexed.withColumn("_first", F.lit(0).cast("bigint"))
    return indexed.select(*df.columns, (F.col("_gidx") - F.col("_first") + 1).alias(name))
