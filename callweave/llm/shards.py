"""Stable shards by jump consistent hashing.

A key's shard depends on the key and the number of shards alone: there is no
ring table, and when a shard is appended only the keys that belong into it move
(Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.session import cut_lineage
from callweave.sources.tables import table_path

SHARDS = 40


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: it jumps ahead while the next jump stays below ``shards``."""
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        k = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        keys[moving] = k
        ahead = ((shard[moving] + 1) * (float(1 << 31) / ((k >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        stays = ahead < shards
        moving = moving[stays]
        shard[moving] = ahead[stays]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard (from 0) of a column of any type; null is a key like any other."""
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards), dtype="int32")

    return F.pandas_udf(place, "int")(F.xxhash64(key))


def with_slots(rows: DataFrame, shard: str = "shard", order: str = "doc_id") -> DataFrame:
    """Add ``slot``, which numbers the rows of each shard from 0 without gaps.

    Rows are numbered within their partition and shard, and each such part starts
    where the one before ends. So no task gathers a whole shard, and neither a
    full shard nor a repeated key makes one large. The rows are checkpointed
    first, so that a task that runs again finds the same partitions.
    """
    rows = cut_lineage(rows.withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = cut_lineage(rows.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_n"))
                         .withColumn("_begin", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    within = F.row_number().over(Window.partitionBy("_part", shard).orderBy(order))
    return rows.withColumn("_row", within).join(begins, [shard, "_part"]) \
        .withColumn("slot", F.col("_begin") + F.col("_row") - 1).drop("_part", "_begin", "_row")


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", shards: int = SHARDS) -> None:
    """Write ``docs`` to one folder ``shard=<n>`` per shard, straight from the tasks that hold the rows.

    An input column named ``shard`` is replaced. Empty shards get no folder.
    """
    docs.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, its slot there, and its shard if one more were appended.

    ``size`` is the UTF-8 length of the text plus 16; a null text counts as empty.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), SHARDS).alias("shard"),
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
