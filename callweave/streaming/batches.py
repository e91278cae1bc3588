"""Micro-batch tables for ``foreachBatch`` sinks, and state that outgrows memory.

Each micro-batch writes its rows into its own ``batch_id`` partition with
dynamic partition overwrite, so a batch that runs again after a failure replaces
its earlier attempt instead of adding to it.

What a job must remember, such as the keys it has seen, is kept by Spark in a
RocksDB state store: on local disk, saved to the streaming checkpoint, and looked
up by key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.session import path_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace micro-batch ``batch_id``'s rows in the table at ``path``."""
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """Stored rows without the batch column, of one batch or of all; empty if there are none yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path)
    return (rows if batch_id is None else rows.where(F.col("batch_id") == batch_id)).drop("batch_id")


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_stateful(rows: DataFrame, handle: Callable[[DataFrame, int], None], out: str) -> None:
    """Run a query with state over all rows that are there, passing what changed to ``handle``."""
    conf = rows.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        run_available(rows.writeStream.outputMode("update").foreachBatch(handle)
                      .option("checkpointLocation", os.path.join(out, "_checkpoint")).trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
