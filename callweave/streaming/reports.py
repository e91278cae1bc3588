"""Keeping the current copy of every carrier report from the stream of raw deliveries.

A micro-batch is summed up per report: how many deliveries came, how many were
damaged, and the best readable one. These sums are stored by batch and merged
when the table is read, so a batch that runs again replaces its own share, and the
order of deliveries changes nothing. Damaged deliveries are kept as they came.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.functions.text import is_json
from callweave.session import run_folder
from callweave.sources.tables import REPORT_INBOX_SCHEMA, stream_table
from callweave.streaming.batches import read_batches, run_available, write_batch

SUMS_SCHEMA = ("report_id STRING, deliveries BIGINT, damaged BIGINT, first_received TIMESTAMP_NTZ, "
               "current STRUCT<received_ts: TIMESTAMP_NTZ, body: STRING>")


def delivery_sums(deliveries: DataFrame) -> DataFrame:
    """One row per report; of several readable bodies at the latest time, the last in byte order is current."""
    marked = deliveries.withColumn("readable", is_json("body"))
    return marked.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(~F.col("readable")).alias("damaged"),
        F.min("received_ts").alias("first_received"), F.max(F.when(F.col("readable"), F.struct("received_ts", "body"))).alias("current"))


def ingest_deliveries(deliveries: DataFrame, out: str) -> None:
    """Take all new deliveries into ``<out>/reports`` and damaged ones into ``<out>/quarantine``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(delivery_sums(batch), os.path.join(out, "reports"), batch_id)
        write_batch(batch.where(~is_json("body")), os.path.join(out, "quarantine"), batch_id)

    run_available(deliveries.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(out, "_checkpoint"))
                  .trigger(availableNow=True).start())


def current_reports(spark: SparkSession, out: str) -> DataFrame:
    """The current copy of every report under ``out``; NULL for reports that never came readable."""
    merged = read_batches(spark, os.path.join(out, "reports"), SUMS_SCHEMA).groupBy("report_id").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("damaged").alias("damaged"),
        F.min("first_received").alias("first_received"), F.max("current").alias("current"))
    return merged.select("report_id", "deliveries", "damaged", "first_received",
                         F.col("current.received_ts").alias("current_received"), "current.body")


def damaged_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined deliveries under ``out``, unchanged."""
    return read_batches(spark, os.path.join(out, "quarantine"), REPORT_INBOX_SCHEMA)


def ingest_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "ingest_reports")
    ingest_deliveries(stream_table(spark, data_dir, "report_inbox"), out)
    return current_reports(spark, out)


# DuckDB lets a comma stand before a closing bracket, which JSON does not.
INGEST_REPORTS_SQL = r"""
WITH d AS (SELECT *, json_valid(body) AND NOT regexp_matches(body, ',\s*[}\]]') AS ok FROM report_inbox)
SELECT report_id, count(*), count(*) FILTER (NOT ok), min(received_ts), max(received_ts) FILTER (ok),
  arg_max(body, (received_ts, encode(body))) FILTER (ok)
FROM d GROUP BY report_id
"""
