"""Landing raw call exports as a clean, rerunnable call table.

Bad rows (subscriber not all digits after trimming, or the switch's lost
clock as start time) go to a quarantine folder with their reason. Good rows
are merged by ``call_id`` into a Parquet table partitioned by call month:
rows whose id is already in the table are skipped, so rerunning over the
same or overlapping input, late rows included, leaves one row per call.

The merge anti-joins on ``(call_month, call_id)``; the month equality lets
Spark prune the target table to the months present in the batch instead of
reading the whole history. Quarantined deliveries are added once, too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.functions import phones
from callweave.plans.activity import LOST_CLOCK
from callweave.session import path_exists, run_folder
from callweave.sources.tables import read_table

CALL_COLUMNS = ["call_id", "cell_phone", "other_cell_phone", "init_type", "call_ts", "duration_s",
                "other_loc", "ingest_ts"]


def classify_calls(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: trimmed good rows (one per call id) and bad rows with a reason."""
    trimmed = F.trim(F.col("cell_phone"))
    reason = F.when(trimmed.isNull(), F.lit("missing subscriber")) \
        .when(~phones.digits_only(trimmed), F.lit("subscriber not numeric")) \
        .when(F.col("call_ts") == F.lit(LOST_CLOCK).cast("timestamp_ntz"), F.lit("start time lost"))
    tagged = raw.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).withColumn("cell_phone", trimmed) \
        .select(*CALL_COLUMNS).dropDuplicates(["call_id"])
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def merge_calls(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Merge ``raw`` call records into ``table``; returns the table afterwards."""
    good, bad = classify_calls(raw)
    if path_exists(spark, quarantine):
        delivery = ["call_id", "ingest_ts"]
        bad = bad.join(spark.read.schema(bad.schema).parquet(quarantine).select(*delivery), delivery, "left_anti")
    bad.write.mode("append").parquet(quarantine)
    batch = good.withColumn("call_month", F.date_format("call_ts", "yyyy-MM"))
    if path_exists(spark, table):
        existing = spark.read.schema(batch.schema).parquet(table)
        batch = batch.join(existing.select("call_month", "call_id"), ["call_month", "call_id"], "left_anti")
    batch.write.mode("append").partitionBy("call_month").parquet(table)
    return spark.read.schema(batch.schema).parquet(table).select(*CALL_COLUMNS)


def ingest_call_records(spark: SparkSession, data_dir: str, table: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Land ``call_records`` into a clean call table (a fresh one by default)."""
    base = run_folder(spark, "call_ingest")
    table = table or os.path.join(base, "calls")
    quarantine = quarantine or os.path.join(base, "quarantine")
    return merge_calls(spark, read_table(spark, data_dir, "call_records"), table, quarantine)


# The clean call table after one run into an empty table.
INGEST_CALL_RECORDS_SQL = """
SELECT DISTINCT ON (call_id) call_id, trim(cell_phone) AS cell_phone, other_cell_phone, init_type, call_ts,
       duration_s, other_loc, ingest_ts
FROM call_records
WHERE regexp_full_match(trim(cell_phone), '[0-9]+') AND call_ts <> TIMESTAMP '1970-01-01 00:00:00'
"""
