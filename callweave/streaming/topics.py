"""Streaming jobs over message topics: decoding, call-event and call-line ingest.

Every job checkpoints its progress, so a stopped job resumes after the last
committed micro-batch; sinks are either Spark's exactly-once file sink or
idempotent batch tables (:mod:`callweave.streaming.batches`).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.functions.text import is_valid_utf8, json_object, utf8_text, valid_utf8_text
from callweave.session import run_folder
from callweave.streaming.batches import read_batches, run_available, start_stateful, write_batch
from callweave.streaming.sources import topic_stream

TOPICS = ("call_lines", "call_events")
CALL_EVENT_SCHEMA = ("call_id BIGINT, cell_phone STRING, other_cell_phone STRING, init_type STRING, "
                     "call_ts TIMESTAMP_NTZ, duration_s BIGINT")
CALL_LINE_SCHEMA = ("topic STRING, `partition` INT, `offset` BIGINT, cell_phone STRING, other_cell_phone STRING, "
                    "init_type STRING, call_ts TIMESTAMP_NTZ, duration_s BIGINT")


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (malformed bytes become U+FFFD)."""
    return records.select("topic", "partition", "offset", utf8_text("key").alias("key"),
                          utf8_text("value").alias("value"))


def _to_ts(c) -> F.Column:
    return F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


EVENT_FIELDS = "call_id BIGINT, cell_phone STRING, other_cell_phone STRING, init_type STRING, call_ts STRING, duration_s BIGINT"


def call_event() -> Column:
    """The fields of the JSON call event in ``value``; NULL if it isn't exactly one readable object."""
    return json_object(valid_utf8_text("value"), EVENT_FIELDS)


def parse_call_events(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: JSON call events with an integer ``call_id``, and the rest."""
    tagged = records.withColumn("e", call_event())
    good = tagged.where("e.call_id IS NOT NULL").select(
        "e.call_id", "e.cell_phone", "e.other_cell_phone", "e.init_type", _to_ts(F.col("e.call_ts")).alias("call_ts"), "e.duration_s")
    bad = tagged.where("e.call_id IS NULL").select(
        "topic", "partition", "offset", F.col("value"),
        F.when(~is_valid_utf8("value"), F.lit("not UTF-8")).otherwise(F.lit("not a JSON call event")).alias("reason"))
    return good, bad


def parse_call_lines(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: five-field call lines typed, and lines that do not parse."""
    text = F.col("value").cast("string")
    f = F.split(text, ",", -1)
    ts = _to_ts(F.try_element_at(f, F.lit(4)))
    dur_text = F.try_element_at(f, F.lit(5))
    dur = F.when(dur_text.rlike("^[+-]?[0-9]+\\z"), dur_text.try_cast("bigint"))
    ok = is_valid_utf8("value") & (F.size(f) == 5) & ts.isNotNull() & dur.isNotNull()
    tagged = records.withColumn("ok", F.coalesce(ok, F.lit(False)))
    good = tagged.where("ok").select(
        "topic", "partition", "offset", f.getItem(0).alias("cell_phone"), f.getItem(1).alias("other_cell_phone"),
        f.getItem(2).alias("init_type"), ts.alias("call_ts"), dur.alias("duration_s"))
    bad = tagged.where(~F.col("ok")).select("topic", "partition", "offset", "value",
                                            F.lit("not a five-field call line").alias("reason"))
    return good, bad


def ingest_call_events(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Stream call events into ``<out>/calls`` (one row per call id) and ``<out>/quarantine``."""
    calls_path, bad_path = os.path.join(out, "calls"), os.path.join(out, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_call_events(batch)
        write_batch(good, calls_path, batch_id)
        write_batch(bad, bad_path, batch_id)

    # Unreadable events have no id to be copies by; each stands for itself.
    marked = records.withColumn("event_id", call_event()["call_id"])
    once = marked.withColumn("place", F.when(F.col("event_id").isNull(), F.struct("topic", "partition", "offset"))) \
        .dropDuplicates(["event_id", "place"])
    start_stateful(once.drop("event_id", "place"), handle, out)
    return read_batches(spark, calls_path, CALL_EVENT_SCHEMA)


def ingest_call_lines(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Stream call lines into ``<out>/calls`` (one row per record) and ``<out>/quarantine``."""
    calls_path, bad_path = os.path.join(out, "calls"), os.path.join(out, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_call_lines(batch)
        write_batch(good, calls_path, batch_id)
        write_batch(bad, bad_path, batch_id)

    q = records.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(out, "_checkpoint")) \
        .trigger(availableNow=True).start()
    run_available(q)
    return read_batches(spark, calls_path, CALL_LINE_SCHEMA)


def consume_records(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Decoded records into a Parquet file sink; exactly once across restarts."""
    q = decode_records(records).writeStream.format("parquet").option("path", os.path.join(out, "records")) \
        .option("checkpointLocation", os.path.join(out, "_checkpoint")).trigger(availableNow=True).start()
    run_available(q)
    return spark.read.parquet(os.path.join(out, "records"))


# -- jobs over a topic export ----------------------------------------------------------

def topic_call_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    records = topic_stream(spark, ["call_events"], data_dir=data_dir)
    return ingest_call_events(spark, records, out or run_folder(spark, "topic_call_ingest"))


def topic_line_calls(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    records = topic_stream(spark, ["call_lines"], data_dir=data_dir)
    return ingest_call_lines(spark, records, out or run_folder(spark, "topic_line_calls"))


def consume_topic_records(spark: SparkSession, data_dir: str, topics: tuple[str, ...] = TOPICS,
                          out: str | None = None) -> DataFrame:
    records = topic_stream(spark, list(topics), data_dir=data_dir)
    return consume_records(spark, records, out or run_folder(spark, "consume_topic"))


# -- reference SQL: the final tables after all records ----------------------------------

TOPIC_CALL_INGEST_SQL = """
WITH t AS (SELECT try(decode(value)) AS v FROM topic_records WHERE topic = 'call_events'),
ok AS (
  SELECT v FROM t
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.call_id') IN ('BIGINT', 'UBIGINT')
)
SELECT DISTINCT ON (call_id) CAST(v->>'$.call_id' AS BIGINT) AS call_id, v->>'$.cell_phone' AS cell_phone,
  v->>'$.other_cell_phone' AS other_cell_phone, v->>'$.init_type' AS init_type,
  try_strptime(v->>'$.call_ts', '%Y-%m-%d %H:%M:%S') AS call_ts,
  CASE WHEN json_type(v, '$.duration_s') IN ('BIGINT', 'UBIGINT') THEN CAST(v->>'$.duration_s' AS BIGINT) END
    AS duration_s
FROM ok
"""

TOPIC_LINE_CALLS_SQL = """
WITH t AS (SELECT topic, "partition", "offset", try(decode(value)) AS v FROM topic_records WHERE topic = 'call_lines'),
f AS (SELECT topic, "partition", "offset", string_split(v, ',') AS f FROM t WHERE v IS NOT NULL)
SELECT topic, "partition", "offset", f[1] AS cell_phone, f[2] AS other_cell_phone, f[3] AS init_type,
       try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS call_ts, TRY_CAST(f[5] AS BIGINT) AS duration_s
FROM f
WHERE len(f) = 5 AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
"""
