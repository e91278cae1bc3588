"""Streaming call-graph and usage jobs over call records arriving as a stream.

Re-delivered copies arrive days or weeks after the original, so exact
deduplication needs every key ever seen. Spark's state store on disk keeps
them (:func:`callweave.streaming.batches.start_stateful`): a micro-batch looks
up its own keys and never reads the history again.
Aggregates are stored as per-batch deltas and summed when read, so no late
row is ever dropped and a restarted batch replaces its own deltas.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.operators.calls import rule_a_edges
from callweave.plans.activity import directed_calls, monthly_usage_of
from callweave.session import run_folder
from callweave.sources.tables import stream_table
from callweave.streaming.batches import read_batches, start_stateful, write_batch

EDGE_SCHEMA = "src BIGINT, dst BIGINT, first_seen TIMESTAMP_NTZ"
DEGREE_DELTA_SCHEMA = "id BIGINT, d_in BIGINT, d_out BIGINT"
USAGE_DELTA_SCHEMA = ("subscriber STRING, month STRING, call_cnt BIGINT, call_in_cnt BIGINT, call_out_cnt BIGINT, "
                      "call_in_time DOUBLE, call_out_time DOUBLE")


def maintain_call_edges(spark: SparkSession, records: DataFrame, out: str) -> None:
    """Keep ``<out>/edges`` (new rule-A edges) and ``<out>/degree_deltas`` current.

    State holds when each edge was first seen, by its record's arrival and by
    the clock of the micro-batch. An edge is new if no earlier batch had it.
    """
    edges_path, deltas_path = os.path.join(out, "edges"), os.path.join(out, "degree_deltas")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("first_batch = last_batch").select("src", "dst", "first_seen"), edges_path, batch_id)
        stored = read_batches(spark, edges_path, EDGE_SCHEMA, batch_id)
        deltas = stored.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")) \
            .unionByName(stored.select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o"))) \
            .groupBy("id").agg(F.sum("i").cast("bigint").alias("d_in"), F.sum("o").cast("bigint").alias("d_out"))
        write_batch(deltas, deltas_path, batch_id)

    edges = rule_a_edges(records, keep=["ingest_ts"]).withColumn("now", F.current_timestamp()).groupBy("src", "dst").agg(
        F.min("ingest_ts").alias("first_seen"), F.min("now").alias("first_batch"), F.max("now").alias("last_batch"))
    start_stateful(edges, handle, out)


def maintain_monthly_usage(spark: SparkSession, records: DataFrame, out: str) -> None:
    """Keep ``<out>/usage_deltas`` current, counting each call once.

    Calls that count nowhere are dropped first, and the copies of the others
    only once, by the state: a micro-batch needs no further look at ``call_id``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Added up by size, minutes give the same sums however the records are laid out in files.
        write_batch(monthly_usage_of(batch.sortWithinPartitions("minutes")), os.path.join(out, "usage_deltas"), batch_id)

    start_stateful(directed_calls(records).select("subscriber", "call_ts", "incoming", "minutes"), handle, out)


def streaming_call_edges(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct rule-A edges with the arrival time of their first record."""
    out = out or run_folder(spark, "streaming_call_edges")
    maintain_call_edges(spark, stream_table(spark, data_dir, "call_records"), out)
    return read_batches(spark, os.path.join(out, "edges"), EDGE_SCHEMA).select("src", "dst", "first_seen")


def streaming_degrees(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """In- and out-degree of every vertex over distinct rule-A edges."""
    out = out or run_folder(spark, "streaming_degrees")
    maintain_call_edges(spark, stream_table(spark, data_dir, "call_records"), out)
    deltas = read_batches(spark, os.path.join(out, "degree_deltas"), DEGREE_DELTA_SCHEMA)
    return deltas.groupBy("id").agg(F.sum("d_in").cast("bigint").alias("in_degree"),
                                    F.sum("d_out").cast("bigint").alias("out_degree"))


def streaming_monthly_usage(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-subscriber monthly totals kept current from the call stream."""
    out = out or run_folder(spark, "streaming_monthly_usage")
    maintain_monthly_usage(spark, stream_table(spark, data_dir, "call_records"), out)
    deltas = read_batches(spark, os.path.join(out, "usage_deltas"), USAGE_DELTA_SCHEMA)
    return deltas.groupBy("subscriber", "month").agg(
        *[F.sum(c).cast(t).alias(c) for c, t in (("call_cnt", "bigint"), ("call_in_cnt", "bigint"),
                                                 ("call_out_cnt", "bigint"), ("call_in_time", "double"),
                                                 ("call_out_time", "double"))])


# -- reference SQL: the batch result the streams must converge to ---------------------------

_RULE_A_ROWS = """
WITH kept AS (
  SELECT TRY_CAST(cell_phone AS BIGINT) AS me, TRY_CAST(other_cell_phone AS BIGINT) AS other, init_type, ingest_ts
  FROM call_records
  WHERE regexp_full_match(cell_phone, '[0-9]+')
    AND regexp_full_match(other_cell_phone, '(1[358][0-9]|14[57]|17[0678]|197)[0-9]{8}')
),
rows AS (
  SELECT other AS src, me AS dst, ingest_ts FROM kept WHERE contains(init_type, '被叫')
  UNION ALL
  SELECT me AS src, other AS dst, ingest_ts FROM kept WHERE contains(init_type, '主叫')
),
edges AS (SELECT src, dst, min(ingest_ts) AS first_seen FROM rows
          WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst)
"""

STREAMING_CALL_EDGES_SQL = _RULE_A_ROWS + "SELECT src, dst, first_seen FROM edges"

STREAMING_DEGREES_SQL = _RULE_A_ROWS + """,
verts AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT id, (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
       (SELECT count(*) FROM edges WHERE src = id) AS out_degree
FROM verts
"""
