"""Readers for the raw tables, each with an explicit schema.

Reading with a declared schema keeps jobs independent of whatever a file
footer says and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CALL_RECORDS_SCHEMA = (
    "call_id BIGINT, cell_phone STRING, other_cell_phone STRING, init_type STRING, "
    "call_ts TIMESTAMP_NTZ, duration_s BIGINT, other_loc STRING, ingest_ts TIMESTAMP_NTZ")
CALL_CELLS_SCHEMA = "row_key BINARY, family STRING, qualifier STRING, version BIGINT, value BINARY"
SUBSCRIBERS_SCHEMA = (
    "subscriber_id BIGINT, phone STRING, username STRING, full_name STRING, role STRING, "
    "age BIGINT, region STRING, registered_ts TIMESTAMP_NTZ")
RELATIONS_SCHEMA = "src BIGINT, dst BIGINT, relation STRING, since_ts TIMESTAMP_NTZ"
FILE_TREE_SCHEMA = "path STRING, modified_ts TIMESTAMP_NTZ, content STRING"
PROFILE_DOCS_SCHEMA = "collection STRING, doc_id STRING, body STRING, updated_ts TIMESTAMP_NTZ"
TOPIC_RECORDS_SCHEMA = (
    "topic STRING, `partition` INT, `offset` BIGINT, key BINARY, value BINARY, event_ts TIMESTAMP_NTZ")
CARRIER_REPORTS_SCHEMA = "report_id STRING, received_ts TIMESTAMP_NTZ, body STRING"
REPORT_INBOX_SCHEMA = CARRIER_REPORTS_SCHEMA

SCHEMAS = {
    "call_records": CALL_RECORDS_SCHEMA,
    "call_cells": CALL_CELLS_SCHEMA,
    "subscribers": SUBSCRIBERS_SCHEMA,
    "relations": RELATIONS_SCHEMA,
    "file_tree": FILE_TREE_SCHEMA,
    "profile_docs": PROFILE_DOCS_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "carrier_reports": CARRIER_REPORTS_SCHEMA,
    "report_inbox": REPORT_INBOX_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One raw table of ``data_dir`` as a streaming source.

    The table may be one file, a folder of part files, or several of either
    whose names begin with the table's. New files are picked up as they land;
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")
