"""Approximate jobs within their stated error against exact answers."""

import os

import duckdb
from callweave.plans import ingest
from callweave.sources.tables import read_table


def test_ingest_rerun_keeps_one_row_per_call(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    table, quarantine = os.path.join(scratch, "calls"), os.path.join(scratch, "bad")
    first = ingest.merge_calls(spark, read_table(spark, data_dir, "call_records"), table, quarantine).count()
    again = ingest.merge_calls(spark, read_table(spark, data_dir, "call_records"), table, quarantine)
    assert again.count() == first == again.select("call_id").distinct().count()
    assert spark.read.parquet(quarantine).where("reason is null").count() == 0
