"""Streaming jobs: results equal the batch answer, and a restart adds nothing twice."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from callweave.plans.activity import LOST_CLOCK, directed_calls, monthly_usage_of
from callweave.operators.calls import rule_a_edges
from callweave.sources.tables import CALL_RECORDS_SCHEMA, read_table, stream_table
from callweave.streaming import batches, files, topics
from callweave.streaming import calls as stream_calls
from callweave.streaming.sources import topic_stream


def _split_table(spark, data_dir, name, target, order_col):
    """Write the table as two Parquet files under ``target``: earlier rows, then later rows."""
    df = read_table(spark, data_dir, name)
    if order_col == "offset":
        early = F.col("offset") % 2 == 0
    else:
        early = F.col(order_col) < F.lit("2017-04-01 00:00:00").cast("timestamp_ntz")
    first, second = df.where(early), df.where(~early)
    first.coalesce(1).write.parquet(os.path.join(target, "p1"))
    second.coalesce(1).write.parquet(os.path.join(target, "p2"))
    return [os.path.join(target, p) for p in ("p1", "p2")]


def _stage(parts, stage, k, name):
    """Make the first ``k`` parts visible in ``stage`` as ``<name>-<i>.parquet`` files."""
    os.makedirs(stage, exist_ok=True)
    for i, p in enumerate(parts[:k]):
        src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        dst = os.path.join(stage, f"{name}-{i}.parquet")
        if not os.path.exists(dst):
            os.link(os.path.join(p, src), dst)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_call_edges_stream_restart_equals_batch(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    parts = _split_table(spark, data_dir, "call_records", os.path.join(scratch, "parts"), "ingest_ts")
    stage, out = os.path.join(scratch, "stage"), os.path.join(scratch, "out")
    _stage(parts, stage, 1, "call_records")
    stream_calls.maintain_call_edges(spark, stream_table(spark, stage, "call_records"), out)
    _stage(parts, stage, 2, "call_records")
    stream_calls.maintain_call_edges(spark, stream_table(spark, stage, "call_records"), out)
    got = spark.read.parquet(os.path.join(out, "edges")).select("src", "dst", "first_seen")
    batch = rule_a_edges(read_table(spark, data_dir, "call_records"), keep=["ingest_ts"]) \
        .groupBy("src", "dst").agg(F.min("ingest_ts").alias("first_seen"))
    assert got.count() == got.select("src", "dst").distinct().count()
    assert _sorted(got) == _sorted(batch)
    deg = spark.read.parquet(os.path.join(out, "degree_deltas")).groupBy("id").agg(F.sum("d_out").alias("o"))
    assert deg.agg(F.sum("o")).first()[0] == batch.count()


def test_monthly_usage_stream_counts_late_rows_once(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    parts = _split_table(spark, data_dir, "call_records", os.path.join(scratch, "parts"), "ingest_ts")
    stage, out = os.path.join(scratch, "stage"), os.path.join(scratch, "out")
    _stage(parts, stage, 1, "call_records")
    stream_calls.maintain_monthly_usage(spark, stream_table(spark, stage, "call_records"), out)
    _stage(parts, stage, 2, "call_records")
    stream_calls.maintain_monthly_usage(spark, stream_table(spark, stage, "call_records"), out)
    deltas = spark.read.parquet(os.path.join(out, "usage_deltas"))
    got = deltas.groupBy("subscriber", "month").agg(F.sum("call_cnt").alias("n"), F.sum("call_in_cnt").alias("i"))
    exp = monthly_usage_of(directed_calls(read_table(spark, data_dir, "call_records"))) \
        .select("subscriber", "month", F.col("call_cnt").alias("n"), F.col("call_in_cnt").alias("i"))
    assert _sorted(got) == _sorted(exp)


def test_monthly_usage_takes_odd_calls_and_copies_as_one_batch_does(spark, scratch, monkeypatch):
    """Calls without a party, direction or clock don't count; copies count once, also later ones. All calls are made up."""
    march = dt.datetime(2017, 3, 5, 12)

    def call(i, me="13800000001", other="13900000001", label="主叫", at=march, seconds=90):
        return i, me, other, label, at, seconds, None, at

    first = [call(1), call(1), call(2, label="被叫", seconds=None), call(3, me=None), call(4, other=None), call(5, label=None),
             call(6, at=LOST_CLOCK), call(7, label="主叫被叫"), call(8, me="x1")]
    shuffles = []

    def write_batch(df, *args):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        batches.write_batch(df, *args)

    monkeypatch.setattr(stream_calls, "write_batch", write_batch)
    for rows in (first, [call(1), call(3, me=None), call(9)]):
        spark.createDataFrame(rows, CALL_RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in/call_records.parquet")
        got = stream_calls.streaming_monthly_usage(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [*map(tuple, got)] == [("13800000001", "2017-03", 3, 1, 2, 0.0, 3.0)]
    assert _sorted(monthly_usage_of(directed_calls(read_table(spark, f"{scratch}/in", "call_records")))) == _sorted(spark.createDataFrame(got))
    assert shuffles and set(shuffles) == {1}  # to add up; copies are gone by then


def test_call_event_ingest_restart_keeps_one_row_per_call(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    parts = _split_table(spark, data_dir, "topic_records", os.path.join(scratch, "parts"), "offset")
    stage, out = os.path.join(scratch, "stage"), os.path.join(scratch, "out")
    _stage(parts, stage, 1, "topic_records")
    topics.ingest_call_events(spark, topic_stream(spark, ["call_events"], data_dir=stage), out)
    _stage(parts, stage, 2, "topic_records")
    got = topics.ingest_call_events(spark, topic_stream(spark, ["call_events"], data_dir=stage), out)
    once = topics.ingest_call_events(spark, topic_stream(spark, ["call_events"], data_dir=data_dir),
                                     os.path.join(scratch, "once"))
    assert got.count() == got.select("call_id").distinct().count()
    assert _sorted(got) == _sorted(once)
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    assert bad.select("topic", "partition", "offset").distinct().count() == bad.count()


def test_call_line_and_record_consumers_are_exactly_once(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    parts = _split_table(spark, data_dir, "topic_records", os.path.join(scratch, "parts"), "offset")
    stage = os.path.join(scratch, "stage")
    _stage(parts, stage, 1, "topic_records")
    topics.consume_records(spark, topic_stream(spark, list(topics.TOPICS), data_dir=stage), os.path.join(scratch, "c"))
    topics.ingest_call_lines(spark, topic_stream(spark, ["call_lines"], data_dir=stage), os.path.join(scratch, "l"))
    _stage(parts, stage, 2, "topic_records")
    rec = topics.consume_records(spark, topic_stream(spark, list(topics.TOPICS), data_dir=stage),
                                 os.path.join(scratch, "c"))
    lines = topics.ingest_call_lines(spark, topic_stream(spark, ["call_lines"], data_dir=stage),
                                     os.path.join(scratch, "l"))
    total = read_table(spark, data_dir, "topic_records")
    assert rec.count() == total.count()
    assert rec.select("topic", "partition", "offset").distinct().count() == total.count()
    assert lines.select("partition", "offset").distinct().count() == lines.count()
    bad = spark.read.parquet(os.path.join(scratch, "l", "quarantine"))
    assert lines.count() + bad.count() == total.where("topic = 'call_lines'").count()


def _as_part_files(spark, data_dir, target):
    """The stream tables as folders of part files, as any large table is."""
    for name in ("call_records", "topic_records", "file_tree"):
        read_table(spark, data_dir, name).repartition(3).write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


@pytest.mark.parametrize("job", [
    stream_calls.streaming_call_edges, stream_calls.streaming_monthly_usage, stream_calls.streaming_degrees,
    topics.topic_call_ingest, topics.topic_line_calls, topics.consume_topic_records,
    files.publish_text_files, files.consume_and_delete_files])
def test_folder_tables_give_the_same_rows(spark, data_root, tmp_path_factory, job):
    data_dir = os.path.join(data_root, "sf0.001")
    folder = _as_part_files(spark, data_dir, str(tmp_path_factory.mktemp("parts")))
    got, expected = (sorted(map(repr, job(spark, d).collect())) for d in (folder, data_dir))
    assert got == expected and got


def test_first_batch_without_edges(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    calls = read_table(spark, data_dir, "call_records")
    calls.where("other_cell_phone IS NULL").coalesce(1).write.parquet(os.path.join(scratch, "a", "call_records.parquet"))
    assert stream_calls.streaming_call_edges(spark, os.path.join(scratch, "a")).count() == 0
    assert stream_calls.streaming_degrees(spark, os.path.join(scratch, "a")).count() == 0


def test_published_names_may_begin_with_a_dot_or_underscore(spark, scratch):
    rows = [("/texts/a/_x.txt", "1\n2\n"), ("/texts/.y.txt", "\n3"), ("/texts/z.TXT", "4"), ("/other/z.txt", "5"), ("/texts/e.txt", "")]
    files_table = spark.createDataFrame(rows, "path string, content string").selectExpr("path", "TIMESTAMP_NTZ'2017-01-01' modified_ts", "content")
    files_table.write.parquet(os.path.join(scratch, "file_tree.parquet"))
    assert sorted(r[0] for r in files.publish_text_files(spark, scratch).collect()) == ["", "1", "2", "3"]
    assert sorted(r[0] for r in files.publish_text_files(spark, scratch, whole_file=True).collect()) == ["\n3", "1\n2\n"]
