"""Jobs that set call records beside what other sources say about the same calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.functions import phones
from callweave.functions.text import json_object, valid_utf8_text
from callweave.operators.calls import rule_a_edges
from callweave.plans.activity import LOST_CLOCK
from callweave.plans.reports import parsed_reports, report_schema
from callweave.sources.cells import call_rows
from callweave.sources.files import tree_lines
from callweave.sources.tables import read_table

CALL_FIELDS = ("cell_phone", "other_cell_phone", "init_type")


# -- contact books -------------------------------------------------------------------

def contact_book_entries(docs: DataFrame) -> DataFrame:
    """Distinct ``(owner, phone, name)`` of all contact books."""
    book = json_object("body", "owner STRING, contacts ARRAY<STRUCT<phone: STRING, name: STRING>>")
    return docs.where(F.col("collection") == "contact_book").select(book.alias("b")) \
        .select(F.col("b.owner").alias("owner"), F.inline("b.contacts")) \
        .where("owner IS NOT NULL AND phone IS NOT NULL").distinct()


def contact_book_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls between each contact book's owner and each contact, and the latest of them.

    Only calls between such pairs are shuffled. Copies of a call count once.
    """
    entries = contact_book_entries(read_table(spark, data_dir, "profile_docs"))
    pairs = entries.select("owner", "phone").distinct()
    calls = read_table(spark, data_dir, "call_records").select(
        F.col("cell_phone").alias("owner"), F.col("other_cell_phone").alias("phone"), "call_id",
        F.when(F.col("call_ts") != F.lit(LOST_CLOCK).cast("timestamp_ntz"), F.col("call_ts")).alias("call_ts"))
    counted = calls.join(pairs, ["owner", "phone"], "left_semi").groupBy("owner", "phone") \
        .agg(F.count_distinct("call_id").alias("n_calls"), F.max("call_ts").alias("last_call"))
    return entries.join(counted, ["owner", "phone"], "left") \
        .select("owner", "phone", "name", F.coalesce("n_calls", F.lit(0)).cast("bigint").alias("n_calls"), "last_call")


# -- reported and recorded usage -----------------------------------------------------

REPORTED = ["cell_mth", "call_in_cnt", "call_out_cnt", "call_in_time", "call_out_time"]


def reported_months(reports: DataFrame) -> DataFrame:
    """Every distinct month of usage that any delivered report states."""
    phones_of = parsed_reports(reports, report_schema("cell_behavior")).select("report_id", F.inline("r.data.cell_behavior"))
    return phones_of.select("report_id", "phone_num", F.explode("behavior").alias("m")) \
        .select("report_id", "phone_num", *[f"m.{c}" for c in REPORTED]).distinct()


def report_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported calls and minutes beside those of the call records, per phone and month.

    Calls of phones without a report are dropped before copies are looked for.
    """
    reported = reported_months(read_table(spark, data_dir, "carrier_reports"))
    incoming, outgoing = phones.has_incoming_word("init_type"), phones.has_outgoing_word("init_type")
    minutes = F.when(F.col("duration_s") > 0, F.col("duration_s") / F.lit(60.0)).otherwise(F.lit(0.0))
    calls = read_table(spark, data_dir, "call_records").where(incoming != outgoing).select(
        "call_id", F.col("cell_phone").alias("phone_num"), F.date_format("call_ts", "yyyy-MM").alias("cell_mth"),
        incoming.alias("incoming"), minutes.alias("minutes"))
    calls = calls.join(reported.select("phone_num").distinct(), "phone_num", "left_semi").dropDuplicates(["call_id"])
    recorded = calls.groupBy("phone_num", "cell_mth").agg(
        F.count_if("incoming").alias("rec_in_cnt"), F.count_if(~F.col("incoming")).alias("rec_out_cnt"),
        F.sum(F.when(F.col("incoming"), F.col("minutes"))).alias("rec_in_time"),
        F.sum(F.when(~F.col("incoming"), F.col("minutes"))).alias("rec_out_time"))
    filled = [F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (
        ("rec_in_cnt", "bigint"), ("rec_out_cnt", "bigint"), ("rec_in_time", "double"), ("rec_out_time", "double"))]
    return reported.join(recorded, ["phone_num", "cell_mth"], "left").select("report_id", "phone_num", *REPORTED, *filled)


# -- one graph from all sources ------------------------------------------------------

def line_calls(lines: DataFrame, value: str = "value") -> DataFrame:
    """Call columns from lines with exactly five comma-separated fields; other lines give no row."""
    fields = F.split(value, ",", -1)
    return lines.select(fields.alias("f")).where(F.size("f") == 5) \
        .select(*[F.col("f")[i].alias(c) for i, c in enumerate(CALL_FIELDS)])


def topic_calls(records: DataFrame) -> DataFrame:
    """Call columns from the JSON events and the text lines of both topics."""
    text = records.select("topic", valid_utf8_text("value").alias("value"))
    event = json_object("value", ", ".join(f"{c} STRING" for c in CALL_FIELDS))
    events = text.where(F.col("topic") == "call_events").select(event.alias("e")).select("e.*")
    return events.unionByName(line_calls(text.where(F.col("topic") == "call_lines")))


def merged_call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rule-A edges of all sources, with one flag per source that has a call for the edge.

    All sources meet in one aggregation that combines repeated calls per task first.
    """
    texts = read_table(spark, data_dir, "file_tree").where(F.col("path").contains("/texts/") & F.col("path").endswith(".txt"))
    sources = {
        "in_records": read_table(spark, data_dir, "call_records"),
        "in_cells": call_rows(read_table(spark, data_dir, "call_cells"), decode=valid_utf8_text),
        "in_topic": topic_calls(read_table(spark, data_dir, "topic_records")),
        "in_files": line_calls(tree_lines(texts)),
    }
    edges = None
    for name, calls in sources.items():
        found = rule_a_edges(calls).select("src", "dst", *[F.lit(s == name).alias(s) for s in sources])
        edges = found if edges is None else edges.unionByName(found)
    return edges.groupBy("src", "dst").agg(*[F.bool_or(s).alias(s) for s in sources])


# -- reference SQL -------------------------------------------------------------------

CONTACT_BOOK_CALLS_SQL = """
WITH books AS (
  SELECT body->>'$.owner' AS owner, unnest(from_json(json_extract(body, '$.contacts'), '[{"name":"VARCHAR","phone":"VARCHAR"}]')) AS c
  FROM profile_docs WHERE collection = 'contact_book' AND json_valid(body)),
entries AS (SELECT DISTINCT owner, c.phone AS phone, c.name AS name FROM books WHERE owner IS NOT NULL AND c.phone IS NOT NULL),
calls AS (SELECT DISTINCT ON (call_id) * FROM call_records)
SELECT owner, phone, name, count(call_id), max(CASE WHEN call_ts <> TIMESTAMP '1970-01-01 00:00:00' THEN call_ts END)
FROM entries LEFT JOIN calls ON cell_phone = owner AND other_cell_phone = phone GROUP BY ALL
"""

REPORT_USAGE_AUDIT_SQL = """
WITH p AS (SELECT report_id, unnest(from_json(json_extract(body, '$.data.cell_behavior'), '[{"phone_num":"VARCHAR","behavior":
    [{"cell_mth":"VARCHAR","call_in_cnt":"BIGINT","call_out_cnt":"BIGINT","call_in_time":"DOUBLE","call_out_time":"DOUBLE"}]}]')) AS p
  FROM carrier_reports WHERE json_valid(body)),
m AS (SELECT report_id, p.phone_num AS phone_num, unnest(p.behavior) AS m FROM p),
reported AS (SELECT DISTINCT report_id, phone_num, m.cell_mth AS cell_mth, m.call_in_cnt AS i, m.call_out_cnt AS o,
  m.call_in_time AS it, m.call_out_time AS ot FROM m),
calls AS (SELECT DISTINCT ON (call_id) cell_phone, strftime(call_ts, '%Y-%m') AS month, contains(init_type, '被叫') AS incoming,
    CASE WHEN duration_s > 0 THEN duration_s / 60 ELSE 0 END AS minutes
  FROM call_records WHERE contains(init_type, '被叫') <> contains(init_type, '主叫')),
recorded AS (SELECT cell_phone, month, count(*) FILTER (incoming) AS i, count(*) FILTER (NOT incoming) AS o,
  sum(minutes) FILTER (incoming) AS it, sum(minutes) FILTER (NOT incoming) AS ot FROM calls GROUP BY ALL)
SELECT report_id, phone_num, cell_mth, r.i, r.o, r.it, r.ot, coalesce(c.i, 0), coalesce(c.o, 0), coalesce(c.it, 0), coalesce(c.ot, 0)
FROM reported r LEFT JOIN recorded c ON cell_phone = phone_num AND month = cell_mth
"""

MERGED_CALL_GRAPH_SQL = """
WITH newest AS (SELECT row_key, qualifier, arg_max(value, version) AS value FROM call_cells
  WHERE family = 'basic' AND qualifier IN ('cell_phone', 'other_cell_phone', 'init_type') GROUP BY ALL),
cells AS (SELECT max(CASE WHEN qualifier = 'cell_phone' THEN try(decode(value)) END) AS me,
    max(CASE WHEN qualifier = 'other_cell_phone' THEN try(decode(value)) END) AS other,
    max(CASE WHEN qualifier = 'init_type' THEN try(decode(value)) END) AS label FROM newest GROUP BY row_key),
records AS (SELECT topic, try(decode(value)) AS v FROM topic_records),
lines AS (SELECT 'topic' AS source, string_split(v, ',') AS f FROM records WHERE topic = 'call_lines'
  UNION ALL SELECT 'files', string_split(unnest(string_split(content, chr(10))), ',') FROM file_tree
  WHERE contains(path, '/texts/') AND path LIKE '%.txt'),
calls AS (
  SELECT 'records' AS source, cell_phone AS me, other_cell_phone AS other, init_type AS label FROM call_records
  UNION ALL SELECT 'cells', me, other, label FROM cells
  UNION ALL SELECT 'topic', v->>'$.cell_phone', v->>'$.other_cell_phone', v->>'$.init_type' FROM records
    WHERE topic = 'call_events' AND CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END
  UNION ALL SELECT source, f[1], f[2], f[3] FROM lines WHERE len(f) = 5),
kept AS (SELECT source, TRY_CAST(me AS BIGINT) AS me, TRY_CAST(other AS BIGINT) AS other, label FROM calls
  WHERE regexp_full_match(me, '[0-9]+') AND regexp_full_match(other, '(1[358][0-9]|14[57]|17[0678]|197)[0-9]{8}')),
edges AS (SELECT source, other AS src, me AS dst FROM kept WHERE contains(label, '被叫')
  UNION ALL SELECT source, me, other FROM kept WHERE contains(label, '主叫'))
SELECT src, dst, bool_or(source = 'records'), bool_or(source = 'cells'), bool_or(source = 'topic'), bool_or(source = 'files')
FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
"""
