"""Carrier reports: typed parsing, flattening, checks and reconciliation.

Each report is one JSON document. Reports delivered twice carry the same id
and body. Every job parses bodies in place with a declared schema, projects
only the fields it needs (Catalyst prunes the JSON schema to them), and then
merges delivered copies by ``report_id``, so the shuffle carries those
fields and never whole bodies. Bodies that are not valid JSON are
quarantined, never returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.functions.text import digit_runs, is_json, last_element, nth_element
from callweave.session import cut_lineage, run_folder
from callweave.sinks.files import write_parquet
from callweave.sources.tables import read_table

CONTACT_FIELDS = [
    ("phone_num", "STRING"), ("phone_num_loc", "STRING"), ("contact_name", "STRING"),
    ("needs_type", "STRING"), ("p_relation", "STRING"),
    ("call_cnt", "BIGINT"), ("call_in_cnt", "BIGINT"), ("call_out_cnt", "BIGINT"),
    ("call_len", "DOUBLE"), ("call_in_len", "DOUBLE"), ("call_out_len", "DOUBLE"),
    ("contact_1w", "BIGINT"), ("contact_1m", "BIGINT"), ("contact_3m", "BIGINT"), ("contact_3m_plus", "BIGINT"),
    ("contact_early_morning", "BIGINT"), ("contact_morning", "BIGINT"), ("contact_noon", "BIGINT"),
    ("contact_afternoon", "BIGINT"), ("contact_night", "BIGINT"), ("contact_all_day", "BOOLEAN"),
    ("contact_weekday", "BIGINT"), ("contact_weekend", "BIGINT"), ("contact_holiday", "BIGINT"),
]
REGION_FIELDS = [
    ("region_loc", "STRING"), ("region_uniq_num_cnt", "BIGINT"),
    ("region_call_in_cnt", "BIGINT"), ("region_call_out_cnt", "BIGINT"),
    ("region_call_in_time", "DOUBLE"), ("region_call_out_time", "DOUBLE"),
    ("region_avg_call_in_time", "DOUBLE"), ("region_avg_call_out_time", "DOUBLE"),
    ("region_call_in_cnt_pct", "DOUBLE"), ("region_call_out_cnt_pct", "DOUBLE"),
    ("region_call_in_time_pct", "DOUBLE"), ("region_call_out_time_pct", "DOUBLE"),
]
USAGE_FIELDS = [
    ("cell_phone_num", "STRING"), ("cell_mth", "STRING"), ("cell_loc", "STRING"),
    ("cell_operator", "STRING"), ("cell_operator_zh", "STRING"),
    ("call_cnt", "BIGINT"), ("call_in_cnt", "BIGINT"), ("call_out_cnt", "BIGINT"),
    ("call_in_time", "DOUBLE"), ("call_out_time", "DOUBLE"),
    ("sms_cnt", "BIGINT"), ("net_flow", "DOUBLE"), ("total_amount", "DOUBLE"),
]
CHECK_TYPE = "ARRAY<STRUCT<check_point: STRING, score: BIGINT, result: STRING, evidence: STRING>>"


def _struct(fields: list[tuple[str, str]]) -> str:
    return "STRUCT<" + ", ".join(f"{n}: {t}" for n, t in fields) + ">"


# Types of the members of a report's ``data`` object.
DATA_MEMBERS = {
    "_id": "STRING",
    "contact_list": f"ARRAY<{_struct(CONTACT_FIELDS)}>",
    "data_source": "ARRAY<STRUCT<status: STRING, account: STRING, binding_time: STRING, name: STRING, "
                   "category_value: STRING, reliability: STRING, key: STRING, category_name: STRING>>",
    "behavior_check": CHECK_TYPE,
    "application_check": CHECK_TYPE,
    "person": "STRUCT<province: STRING, city: STRING, gender: STRING, age: BIGINT, sign: STRING, state: STRING, "
              "status: BOOLEAN, real_name: STRING, region: STRING, id_card_num: STRING>",
    "main_service": "ARRAY<STRUCT<company_name: STRING, company_type: STRING, total_service_cnt: BIGINT, "
                    "service_details: ARRAY<STRUCT<interact_mth: STRING, interact_cnt: BIGINT>>>>",
    "contact_region": f"ARRAY<{_struct(REGION_FIELDS)}>",
    "report": "STRUCT<token: STRING, updt: STRUCT<date: STRING>, id: STRING, version: STRING>",
    "cell_behavior": f"ARRAY<STRUCT<phone_num: STRING, behavior: ARRAY<{_struct(USAGE_FIELDS)}>>>",
    "collection_contact": "ARRAY<STRING>", "trip_consume": "ARRAY<STRING>", "ebusiness_expense": "ARRAY<STRING>",
    "deliver_address": "ARRAY<STRING>", "trip_info": "ARRAY<STRING>",
}
ENVELOPE = "code BIGINT, code_description STRING, message STRING"


def report_schema(*members: str, envelope: bool = False) -> str:
    """The report schema restricted to some ``data`` members (all by default).

    Parsing with a restricted schema lets the JSON reader skip everything
    else in a large report instead of building values that are dropped.
    """
    chosen = members or tuple(DATA_MEMBERS)
    data = "data STRUCT<" + ", ".join(f"{m}: {DATA_MEMBERS[m]}" for m in chosen) + ">"
    return f"{ENVELOPE}, {data}" if envelope or not members else data


# The full report document schema.
REPORT_SCHEMA = report_schema()

# Check point of the phone-switched-off behaviour check.
POWER_OFF_CHECK = "关机情况"


def parsed_reports(reports: DataFrame, schema: str = REPORT_SCHEMA) -> DataFrame:
    """Valid reports with the typed document in column ``r``; copies not yet merged."""
    return reports.where(is_json("body")).select("report_id", "received_ts", F.xxhash64("body").alias("body_hash"), F.from_json("body", schema).alias("r"))


def quarantined_reports(reports: DataFrame) -> DataFrame:
    """Reports whose body is not valid JSON, once per ``report_id``."""
    bad = reports.where(~is_json("body"))
    return bad.groupBy("report_id").agg(F.min("received_ts").alias("first_received"),
                                        F.first("body").alias("body")) \
        .withColumn("reason", F.lit("invalid JSON"))


def unique_fields(reports: DataFrame, fields: dict[str, Column], schema: str = REPORT_SCHEMA) -> DataFrame:
    """One row per ``report_id`` with the earliest delivery and the given fields.

    ``fields`` are expressions over the typed document ``r`` parsed with
    ``schema``; only they are shuffled to merge deliveries, never whole
    bodies. Where deliveries of one id differ, the earliest counts in every
    job; of several at one time, the one whose body has the lowest hash.
    """
    p = parsed_reports(reports, schema).select(
        "report_id", F.struct("received_ts", "body_hash").alias("place"),
        F.struct(*[c.alias(n) for n, c in fields.items()]).alias("fields"))
    first = p.groupBy("report_id").agg(F.min("place.received_ts").alias("first_received"),
                                       F.min_by("fields", "place").alias("fields"))
    return first.select("report_id", "first_received", "fields.*")


def _unique(spark: SparkSession, data_dir: str, fields: dict[str, Column], *members: str) -> DataFrame:
    return unique_fields(read_table(spark, data_dir, "carrier_reports"), fields, report_schema(*members))


def report_parse(spark: SparkSession, data_dir: str, quarantine_out: str | None = None) -> DataFrame:
    """One typed row per report; invalid bodies are written to a quarantine folder."""
    raw = read_table(spark, data_dir, "carrier_reports")
    write_parquet(quarantined_reports(raw), quarantine_out or run_folder(spark, "report_quarantine"))
    d = F.col("r.data")
    first_source = F.try_element_at(d["data_source"], F.lit(1))
    u = unique_fields(raw, {
        "code": F.col("r.code"), "code_description": F.col("r.code_description"), "data_id": d["_id"],
        "account": first_source["account"], "binding_text": first_source["binding_time"],
        "updt": d["report"]["updt"]["date"], "version": d["report"]["version"],
        "gender": d["person"]["gender"], "age": d["person"]["age"], "city": d["person"]["city"]},
        report_schema("_id", "data_source", "report", "person", envelope=True))
    return u.select(
        "report_id", "first_received", "code", "code_description", "data_id", "account",
        F.try_to_timestamp("binding_text", F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("binding_time"),
        F.try_to_timestamp("updt", F.lit("yyyy-MM-dd'T'HH:mm:ssZ")).alias("updated_at"),
        "version", "gender", "age", "city")


def report_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deliveries of ``report_inbox`` whose body is not one JSON value, as they arrived."""
    return read_table(spark, data_dir, "report_inbox").where(~is_json("body"))


def _contact_rows(u: DataFrame) -> DataFrame:
    c = u.select("report_id", F.explode("contacts").alias("c"))
    return c.select("report_id", *[F.col(f"c.{n}").alias(n) for n, _ in CONTACT_FIELDS])


def report_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report and contact with every call measure, as given."""
    return _contact_rows(_unique(spark, data_dir, {"contacts": F.col("r.data.contact_list")}, "contact_list"))


def report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per behaviour or application check, with its 1-based position."""
    p = _unique(spark, data_dir, {"behavior": F.col("r.data.behavior_check"),
                                  "application": F.col("r.data.application_check")},
                "behavior_check", "application_check")
    parts = []
    for kind in ("behavior", "application"):
        parts.append(p.select("report_id", F.lit(kind).alias("kind"), F.posexplode(kind).alias("pos", "c")))
    checks = parts[0].unionByName(parts[1])
    return checks.select("report_id", "kind", (F.col("pos") + 1).cast("bigint").alias("position"),
                         "c.check_point", "c.score", "c.result", "c.evidence")


def _region_rows(u: DataFrame) -> DataFrame:
    c = u.select("report_id", F.explode("regions").alias("c"))
    return c.select("report_id", *[F.col(f"c.{n}").alias(n) for n, _ in REGION_FIELDS])


def report_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report and region with every measure, as given."""
    return _region_rows(_unique(spark, data_dir, {"regions": F.col("r.data.contact_region")}, "contact_region"))


def report_service_months(spark: SparkSession, data_dir: str) -> DataFrame:
    u = _unique(spark, data_dir, {"services": F.col("r.data.main_service")}, "main_service")
    s = u.select("report_id", F.explode("services").alias("s"))
    m = s.select("report_id", "s.company_name", "s.company_type", "s.total_service_cnt",
                 F.explode("s.service_details").alias("m"))
    return m.select("report_id", "company_name", "company_type", "total_service_cnt",
                    "m.interact_mth", "m.interact_cnt")


def report_usage_months(spark: SparkSession, data_dir: str) -> DataFrame:
    u = _unique(spark, data_dir, {"phones": F.col("r.data.cell_behavior")}, "cell_behavior")
    p = u.select("report_id", F.explode("phones").alias("p"))
    m = p.select("report_id", F.col("p.phone_num").alias("phone_num"), F.explode("p.behavior").alias("m"))
    return m.select("report_id", "phone_num", *[F.col(f"m.{n}").alias(n) for n in (
        "cell_mth", "cell_loc", "cell_operator", "call_cnt", "call_in_cnt", "call_out_cnt", "call_in_time",
        "call_out_time", "sms_cnt", "net_flow", "total_amount")])


def _behavior_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    u = _unique(spark, data_dir, {"checks": F.col("r.data.behavior_check")}, "behavior_check")
    return u.select("report_id", F.posexplode("checks").alias("pos", "c"))


def report_power_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three numbers of the phone-switched-off sentence, per report."""
    checks = _behavior_checks(spark, data_dir).where(F.col("c.check_point") == F.lit(POWER_OFF_CHECK))
    first = checks.groupBy("report_id").agg(F.min_by("c.evidence", "pos").alias("evidence"))
    runs = digit_runs("evidence")
    return first.select("report_id", *[nth_element(runs, i).cast("bigint").alias(n) for i, n in
                                       ((1, "window_days"), (2, "days_off"), (3, "long_outages"))])


def evidence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every digit run of each behaviour check's evidence, and the last one."""
    checks = _behavior_checks(spark, data_dir)
    runs = digit_runs("c.evidence")
    return checks.select("report_id", F.col("c.check_point").alias("check_point"), runs.alias("numbers"),
                         last_element(runs).alias("last_number"))


def contact_violations(contacts: DataFrame) -> DataFrame:
    """``(report_id, phone_num, failed_check)`` for every broken identity."""
    tod = ["contact_early_morning", "contact_morning", "contact_noon", "contact_afternoon", "contact_night"]
    c = F.col
    tod_sum = sum((c(x) for x in tod[1:]), c(tod[0]))
    nonzero = sum(((c(x) != 0).cast("int") for x in tod[1:]), (c(tod[0]) != 0).cast("int"))
    tests = {
        "inout_cnt": c("call_in_cnt") + c("call_out_cnt") == c("call_cnt"),
        "inout_len": F.abs(c("call_in_len") + c("call_out_len") - c("call_len")) <= F.lit(1e-6),
        "time_of_day": tod_sum == c("call_cnt"),
        "day_type": c("contact_weekday") + c("contact_weekend") + c("contact_holiday") == c("call_cnt"),
        "recency": c("contact_1w") + c("contact_1m") + c("contact_3m") + c("contact_3m_plus") == c("call_cnt"),
        "all_day": c("contact_all_day") == (nonzero >= 4),
    }
    checked = contacts.select("report_id", "phone_num", F.array(*[
        F.struct(F.lit(name).alias("failed_check"), F.coalesce(t, F.lit(False)).alias("ok"))
        for name, t in tests.items()]).alias("t"))
    return checked.select("report_id", "phone_num", F.inline("t")).where(~F.col("ok")) \
        .select("report_id", "phone_num", "failed_check")


def report_consistency_check(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write and return every contact that breaks an arithmetic identity."""
    violations = contact_violations(report_contacts(spark, data_dir))
    out = out or run_folder(spark, "report_violations")
    write_parquet(violations, out)
    return spark.read.parquet(out)


def recompute_regions(contacts: DataFrame) -> DataFrame:
    """Region summary rebuilt from contacts, measures named as in the report."""
    def share(x: str, total: str) -> Column:
        return F.when(F.col(total) == 0, F.lit(0.0)).otherwise(F.col(x) / F.col(total))

    def avg(t: str, n: str) -> Column:
        return F.when(F.col(n) == 0, F.lit(0.0)).otherwise(F.col(t) / F.col(n))

    g = contacts.groupBy("report_id", F.col("phone_num_loc").alias("region_loc")).agg(
        F.count(F.lit(1)).alias("uniq_num_cnt"),
        F.sum("call_in_cnt").alias("call_in_cnt"), F.sum("call_out_cnt").alias("call_out_cnt"),
        F.sum("call_in_len").alias("call_in_time"), F.sum("call_out_len").alias("call_out_time"))
    w = Window.partitionBy("report_id")
    totals = {f"t_{m}": F.sum(m).over(w) for m in ("call_in_cnt", "call_out_cnt", "call_in_time", "call_out_time")}
    g = g.withColumns(totals)
    return g.select(
        "report_id", "region_loc", "uniq_num_cnt", "call_in_cnt", "call_out_cnt", "call_in_time", "call_out_time",
        avg("call_in_time", "call_in_cnt").alias("avg_call_in_time"),
        avg("call_out_time", "call_out_cnt").alias("avg_call_out_time"),
        share("call_in_cnt", "t_call_in_cnt").alias("call_in_cnt_pct"),
        share("call_out_cnt", "t_call_out_cnt").alias("call_out_cnt_pct"),
        share("call_in_time", "t_call_in_time").alias("call_in_time_pct"),
        share("call_out_time", "t_call_out_time").alias("call_out_time_pct"))


REGION_MEASURES = ["uniq_num_cnt", "call_in_cnt", "call_out_cnt", "call_in_time", "call_out_time",
                   "avg_call_in_time", "avg_call_out_time", "call_in_cnt_pct", "call_out_cnt_pct",
                   "call_in_time_pct", "call_out_time_pct"]


def report_region_reconcile(spark: SparkSession, data_dir: str, rel_tol: float = 1e-9) -> DataFrame:
    """Every region measure whose reported value differs from the recomputed one."""
    both = cut_lineage(_unique(spark, data_dir, {"contacts": F.col("r.data.contact_list"), "regions": F.col("r.data.contact_region")},
                               "contact_list", "contact_region"))
    recomputed = recompute_regions(_contact_rows(both))
    reported = _region_rows(both).select(
        "report_id", "region_loc", *[F.col(f"region_{m}").alias(m) for m in REGION_MEASURES])
    a, b = reported.alias("a"), recomputed.alias("b")
    on = (F.col("a.report_id") == F.col("b.report_id")) & F.col("a.region_loc").eqNullSafe(F.col("b.region_loc"))
    j = a.join(b, on, "full")
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"a.{m}").cast("double").alias("reported"),
                               F.col(f"b.{m}").cast("double").alias("recomputed")) for m in REGION_MEASURES])
    long = j.select(F.coalesce("a.report_id", "b.report_id").alias("report_id"),
                    F.when(F.col("a.report_id").isNotNull(), F.col("a.region_loc"))
                    .otherwise(F.col("b.region_loc")).alias("region_loc"), F.inline(pairs))
    r, x = F.col("reported"), F.col("recomputed")
    scale = F.greatest(F.abs(r), F.abs(x))
    differs = F.when(r.isNull() & x.isNull(), F.lit(False)) \
        .when(r.isNull() | x.isNull(), F.lit(True)) \
        .when(scale == 0, F.lit(False)) \
        .otherwise(F.abs(r - x) / scale > F.lit(rel_tol))
    return long.where(differs)


# -- reference SQL -------------------------------------------------------------------

_UNIQUE = """
WITH u AS (SELECT report_id, min(received_ts) AS first_received, any_value(body) AS body
           FROM carrier_reports GROUP BY report_id),
ok AS (SELECT * FROM u WHERE json_valid(body))
"""

REPORT_CONTACTS_SQL = _UNIQUE + """,
c AS (SELECT report_id, unnest(from_json(json_extract(body, '$.data.contact_list'),
  '[{"phone_num":"VARCHAR","phone_num_loc":"VARCHAR","contact_name":"VARCHAR","needs_type":"VARCHAR",
    "p_relation":"VARCHAR","call_cnt":"BIGINT","call_in_cnt":"BIGINT","call_out_cnt":"BIGINT",
    "call_len":"DOUBLE","call_in_len":"DOUBLE","call_out_len":"DOUBLE","contact_1w":"BIGINT",
    "contact_1m":"BIGINT","contact_3m":"BIGINT","contact_3m_plus":"BIGINT","contact_early_morning":"BIGINT",
    "contact_morning":"BIGINT","contact_noon":"BIGINT","contact_afternoon":"BIGINT","contact_night":"BIGINT",
    "contact_all_day":"BOOLEAN","contact_weekday":"BIGINT","contact_weekend":"BIGINT",
    "contact_holiday":"BIGINT"}]'), recursive := true) FROM ok)
SELECT * FROM c
"""

REPORT_CHECKS_SQL = _UNIQUE + """,
b AS (SELECT report_id, 'behavior' AS kind, from_json(json_extract(body, '$.data.behavior_check'),
        '[{"check_point":"VARCHAR","score":"BIGINT","result":"VARCHAR","evidence":"VARCHAR"}]') AS arr FROM ok
      UNION ALL
      SELECT report_id, 'application', from_json(json_extract(body, '$.data.application_check'),
        '[{"check_point":"VARCHAR","score":"BIGINT","result":"VARCHAR","evidence":"VARCHAR"}]') FROM ok),
e AS (SELECT report_id, kind, unnest(range(1, len(arr) + 1)) AS position, arr FROM b)
SELECT report_id, kind, position, arr[position].check_point, arr[position].score, arr[position].result,
       arr[position].evidence
FROM e
"""

REPORT_POWER_OFF_SQL = _UNIQUE + """,
b AS (SELECT report_id, unnest(from_json(json_extract(body, '$.data.behavior_check'),
        '[{"check_point":"VARCHAR","evidence":"VARCHAR"}]')) AS c FROM ok),
p AS (SELECT report_id, first(c.evidence) AS evidence FROM b WHERE c.check_point = '关机情况' GROUP BY report_id),
r AS (SELECT report_id, regexp_extract_all(coalesce(evidence, ''), '[0-9]+') AS runs FROM p)
SELECT report_id, CAST(runs[1] AS BIGINT) AS window_days, CAST(runs[2] AS BIGINT) AS days_off,
       CAST(runs[3] AS BIGINT) AS long_outages FROM r
"""

REPORT_CONSISTENCY_CHECK_SQL = REPORT_CONTACTS_SQL.replace("SELECT * FROM c", """,
t AS (
  SELECT report_id, phone_num,
    coalesce(call_in_cnt + call_out_cnt = call_cnt, false) AS inout_cnt,
    coalesce(abs(call_in_len + call_out_len - call_len) <= 1e-6, false) AS inout_len,
    coalesce(contact_early_morning + contact_morning + contact_noon + contact_afternoon + contact_night
             = call_cnt, false) AS time_of_day,
    coalesce(contact_weekday + contact_weekend + contact_holiday = call_cnt, false) AS day_type,
    coalesce(contact_1w + contact_1m + contact_3m + contact_3m_plus = call_cnt, false) AS recency,
    coalesce(contact_all_day = ((contact_early_morning <> 0)::INT + (contact_morning <> 0)::INT
             + (contact_noon <> 0)::INT + (contact_afternoon <> 0)::INT + (contact_night <> 0)::INT >= 4),
             false) AS all_day
  FROM c)
SELECT report_id, phone_num, 'inout_cnt' AS failed_check FROM t WHERE NOT inout_cnt
UNION ALL SELECT report_id, phone_num, 'inout_len' FROM t WHERE NOT inout_len
UNION ALL SELECT report_id, phone_num, 'time_of_day' FROM t WHERE NOT time_of_day
UNION ALL SELECT report_id, phone_num, 'day_type' FROM t WHERE NOT day_type
UNION ALL SELECT report_id, phone_num, 'recency' FROM t WHERE NOT recency
UNION ALL SELECT report_id, phone_num, 'all_day' FROM t WHERE NOT all_day
""")

# DuckDB lets a comma stand before a closing bracket, which JSON does not.
REPORT_PARSE_QUARANTINE_SQL = r"""
SELECT report_id, received_ts, body FROM report_inbox WHERE NOT json_valid(body) OR regexp_matches(body, ',\s*[}\]]')
"""
