"""Jobs without reference SQL against plain-Python recomputations over the raw tables."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callweave.plans import cell_store, documents, reports

SCALES = ["sf0.01", "odd"]


def _table(data_root, scale, name):
    return pq.read_table(os.path.join(data_root, scale, f"{name}.parquet")).to_pylist()


def _reports(data_root, scale):
    """One parsed body per report id, with the earliest delivery; invalid bodies skipped."""
    out = {}
    for r in _table(data_root, scale, "carrier_reports"):
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        rid = r["report_id"]
        if rid not in out or r["received_ts"] < out[rid][0]:
            out[rid] = (r["received_ts"], body)
    return out


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


def _same_rows(got, exp):
    got = sorted(got, key=repr)
    exp = sorted(exp, key=repr)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e)), (g, e)


def _f(v):
    return float(v) if v is not None else None


@pytest.mark.parametrize("scale", SCALES)
def test_report_parse(spark, data_root, scale, scratch):
    exp = []
    for rid, (first, b) in _reports(data_root, scale).items():
        d = b.get("data") or {}
        src = (d.get("data_source") or [None])[0] or {}
        bt = src.get("binding_time")
        upd = ((d.get("report") or {}).get("updt") or {}).get("date")
        person = d.get("person") or {}
        exp.append((rid, first, b.get("code"), b.get("code_description"), d.get("_id"), src.get("account"),
                    dt.datetime.strptime(bt, "%Y-%m-%d %H:%M:%S") if bt else None,
                    dt.datetime.strptime(upd, "%Y-%m-%dT%H:%M:%S%z").astimezone(dt.timezone.utc).replace(tzinfo=None)
                    if upd else None,
                    (d.get("report") or {}).get("version"), person.get("gender"), person.get("age"), person.get("city")))
    got = [tuple(r) for r in reports.report_parse(spark, os.path.join(data_root, scale),
                                                  quarantine_out=os.path.join(scratch, "q")).collect()]
    _same_rows(got, exp)


@pytest.mark.parametrize("scale", SCALES)
def test_report_regions_services_usage(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    parsed = _reports(data_root, scale)
    regions, services, usage = [], [], []
    for rid, (_, b) in parsed.items():
        d = b.get("data") or {}
        for c in d.get("contact_region") or []:
            regions.append((rid, c.get("region_loc"), c.get("region_uniq_num_cnt"), c.get("region_call_in_cnt"),
                            c.get("region_call_out_cnt"), *[_f(c.get(k)) for k in (
                                "region_call_in_time", "region_call_out_time", "region_avg_call_in_time",
                                "region_avg_call_out_time", "region_call_in_cnt_pct", "region_call_out_cnt_pct",
                                "region_call_in_time_pct", "region_call_out_time_pct")]))
        for s in d.get("main_service") or []:
            for m in s.get("service_details") or []:
                services.append((rid, s.get("company_name"), s.get("company_type"), s.get("total_service_cnt"),
                                 m.get("interact_mth"), m.get("interact_cnt")))
        for p in d.get("cell_behavior") or []:
            for m in p.get("behavior") or []:
                usage.append((rid, p.get("phone_num"), m.get("cell_mth"), m.get("cell_loc"), m.get("cell_operator"),
                              m.get("call_cnt"), m.get("call_in_cnt"), m.get("call_out_cnt"), _f(m.get("call_in_time")),
                              _f(m.get("call_out_time")), m.get("sms_cnt"), _f(m.get("net_flow")),
                              _f(m.get("total_amount"))))
    _same_rows([tuple(r) for r in reports.report_regions(spark, data_dir).collect()], regions)
    _same_rows([tuple(r) for r in reports.report_service_months(spark, data_dir).collect()], services)
    _same_rows([tuple(r) for r in reports.report_usage_months(spark, data_dir).collect()], usage)


@pytest.mark.parametrize("scale", SCALES)
def test_evidence_numbers(spark, data_root, scale):
    exp = []
    for rid, (_, b) in _reports(data_root, scale).items():
        for c in (b.get("data") or {}).get("behavior_check") or []:
            runs = tuple(re.findall("[0-9]+", c.get("evidence") or ""))
            exp.append((rid, c.get("check_point"), runs, runs[-1] if runs else None))
    got = [(r[0], r[1], tuple(r[2]), r[3])
           for r in reports.evidence_numbers(spark, os.path.join(data_root, scale)).collect()]
    _same_rows(got, exp)


MEASURES = ["uniq_num_cnt", "call_in_cnt", "call_out_cnt", "call_in_time", "call_out_time", "avg_call_in_time",
            "avg_call_out_time", "call_in_cnt_pct", "call_out_cnt_pct", "call_in_time_pct", "call_out_time_pct"]


@pytest.mark.parametrize("scale", SCALES)
def test_report_region_reconcile(spark, data_root, scale):
    exp = []
    for rid, (_, b) in _reports(data_root, scale).items():
        d = b.get("data") or {}
        groups = {}
        for c in d.get("contact_list") or []:
            g = groups.setdefault(c.get("phone_num_loc"), [0, 0, 0, 0.0, 0.0])
            g[0] += 1
            g[1] += c.get("call_in_cnt") or 0
            g[2] += c.get("call_out_cnt") or 0
            g[3] += c.get("call_in_len") or 0.0
            g[4] += c.get("call_out_len") or 0.0
        tot = [sum(g[i] for g in groups.values()) for i in range(5)]
        rec = {}
        for loc, g in groups.items():
            rec[loc] = [float(g[0]), float(g[1]), float(g[2]), g[3], g[4],
                        g[3] / g[1] if g[1] else 0.0, g[4] / g[2] if g[2] else 0.0,
                        g[1] / tot[1] if tot[1] else 0.0, g[2] / tot[2] if tot[2] else 0.0,
                        g[3] / tot[3] if tot[3] else 0.0, g[4] / tot[4] if tot[4] else 0.0]
        rep = {c.get("region_loc"): [_f(c.get("region_" + m)) for m in MEASURES]
               for c in d.get("contact_region") or []}
        for loc in set(rec) | set(rep):
            a, x = rep.get(loc, [None] * 11), rec.get(loc, [None] * 11)
            for m, r, y in zip(MEASURES, a, x):
                if r is None and y is None:
                    continue
                if r is None or y is None or (max(abs(r), abs(y)) > 0 and abs(r - y) / max(abs(r), abs(y)) > 1e-9):
                    exp.append((rid, loc, m, r, y))
    got = [tuple(r) for r in reports.report_region_reconcile(spark, os.path.join(data_root, scale)).collect()]
    _same_rows(got, exp)


@pytest.mark.parametrize("scale", SCALES)
def test_pivot_call_cells(spark, data_root, scale):
    newest = {}
    for c in _table(data_root, scale, "call_cells"):
        k = (c["row_key"], c["family"], c["qualifier"])
        if k not in newest or c["version"] > newest[k][0]:
            newest[k] = (c["version"], c["value"])
    rows = {}
    for (rk, fam, q), (_, v) in newest.items():
        rows.setdefault(rk, {})[(fam, q)] = v.decode("utf-8", errors="replace")

    def ts(t):
        try:
            return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S") if t is not None else None
        except ValueError:
            return None

    def integer(t):
        return int(t) if t is not None and re.fullmatch(r"[+-]?[0-9]+", t) else None

    exp = [(rk, r.get(("basic", "cell_phone")), r.get(("basic", "other_cell_phone")), r.get(("basic", "init_type")),
            ts(r.get(("basic", "start_time"))), integer(r.get(("basic", "duration"))), r.get(("meta", "src")))
           for rk, r in rows.items()]
    got = [(bytes(r[0]), *r[1:]) for r in cell_store.pivot_call_cells(spark, os.path.join(data_root, scale)).collect()]
    _same_rows(got, exp)


@pytest.mark.parametrize("scale", SCALES)
def test_dump_collection_round_trip(spark, data_root, scale, scratch):
    bodies = {(r["collection"], r["doc_id"]): json.loads(r["body"])
              for r in _table(data_root, scale, "profile_docs")}
    got = documents.dump_collection_json(spark, os.path.join(data_root, scale), out=os.path.join(scratch, "d"))
    rows = got.collect()
    assert len(rows) == len(bodies)
    for r in rows:
        assert json.loads(r["document"]) == bodies[(r["collection"], r["doc_id"])]


def test_report_quarantine_and_copy_merge(spark):
    # Made-up carrier reports for the test: a report delivered twice, one with
    # a body cut short, and one without a data_source.
    good = json.dumps({"code": 1, "data": {"_id": "x", "data_source": [{"account": "a1"}],
                                            "behavior_check": [{"check_point": "关机情况",
                                                                "evidence": "近180天内关机7天，连续3天以上关机1次"}]}})
    rows = [("r1", dt.datetime(2017, 3, 2), good), ("r1", dt.datetime(2017, 3, 1), good),
            ("r2", dt.datetime(2017, 3, 1), good[:40]), ("r3", dt.datetime(2017, 3, 5), '{"code": 2, "data": {}}')]
    raw = spark.createDataFrame(rows, "report_id string, received_ts timestamp_ntz, body string")
    bad = reports.quarantined_reports(raw).collect()
    assert [(r["report_id"], r["reason"]) for r in bad] == [("r2", "invalid JSON")]
    u = reports.unique_fields(raw, {"account": F.try_element_at(F.col("r.data.data_source"), F.lit(1))["account"],
                                    "checks": F.col("r.data.behavior_check")},
                              reports.report_schema("data_source", "behavior_check"))
    got = {r["report_id"]: (r["first_received"], r["account"], len(r["checks"] or [])) for r in u.collect()}
    assert got == {"r1": (dt.datetime(2017, 3, 1), "a1", 1), "r3": (dt.datetime(2017, 3, 5), None, 0)}
