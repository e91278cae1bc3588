"""Each job against the reference SQL stated beside it, run in DuckDB on the same tables."""

import datetime as dt
import decimal
import importlib
import os

import duckdb
import pytest

MODULES = ["callweave.plans.call_graph", "callweave.plans.relations", "callweave.plans.files",
           "callweave.plans.followers", "callweave.plans.reports", "callweave.plans.activity",
           "callweave.plans.cell_store", "callweave.plans.sources_compared", "callweave.plans.call_patterns",
           "callweave.plans.documents", "callweave.plans.ingest",
           "callweave.streaming.calls", "callweave.streaming.files", "callweave.streaming.topics", "callweave.streaming.reports"]
TABLES = ["call_records", "call_cells", "subscribers", "relations", "file_tree", "profile_docs",
          "topic_records", "carrier_reports", "report_inbox"]
# Jobs whose reference SQL has a different name than the function.
ALIASES = {"COMPONENT_SIZES_SQL": "component_size_table"}


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = ALIASES.get(attr, attr[:-4].lower())
                if hasattr(mod, fn):
                    out.append((name, fn, attr))
    return out


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(b))
    return a == b


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,fn,sql", _pairs())
def test_job_matches_reference_sql(spark, data_root, scale, module, fn, sql):
    mod = importlib.import_module(module)
    data_dir = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    got = _rows(getattr(mod, fn)(spark, data_dir).collect())
    exp = _rows(con.execute(getattr(mod, sql)).fetchall())
    assert len(got) == len(exp)
    bad = [(g, e) for g, e in zip(got, exp) if len(g) != len(e) or not all(_same(x, y) for x, y in zip(g, e))]
    assert not bad, bad[:3]
