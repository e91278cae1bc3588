"""Physical plans: no Python UDFs, no Cartesian products, filters reach the scans."""

import os

import pytest

from callweave.plans import activity, call_graph, cell_store, relations, reports
from callweave.operators.triangles import triangle_counts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("make", [
    lambda s, d: call_graph.call_graph_edges(s, d),
    lambda s, d: call_graph.call_edges_contains(s, d),
    lambda s, d: triangle_counts(call_graph.rule_a_graph(s, d).edges),
    lambda s, d: relations.relation_triplets(s, d),
    lambda s, d: relations.graph_counts(s, d),
    lambda s, d: relations.max_degrees(s, d),
    lambda s, d: activity.contact_summary(s, d),
    lambda s, d: activity.region_summary(s, d),
    lambda s, d: reports.report_contacts(s, d),
    lambda s, d: cell_store.pivot_call_cells(s, d),
])
def test_no_python_udf_or_cartesian_product(spark, data_root, make):
    plan = _plan(make(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_cell_scan_reads_only_wanted_cells(spark, data_root):
    df = cell_store.cell_store_call_edges(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters" in plan and "family" in plan and "qualifier" in plan


def test_call_scan_prunes_columns(spark, data_root):
    df = call_graph.call_graph_edges(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "duration_s" not in scan and "other_loc" not in scan and "ingest_ts" not in scan
