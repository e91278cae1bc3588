"""Hand-worked cases of jobs over files, cells, reports and calls; all rows are made up."""

import json
import logging
import os

import pytest

from callweave.plans import call_graph, cell_store, files, followers, ingest, reports


def _write(spark, folder, name, rows, schema):
    df = spark.createDataFrame(rows, ", ".join(c.split(":")[0] for c in schema))
    df.selectExpr(*[c.split(":")[1] for c in schema]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


CALLS = ["call_id long:call_id", "cell_phone string:cell_phone", "other_cell_phone string:other_cell_phone",
         "init_type string:init_type", "ts string:CAST(ts AS TIMESTAMP_NTZ) call_ts", "duration_s long:duration_s",
         "other_loc string:other_loc", "at string:CAST(at AS TIMESTAMP_NTZ) ingest_ts"]
TREE = ["path string:path", "content string:content", "at string:CAST(at AS TIMESTAMP_NTZ) modified_ts"]
REPORTS = ["report_id string:report_id", "at string:CAST(at AS TIMESTAMP_NTZ) received_ts", "body string:body"]
DAY = "2017-02-03 04:05:06"


def test_quarantine_takes_each_delivery_once(spark, scratch):
    rows = [(1, "x1", "13800000002", "a", DAY, 1, None, DAY), (2, None, "1", "a", DAY, 1, None, DAY), (3, "123", "1", "a", DAY, 1, None, DAY)]
    data = _write(spark, scratch, "call_records", rows, CALLS)
    for _ in range(2):
        table = ingest.ingest_call_records(spark, data, f"{scratch}/table", f"{scratch}/bad")
        assert [r["call_id"] for r in table.collect()] == [3]
        assert sorted(r["call_id"] for r in spark.read.parquet(f"{scratch}/bad").collect()) == [1, 2]


def test_compacted_lines_keep_carriage_returns(spark, scratch):
    data = _write(spark, scratch, "file_tree", [("/texts/a.txt", "one\r\ntwo\rthree\n", DAY)], TREE)
    assert sorted(r[0] for r in files.compact_text_files(spark, data).collect()) == ["one\r", "two\rthree"]


def test_dropped_edge_lines_are_counted(spark, scratch, caplog):
    data = _write(spark, scratch, "file_tree", [("/graphs/a.txt", "1 2\n3\nx y\n# note\n\n4\t5 6\n", DAY)], TREE)
    with caplog.at_level(logging.INFO):
        assert sorted((r["src"], r["dst"]) for r in files.scan_edge_list(spark, data).collect()) == [(1, 2), (4, 5)]
    assert "2 edge lines" in caplog.text


def test_calls_without_known_cells_keep_their_row(spark, scratch):
    rows = [(b"k1", "basic", "cell_phone", 1, b"138"), (b"k2", "basic", "colour", 1, b"red"), (b"k1", "basic", "cell_phone", 2, b"139")]
    spark.createDataFrame(rows, "row_key binary, family string, qualifier string, version long, value binary") \
        .write.parquet(f"{scratch}/call_cells.parquet")
    got = {bytes(r["row_key"]): r["cell_phone"] for r in cell_store.pivot_call_cells(spark, scratch).collect()}
    assert got == {b"k1": "139", b"k2": None}


def _report(*contacts):
    """A report with contacts of (number, region, calls in, calls out) and their true region summary."""
    regions = {}
    for _, region, n_in, n_out in contacts:
        old = regions.get(region, (0, 0, 0))
        regions[region] = (old[0] + 1, old[1] + n_in, old[2] + n_out)
    return json.dumps({"data": {
        "contact_list": [{"phone_num": p, "phone_num_loc": r, "call_in_cnt": i, "call_out_cnt": o, "call_cnt": i + o,
                          "call_in_len": 0.0, "call_out_len": 0.0} for p, r, i, o in contacts],
        "contact_region": [{"region_loc": r, "region_uniq_num_cnt": n, "region_call_in_cnt": i, "region_call_out_cnt": o}
                           for r, (n, i, o) in regions.items()]}})


def test_earliest_delivery_counts_in_every_report_job(spark, scratch):
    first, later = _report(("1", "A", 2, 3), ("2", "A", 1, 0)), _report(("9", "B", 5, 5))
    data = _write(spark, scratch, "carrier_reports", [("r", "2017-03-02 00:00:00", later), ("r", "2017-03-01 00:00:00", first),
                                                      ("r", "2017-03-03 00:00:00", later)], REPORTS)
    assert sorted(r["phone_num"] for r in reports.report_contacts(spark, data).collect()) == ["1", "2"]
    assert [(r["region_loc"], r["region_call_in_cnt"]) for r in reports.report_regions(spark, data).collect()] == [("A", 3)]
    counts = {"uniq_num_cnt", "call_in_cnt", "call_out_cnt"}
    assert not counts & {r["measure"] for r in reports.report_region_reconcile(spark, data).collect()}


@pytest.mark.parametrize("body,readable", [
    ('{"a": 1}', True), (' [1, 2]\n', True), ("3", True), ("", False), (" ", False), ('{"a": 1} {"a": 1}', False), ('{"a": 1}{"a": 1}', False),
    ("{'a': 1}", False), ('{"a": 1,}', False), ("[1,,2]", False), ('{"a": 1', False), ("ok", False), ("<html></html>", False), ("{a: 1}", False),
    ('{"a": 1, "a": 2}', True), ('{"a": 1} junk', False), ("NaN", False), ("01", False), ('"a\tb"', False), ("1],[2", False), ("null", True)])
def test_only_whole_json_values_are_readable(spark, scratch, body, readable):
    data = _write(spark, scratch, "report_inbox", [("r", DAY, body)], REPORTS)
    assert [r["body"] for r in reports.report_parse_quarantine(spark, data).collect()] == ([] if readable else [body])


@pytest.fixture()
def small_graph(spark, scratch):
    """Numbers 1 to 4 form a triangle with a tail; 5 and 6 call each other; 1 also calls itself."""
    call = lambda a, b: (a * 10 + b, f"1380000000{a}", f"1380000000{b}", "主叫", DAY, 1, None, DAY)
    return _write(spark, scratch, "call_records", [call(*e) for e in ((1, 2), (2, 3), (3, 1), (3, 4), (5, 6), (6, 5), (1, 1))], CALLS)


def test_distances_lookup_and_order(spark, small_graph):
    number = lambda k: 13800000000 + k
    hops = call_graph.call_distances(spark, small_graph, [number(4), number(4), number(6), 99]).collect()
    assert sorted((r["seed"] % 10, r["id"] % 10, r["hops"]) for r in hops) == \
        [(4, 1, 2), (4, 2, 2), (4, 3, 1), (4, 4, 0), (6, 5, 1), (6, 6, 0)]
    assert [tuple(r) for r in call_graph.component_of_number(spark, small_graph, number(4)).collect()] == [(number(4), number(1))]
    assert call_graph.component_of_number(spark, small_graph, 99).count() == 0
    ordered = call_graph.numbers_by_triangles(spark, small_graph).collect()
    assert [(r["id"] % 10, r["triangles"], r["position"]) for r in ordered] == \
        [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 0, 4), (5, 0, 5), (6, 0, 6)]


def test_rank_within_a_component_is_proportional_to_the_whole(spark, small_graph):
    whole = {r["id"]: r["rank"] for r in call_graph.call_pagerank(spark, small_graph).collect()}
    part = {r["id"]: r["rank"] for r in call_graph.seed_component_rank(spark, small_graph, 13800000001).collect()}
    assert len(part) == 4 and sum(part.values()) == pytest.approx(4)
    shares = [part[i] / whole[i] for i in part]
    assert shares == pytest.approx([shares[0]] * 4)
    assert call_graph.seed_component_rank(spark, small_graph, 99).count() == 0


def test_distinct_labels_of_components_and_communities(spark, scratch):
    data = _write(spark, scratch, "file_tree", [("/graphs/a.txt", "3 4\n4 5\n5 3\n5 1\n8 9\n9 8\n", DAY)], TREE)
    got = followers.component_and_community_labels(spark, data).collect()
    assert sorted(tuple(r) for r in got) == [("community", 3), ("component", 1), ("component", 8)]
