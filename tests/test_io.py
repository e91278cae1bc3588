"""File and table sinks: round trips, file limits and rerun behaviour."""

import glob
import os

from pyspark.sql import functions as F

from callweave.plans import documents, files
from callweave.plans.call_graph import write_component_results
from callweave.sinks.tables import append_rows
from callweave.sources.files import list_file_sizes, read_file_tree
from callweave.sources.tables import read_table
from callweave.streaming.files import consume_folder, publish_folder


def _write_tree(root, files_):
    for path, content in files_.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as fh:
            fh.write(content)


def test_component_results_one_folder_per_component(spark, data_root, scratch):
    out = os.path.join(scratch, "run-1")
    lines = write_component_results(spark, os.path.join(data_root, "sf0.001"), out=out)
    folders = {os.path.basename(p).split("=", 1)[1] for p in glob.glob(os.path.join(out, "component=*"))}
    assert folders == {str(r[0]) for r in lines.select("component").distinct().collect()}
    assert all(l.startswith("(") and l.endswith(")") for (l,) in lines.select("line").collect())
    # A second run into a new folder leaves the first untouched.
    before = sorted(glob.glob(os.path.join(out, "**"), recursive=True))
    write_component_results(spark, os.path.join(data_root, "sf0.001"), out=os.path.join(scratch, "run-2"))
    assert sorted(glob.glob(os.path.join(out, "**"), recursive=True)) == before


def test_result_table_rerun_appends_again(spark, data_root, scratch):
    table = os.path.join(scratch, "results")
    first = files.load_result_files(spark, os.path.join(data_root, "sf0.001"), table=table).count()
    second = files.load_result_files(spark, os.path.join(data_root, "sf0.001"), table=table).count()
    assert second == 2 * first > 0


def test_append_rows_parquet_round_trip(spark, scratch):
    df = spark.createDataFrame([("1", "2"), ("3", None)], "num string, count string")
    back = append_rows(spark, df, os.path.join(scratch, "t"))
    assert sorted(tuple(r) for r in back.collect()) == [("1", "2"), ("3", None)]


def test_export_by_ids_files_hold_at_most_1000_documents(spark, scratch):
    # Made-up documents and id lists for the test: 2,500 profiles, every id
    # listed twice with padding, plus unknown ids and another collection.
    docs = spark.range(2500).select(
        F.lit("user_profile").alias("collection"), F.format_string("%024x", "id").alias("doc_id"),
        F.format_string('{"__ID__": "%024x", "n": null, "a": {"b": [1, 2]}}', "id").alias("body"))
    lines = "\n".join(f"user_profile, {i:024x}\t" for i in list(range(2500)) * 2) + "\nuser_profile,ffff\ndevice,0\n"
    id_files = spark.createDataFrame([("/x/ids/request-0.csv", lines)], "path string, content string")
    out = os.path.join(scratch, "export")
    got = documents.export_documents(spark, id_files, docs, "user_profile", out)
    assert got.count() == got.select("doc_id").distinct().count() == 2500
    parts = glob.glob(os.path.join(out, "**", "part-*"), recursive=True)
    counts = []
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            counts.append(sum(1 for _ in fh))
    assert sum(counts) == 2500 and max(counts) <= 1000
    assert got.where("document like '%\"n\":null%'").count() == 2500


def test_compact_text_files_writes_n_files(spark, data_root, scratch):
    out = os.path.join(scratch, "compact")
    got = files.compact_text_files(spark, os.path.join(data_root, "sf0.01"), n_files=3, out=out)
    assert len(glob.glob(os.path.join(out, "part-*"))) <= 3
    tree = read_table(spark, os.path.join(data_root, "sf0.01"), "file_tree")
    from callweave.sources.files import tree_lines
    exp = tree_lines(tree.where(F.col("path").contains("/texts/") & F.col("path").endswith(".txt")))
    assert sorted(r[0] for r in got.collect()) == sorted(r[0] for r in exp.select("value").collect())


def test_real_folder_reads_like_the_tree_table(spark, scratch):
    # Made-up files for the test.
    _write_tree(scratch, {"t/a/x.txt": "1\n2\n", "t/b/y.TXT": "3", "t/_SUCCESS": "", "t/b/empty.txt": ""})
    tree = read_file_tree(spark, os.path.join(scratch, "t"))
    names = sorted(os.path.basename(r["path"]) for r in tree.collect())
    assert names == ["x.txt", "y.TXT"]
    sizes = {os.path.basename(r["path"]): r["length"] for r in list_file_sizes(spark, os.path.join(scratch, "t")).collect()}
    assert sizes["x.txt"] == 4


def test_publish_lines_and_whole_files(spark, scratch):
    # Made-up call lines for the test.
    _write_tree(scratch, {"tree/d1/a.txt": "l1\n\nl3\n", "tree/d2/b.txt": "m1", "tree/d2/c.log": "x\n",
                          "tree/d3/e.txt": ""})
    got = publish_folder(spark, os.path.join(scratch, "tree"), os.path.join(scratch, "out"))
    assert sorted(r[0] for r in got.collect()) == ["", "l1", "l3", "m1"]
    whole = publish_folder(spark, os.path.join(scratch, "tree"), os.path.join(scratch, "out2"), whole_file=True)
    assert sorted(r[0] for r in whole.collect()) == ["l1\n\nl3\n", "m1"]
    # A rerun with the same checkpoint publishes nothing new.
    again = publish_folder(spark, os.path.join(scratch, "tree"), os.path.join(scratch, "out"))
    assert again.count() == 4


def test_consume_files_once_and_cleanup_only_when_enabled(spark, scratch):
    # Made-up call lines for the test.
    _write_tree(scratch, {"keep/a.txt": "1\n2\n", "keep/b.txt": "3\n"})
    out = consume_folder(spark, os.path.join(scratch, "keep"), os.path.join(scratch, "o1"))
    assert sorted(r["value"] for r in out.collect()) == ["1", "2", "3"]
    assert len(glob.glob(os.path.join(scratch, "keep", "*"))) == 2
    _write_tree(scratch, {"gone/a.txt": "1\n", "gone/b.txt": "2\n", "gone/c.txt": "3\n"})
    out = consume_folder(spark, os.path.join(scratch, "gone"), os.path.join(scratch, "o2"), cleanup=True)
    assert sorted(r["value"] for r in out.collect()) == ["1", "2", "3"]
    assert len(glob.glob(os.path.join(scratch, "gone", "*"))) < 3


def test_tree_listing_and_scan_parameters(spark):
    # Made-up file tree for the test.
    tree = spark.createDataFrame([
        ("/r/a.txt", "x\ny\n"), ("/r/_SUCCESS", ""), ("/r/.a.crc", "c"), ("/r/sub/b.txt", ""),
        ("/r/sub/part-00000", "(1,2)"), ("/r/sub/c.log", "z"), ("/other/d.txt", "w\n"),
    ], "path string, content string")
    from callweave.sources.files import list_files, scan_text_tree
    flat = {r["path"]: r["length"] for r in list_files(tree, "/r", recursive=False).collect()}
    assert flat == {"/r/a.txt": 4}
    deep = {r["path"] for r in list_files(tree, "/r").collect()}
    assert deep == {"/r/a.txt", "/r/sub/b.txt", "/r/sub/part-00000", "/r/sub/c.log"}
    lines = sorted((r["path"], r["value"]) for r in scan_text_tree(tree, "/r").collect())
    assert lines == [("/r/a.txt", "x"), ("/r/a.txt", "y"), ("/r/sub/part-00000", "(1,2)")]
    logs = [r["value"] for r in scan_text_tree(tree, "/r", suffix=".log", path_contains="nothing").collect()]
    assert logs == ["z"]


def test_unknown_or_no_seeds_give_no_rows(spark, data_root):
    from callweave.plans import call_graph
    data_dir = os.path.join(data_root, "sf0.001")
    assert call_graph.seed_component_triangles(spark, data_dir, seed=1).count() == 0
    assert call_graph.seed_component_members(spark, data_dir, seeds=[1, 2]).count() == 0
    assert call_graph.seed_component_members(spark, data_dir, seeds=[]).count() == 0
