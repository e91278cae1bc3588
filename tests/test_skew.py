"""Joins with a hub's edges: adaptive execution must be able to split them."""

import pytest
from pyspark.sql import functions as F

from callweave.operators import components, pagerank, triangles
from callweave.operators.graph import Graph
from callweave.session import cut_lineage

HUB = 7
CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture()
def low_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in CONF}
    for k, v in CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _split(df):
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def _edges(spark, hub_is_source):
    """40,000 edges of one hub and 4,000 of others."""
    ids = spark.range(0, 44_000, 1, 6).select((F.col("id") + 100).alias("leaf"), (F.col("id") % 11 == 0).alias("other"))
    hub = F.when(F.col("other"), F.col("leaf") + 1_000_000).otherwise(F.lit(HUB)).cast("bigint")
    src, dst = (hub, F.col("leaf")) if hub_is_source else (F.col("leaf"), hub)
    return cut_lineage(ids.select(src.alias("src"), dst.alias("dst")))


def test_degrees_of_triangles(spark, low_thresholds):
    assert _split(triangles.oriented_edges(_edges(spark, True)))


def test_component_rounds(spark, low_thresholds):
    pairs = _edges(spark, True).select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
    assert _split(components._large_star(pairs))
    largest = _edges(spark, True).select((F.col("src") + 10_000_000).alias("hi"), F.col("dst").alias("lo"))
    assert _split(components._small_star(largest))


def test_merging_the_neighbours_of_a_hub(spark, low_thresholds):
    pairs = _edges(spark, True).select(F.greatest("src", "dst").alias("hi"), (F.least("src", "dst") + 1).alias("lo"))
    assert _split(components._merge(pairs, cut_lineage(components._nearest(pairs))))


def test_component_sizes(spark, low_thresholds):
    edges = _edges(spark, True)
    labels = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn("component", F.lit(1))
    assert _split(components.component_sizes(labels, edges))


def test_out_edges_of_pagerank(spark, low_thresholds, monkeypatch):
    seen = []
    write = pagerank.bucketed_table
    monkeypatch.setattr(pagerank, "bucketed_table", lambda df, *a: (seen.append(_split(df)), write(df, *a))[1])
    pagerank.delta_pagerank(_edges(spark, True)).count()
    assert seen == [True]


def test_rounds_of_pagerank_broadcast_nothing(spark, monkeypatch):
    plans = []

    def stored(df):
        out = cut_lineage(df)
        if df.columns == ["id", "n_salt", "delta"]:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(pagerank, "cut_lineage", stored)
    ring = spark.range(50).select("id", ((F.col("id") + 1) % 50).alias("dst")).toDF("src", "dst")
    assert pagerank.delta_pagerank(ring, tol=0.1).count() == 50
    assert plans and all("Join" in p and "Broadcast" not in p for p in plans)


def test_edge_weights_id_lists_and_messages(spark, low_thresholds):
    edges = _edges(spark, False)
    vertices = cut_lineage(edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn("age", F.col("id") % 90))
    assert _split(Graph(vertices, _edges(spark, True)).map_triplets({"w": F.col("src_age")}).edges)
    assert _split(Graph(vertices, edges).subgraph_by_ids(vertices.select("id")).edges)
    older = F.when(F.col("src_age") > F.col("dst_age"), F.col("src_age"))
    assert _split(Graph(vertices, edges).aggregate_messages(older, None, [F.avg("msg").alias("mean")]))


def test_bucketed_table_has_one_file_per_bucket(spark, scratch):
    from callweave.session import bucketed_table

    rows = spark.range(0, 10_000, 1, 20).select("id", (F.col("id") % 7).alias("salt"))
    table, name = bucketed_table(rows, ["id", "salt"], 5, f"{scratch}/t")
    assert len(table.inputFiles()) <= 5 and table.count() == 10_000
    spark.sql(f"DROP TABLE {name}")
