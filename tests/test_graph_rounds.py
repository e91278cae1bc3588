"""Rounds of graph algorithms keep little: what they store shrinks with what is left to do."""

from pyspark.sql import functions as F

from callweave.operators import components, pagerank
from callweave.session import cut_lineage


def _hubs_and_leaves(spark):
    """40 subscribers who all talk to one hub, each with 50 contacts that talk to nobody else."""
    hub = spark.range(40).select((F.col("id") + 1_000).alias("src"), F.lit(5_000).cast("bigint").alias("dst"))
    back = hub.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    leaves = spark.range(2_000).select((F.col("id") % 40 + 1_000).alias("src"), (F.col("id") + 10_000).alias("dst"))
    return hub.unionByName(back).unionByName(leaves)


def test_components_of_a_hub_graph_shrink_in_the_first_rounds(spark, monkeypatch):
    sizes = []

    def stored(df):
        out = cut_lineage(df)
        if df.columns == ["hi", "lo"]:
            sizes.append(out.count())
        return out

    monkeypatch.setattr(components, "cut_lineage", stored)
    labels = components.component_labels(_hubs_and_leaves(spark))
    assert {r["component"] for r in labels.collect()} == {1_000} and labels.count() == 2_041
    assert sizes[0] == 2_040 and max(sizes[1:]) < 100


def test_pagerank_rounds_store_only_what_is_sent_next(spark, monkeypatch):
    rounds = []

    def stored(df):
        out = cut_lineage(df)
        if df.columns == ["id", "n_salt", "delta"]:
            rounds.append(out.count())
        return out

    monkeypatch.setattr(pagerank, "cut_lineage", stored)
    ranks = pagerank.delta_pagerank(_hubs_and_leaves(spark))
    assert ranks.count() == 2_041
    assert rounds and max(rounds) <= 41
