from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from callweave.llm import shards


def test_one_more_shard_only_takes():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000, dtype=np.uint64)
    for n in (1, 2, 40, 999):
        before, after = shards.jump_hash(keys, n), shards.jump_hash(keys, n + 1)
        moved = before != after
        assert set(after[moved]) <= {n} and abs(moved.mean() - 1 / (n + 1)) < 0.02
        assert before.min() >= 0 and before.max() < n


def test_known_places():
    """Worked by hand for key 0: it first jumps to floor(1 * 2^31 / 1), beyond any count."""
    assert shards.jump_hash(np.array([0]), 1000).tolist() == [0]


def test_slots_are_gapless_also_for_repeated_keys(make_docs, odd_rows):
    docs = make_docs(odd_rows * 3 + [(None, "no id")] * 4).repartition(5)
    placed = shards.with_slots(docs.withColumn("shard", shards.shard_of(F.col("doc_id"), 3)))
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r["shard"]].append(r["slot"])
    assert sum(map(len, slots.values())) == 31
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.with_slots(docs.limit(0).withColumn("shard", F.lit(0))).count() == 0


def test_shard_folders_hold_every_row(spark, make_docs, odd_rows, scratch):
    docs = make_docs(odd_rows)
    shards.write_shards(docs, f"{scratch}/out", shards=4)
    back = spark.read.parquet(f"{scratch}/out")
    assert sorted(r[0] for r in back.select("doc_id").collect()) == [i for i, _ in odd_rows]
