import numpy as np
import pytest
from pyspark.sql import functions as F

from callweave.llm import hard_negatives
from callweave.llm.hard_negatives import product

SCHEMA = "id bigint, label int, vector array<float>, rank int"


def _brute_force(rows):
    """Expected rows by sorting all scores of every anchor; vectors are padded to one width."""
    rows = [(i, label, v) for i, label, v in rows if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    whole = [[int(np.floor(float(np.float32(x)) * 256)) for x in v] for _, _, v in rows]
    out = []
    for (i, label, _), a in zip(rows, whole):
        if i % 50:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, b)), k, other) for (k, other, _), b in zip(rows, whole))
        for s, p, _ in [x for x in scores if x[2] == label and x[1] != i][:5]:
            near = [x for x in scores if x[2] != label and -50 * s <= -100 * x[0] <= -95 * s][:3]
            out += [(i, p, rank, k, -s, -n) for rank, (n, k, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(512, 64, 700), (71, 67, 99), (1, 0, 3), (40, 33, 35)])
@pytest.mark.parametrize("largest", [200, 2**28])
def test_products_are_exact(shape, largest):
    m, k, n = shape
    rng = np.random.default_rng(m)
    a, b = rng.integers(-largest, largest, (m, k)), rng.integers(-largest, largest, (k, n))
    assert (product(a, b) == a @ b).all()


@pytest.mark.parametrize("anchor_bytes", [hard_negatives.ANCHOR_BYTES, 2_000])
def test_matches_brute_force(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", anchor_bytes)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", 130)
    rng = np.random.default_rng(5)
    data = rng.standard_normal((900, 40)) + rng.standard_normal((6, 40))[rng.integers(0, 6, 900)]
    data[300:600] = data[50]  # a third of the rows share one vector, so most scores are ties
    rows = [(i, int(rng.integers(0, 4)), v.astype(np.float32).tolist()) for i, v in enumerate(data)]
    nan, inf = float("nan"), float("inf")
    rows += [(1000, 1, None), (1050, None, [1.0] * 40), (1100, 2, [None] * 40), (1150, 2, [nan] * 40), (1200, 2, [inf] * 40),
             (None, 2, [1.0] * 40), (1250, 1, [1.0, 2.0]), (1300, 1, []), (1350, 9, [0.5] * 40)]
    table = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(4)
    got = hard_negatives.hard_negatives(table, F.col("id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == _brute_force(rows)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("id") % 50 == 0).count() == 0
