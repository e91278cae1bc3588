import numpy as np
import pytest

from callweave.llm import vector_search

SCHEMA = "id bigint, vector array<float>, list int"


def _truth(ids, data, query, k=10):
    distance = np.sqrt(((data - data[query])**2).sum(1))
    order = [i for i in np.lexsort((ids, distance)) if i != query][:k]
    return [(int(ids[i]), distance[i]) for i in order]


@pytest.mark.parametrize("n", [5, 400, 6000])
def test_recall_against_brute_force(spark, n):
    data = np.random.default_rng(n).standard_normal((n, 48)).astype(np.float32).astype(float)
    data[n // 2:n // 2 + n // 4] = data[0]  # a third of the rows share one vector
    ids = np.arange(n) * 3
    rows = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, data)], SCHEMA)
    found = {}
    for r in vector_search.nearest(rows, rows.where("id % 60 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = total = 0
    for query in range(0, n, 20):
        truth, got = _truth(ids, data, query), found[ids[query]]
        assert len(got) == len(truth) and got == sorted(got, key=lambda x: (x[1], x[0]))
        hits, total = hits + len({i for i, _ in got} & {i for i, _ in truth}), total + len(truth)
    assert hits >= 0.9 * total


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, None, 1), (3, [0.0, 0.0], 1), (4, [None, 1.0], 1),
                                  (5, [nan, 1.0], 1), (6, [inf, 1.0], 1), (7, [1.0], 1), (None, [1.0, 1.0], 1), (8, [1.0, 0.0], 1)], SCHEMA)
    got = vector_search.nearest(rows, rows.where("id IN (0, 2, 3)")).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == [(0, 1, 8), (0, 2, 1)]
    assert got[1]["score"] == 2**0.5
    assert vector_search.nearest(rows.limit(0), rows).count() == 0
