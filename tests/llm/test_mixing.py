import pytest
from pyspark.sql import functions as F

from callweave.llm import mixing


def _targets(sizes):
    """Share by weight, stop at three times the size, and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, targets = {s: i % 3 + 1 for i, s in enumerate(names)}, {}
    left, still = sum(sizes.values()), set(names)
    while still:
        level = left / sum(weight[s] for s in still)
        full = {s for s in still if level * weight[s] > 3 * sizes[s]}
        if not full:
            targets |= {s: level * weight[s] for s in still}
            break
        targets |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        still -= full
    return targets


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1000, "c": 2, None: 5}, {"a": 1000, "b": 0, "é": 3, "z": 1}, {"only": 7}])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(_targets(sizes))


def test_mix_comes_near_targets_and_repeats_itself(make_docs):
    docs = make_docs([(i, "word " * (5 + i % 7), None, "ab"[i % 10 == 0]) for i in range(4000)])
    counted = mixing.with_copies(docs)
    by_source = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")), F.first("target")).collect()
    assert all(taken == pytest.approx(target, rel=0.05) for _, taken, target in by_source)
    mixed = [mixing.mix_documents(docs).groupBy("doc_id").count().orderBy("doc_id").collect() for _ in range(2)]
    assert mixed[0] == mixed[1]
    assert dict(mixed[0]) == dict(counted.where("copies > 0").select("doc_id", "copies").collect())


def test_few_uneven_documents_come_near_their_targets(make_docs):
    """Made-up sources of 30 documents, of which a few hold most words."""
    docs = make_docs([(i, "word " * (20 + 400 * (i % 13 == 0)), None, f"s{i % 6}") for i in range(180)])
    by_source = mixing.with_copies(docs).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")), F.first("target")).collect()
    assert len(by_source) == 6 and all(taken == pytest.approx(target, rel=0.05) for _, taken, target in by_source)


def test_odd_rows_keep_their_columns(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.schema == docs.schema and mixed.count() == len(odd_rows)
    assert mixing.mix_documents(docs.limit(0)).count() == 0
