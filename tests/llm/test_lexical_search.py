import math
import random
import re
from collections import Counter

import pytest

from callweave.llm import lexical_search


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _brute_force(docs, items):
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(_terms(text)) if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"QUERY_BYTES": 300, "HELD_SCORES": 5000}])
def test_matches_brute_force(spark, odd_rows, monkeypatch, limits):
    """Made-up texts over few words, with copies, so that many scores are ties."""
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    r = random.Random(8)
    words = [f"{a}{b}" for a in ("Tea", "é", "漢字", "ÄB", "x9") for b in range(12)]
    text = lambda n: "".join(w + r.choice([" ", "-", "\n", "_"]) for w in r.choices(words, weights=range(1, 61), k=n))
    docs = odd_rows + [(100 + i, text(r.randint(0, 60))) for i in range(700)] + [(None, text(9))]
    docs += [(1000 + i, docs[20][1]) for i in range(300)]
    items = [(i, text(r.randint(1, 40))) for i in range(30)] + [(50, None), (51, "?!"), (52, "tea1 TEA1 nowhere")]
    table = lambda rows: spark.createDataFrame(rows, "id bigint, text string")
    got = lexical_search.rank_documents(table(docs).repartition(5), table(items))
    assert sorted(map(tuple, got.collect())) == _brute_force(docs, items)
    assert lexical_search.rank_documents(table(docs).limit(0), table(items)).count() == 0
    assert lexical_search.rank_documents(table(docs), table(items).limit(0)).count() == 0


def test_shared_sums_add_up_to_the_queries():
    r = random.Random(2)
    queries = [sorted(r.sample(range(40), r.randint(0, 25))) for _ in range(60)]
    sums, parts = lexical_search.share_sums(queries, 40)
    spread = lambda p: [p] if p < 40 else [x for part in sums[p - 40] for x in spread(part)]
    assert [sorted(x for p in q for x in spread(p)) for q in parts] == queries
    assert len(sums) + sum(map(len, parts)) < 0.7 * sum(map(len, queries))
