import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from callweave.llm import language_model as lm


def _tokens(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) + [None]


def _made_up(n, seed):
    """Texts of two made-up languages, each with its own frequent words."""
    r = random.Random(seed)
    draw = lambda kind: f"{kind}{min(int(r.paretovariate(0.7)), 3000)}"
    return [(seed * 10_000 + i, " ".join(draw("ab"[i % 2]) for _ in range(r.randint(1, 80)))) for i in range(n)]


def _score(docs, learns):
    return {r["doc_id"]: r for r in lm.score(docs, F.col("doc_id").isin(learns)).collect()}


def test_plain_scores_match_and_the_model_beats_them(make_docs, odd_rows):
    train, unseen = _made_up(400, 1), _made_up(100, 2) + odd_rows
    got = _score(make_docs(train + unseen), [i for i, _ in train])
    seen = Counter(w for _, t in train for w in _tokens(t))
    for i, text in unseen:
        words = _tokens(text)
        plain = sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(words), sum(seen[w] > 0 for w in words))
        assert got[i]["base_score"] == pytest.approx(plain)
    held = [got[i] for i, _ in unseen[:100]]
    assert sum(r["score"] for r in held) > 0.95 * sum(r["base_score"] for r in held)


def _one_by_one(texts, sweeps, burn_in):
    """Chances of ``word`` after ``context``: every guest gets up and sits down again, one at a time."""
    r = random.Random(4)
    pairs = [p for t in texts for p in zip([None, *_tokens(t)], _tokens(t))]
    seen = Counter(pairs)
    own = lm._discount(np.array(list(seen.values())))
    tables, above = {p: [] for p in seen}, {w: [] for _, w in pairs}
    size = len(above) + 1

    def parent(w):
        held, sent = sum(map(len, above.values())), sum(map(sum, above.values()))
        return (sum(above.get(w, [])) - shared * len(above.get(w, [])) + (1 + shared * held) / size) / (1 + sent)

    def chance(c, w):
        here = [t for (x, _), t in tables.items() if x == c]
        mine = tables.get((c, w), [])
        return (sum(mine) - own * len(mine) + (1 + own * sum(map(len, here))) * parent(w)) / (1 + sum(map(sum, here)))

    def sit(at, discount, new):
        pick = r.choices(range(len(at) + 1), [*(n - discount for n in at), new])[0]
        at[pick:pick + 1] = [at[pick] + 1] if pick < len(at) else [1]
        return pick == len(at) - 1 and at[pick] == 1

    def leave(at):
        pick = r.choices(range(len(at)), at)[0]
        at[pick] -= 1
        return not at[pick] and at.pop(pick) == 0

    shared, averages = 0.5, Counter()
    for sweep in range(sweeps):
        for c, w in pairs:
            if sweep and leave(tables[c, w]):
                leave(above[w])
            held = sum(len(t) for (x, _), t in tables.items() if x == c)
            if sit(tables[c, w], own, (1 + own * held) * parent(w)):
                sit(above[w], shared, (1 + shared * sum(map(len, above.values()))) / size)
        shared = lm._discount(np.array([sum(t) for t in above.values()]))
        if sweep >= burn_in:
            for c in above:
                for w in [*above, "never seen"]:
                    averages[c, w] += chance(c, w) / (sweeps - burn_in)
    return averages


def test_scores_match_guests_seated_one_by_one(make_docs):
    texts = ["a b a b c", "a b d", "c a b", "b a d d d", "a b c a b"]
    asked = ["a b", "d a c", "b", "", "c c c", "a b c a b d"]
    got = _score(make_docs(list(enumerate(texts + asked))), list(range(len(texts))))
    chances = _one_by_one(texts, 400, 50)
    for c in "abcd":
        assert sum(p for (x, _), p in chances.items() if x == c) == pytest.approx(1)
    for i, text in enumerate(asked, len(texts)):
        words = _tokens(text)
        want = sum(math.log10(chances[p]) for p in zip([None, *words], words))
        assert got[i]["score"] == pytest.approx(want, abs=0.1 * len(words))


def test_many_buckets_score_like_one(make_docs, monkeypatch):
    """Contexts that are spread over buckets keep all their guests."""
    docs, learns = make_docs(_made_up(300, 3)), list(range(30_000, 30_200))
    one = _score(docs, learns)
    monkeypatch.setattr(lm, "BUCKET_BYTES", 10_000)
    many = _score(docs, learns)
    for i, r in one.items():
        assert many[i]["base_score"] == pytest.approx(r["base_score"]) and many[i]["n_known"] == r["n_known"]
    assert sum(r["score"] for r in many.values()) == pytest.approx(sum(r["score"] for r in one.values()), rel=0.05)


def test_packed_arrays_come_back():
    arrays = [np.array([3, -1, 1 << 60]), np.empty(0, np.int64), np.array([0.5, -2.0])]
    for want, got in zip(arrays, lm.unpack(lm.pack(*arrays), np.int64, np.int64, np.float64), strict=True):
        assert want.tolist() == got.tolist()


def test_seating_follows_the_restaurant_process():
    """Against guests seated one by one."""
    rng = np.random.default_rng(8)
    for guests, opening, discount in ((2, 0.5, 0.5), (30, 2.0, 0.7), (200, 5.0, 0.3)):
        one_by_one = []
        for _ in range(2000):
            tables = 1
            for n in range(1, guests):
                tables += rng.random() < opening / (opening + n - discount * tables)
            one_by_one.append(tables)
        many = lm.seat(np.full(2000, guests), np.full(2000, opening), discount, rng)
        assert many.mean() == pytest.approx(np.mean(one_by_one), rel=0.12)


def test_rows_with_one_id_or_none_are_scored_one_by_one(make_docs):
    docs = make_docs([(1, "a b"), (1, "a b c d"), (None, "a"), (None, None)])
    assert sorted(r["n_tokens"] for r in lm.score(docs, F.lit(True)).collect()) == [1, 2, 3, 5]


def test_nothing_to_learn_from(make_docs, odd_rows):
    scores = lm.score(make_docs(odd_rows), F.lit(False)).collect()
    assert len(scores) == len(odd_rows) and all(math.isfinite(r["score"]) and r["n_known"] == 0 for r in scores)
    assert lm.score(make_docs([]), F.lit(True)).collect() == []
