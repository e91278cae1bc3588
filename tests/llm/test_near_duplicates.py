import random
from collections import Counter
from functools import cache

import numpy as np

from callweave.llm import near_duplicates


@cache
def _runs(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def _overlap(a, b):
    runs = _runs(a), _runs(b)
    return (runs[0] & runs[1]).total() / (runs[0] | runs[1]).total()


def _classes(rows):
    """Smallest id of each group of texts that links of 0.8 or more connect."""
    lowest = {i: i for i, _ in rows}
    for i, a in rows:
        for k, b in rows:
            if i < k and a is not None and b is not None and (a == b or a.split() and b.split() and _overlap(a, b) >= 0.8):
                low, high = sorted((lowest[i], lowest[k]))
                lowest = {x: low if c == high else c for x, c in lowest.items()}
    return lowest


def test_registers_agree_as_often_as_multisets_overlap():
    rng = np.random.default_rng(2)
    runs = rng.integers(1, 2**63, 900, dtype=np.uint64)
    a, b = np.concatenate([runs[:600], runs[:40].repeat(30)]), np.concatenate([runs[200:], runs[:40].repeat(9)])
    count = Counter(a.tolist()), Counter(b.tolist())
    truth = (count[0] & count[1]).total() / (count[0] | count[1]).total()
    points = near_duplicates.signatures(np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)]), 2, 8192)
    assert abs((points[0] == points[1]).mean() - truth) < 0.025


def test_classes_match_all_pairs(make_docs, odd_rows):
    """Made-up texts: chains of edits, whose ends are connected only through the texts between."""
    r = random.Random(6)
    rows = list(odd_rows)
    for chain in range(12):
        text = [f"{r.choice('abcdefgh')}{r.randint(0, 5000)}" for _ in range(r.randint(40, 150))]
        for step in range(8):
            rows.append((1000 - chain * 20 - step, " ".join(text)))
            text[r.randrange(len(text))] = f"edit{chain}.{step}"
    got = dict(near_duplicates.duplicate_classes(make_docs(rows).repartition(5)).collect())
    assert got == _classes(rows)


def test_a_group_of_near_copies_sends_out_few_links():
    """Made-up runs: 300 copies of one text, each with own changes, so that most pairs are close but no link."""
    rng = np.random.default_rng(5)
    base = rng.choice(2**32, 200, replace=False).astype(np.uint32)
    sets = [np.concatenate([base[rng.permutation(200)[:rng.integers(165, 195)]], rng.integers(0, 2**32, 12, np.uint32)]) for _ in range(300)]
    everyone = np.ones(300, bool)
    found = near_duplicates.joining_links(np.arange(300), everyone, everyone, [x.tobytes() for x in sets])

    def groups(links):
        label = list(range(300))
        for i, k in links:
            low, high = sorted((label[i], label[k]))
            label = [low if x == high else x for x in label]
        return label

    linked = lambda a, b: len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b))
    links = [(i, k) for i in range(300) for k in range(i) if linked(sets[i], sets[k])]
    assert groups(found) == groups(links) and len(found) == 300 - len(set(groups(links)))
    assert len(found) < len(links) < 300 * 299 / 2 and all(linked(sets[i], sets[k]) for i, k in found)


def test_blocks_of_one_bucket_miss_no_link(make_docs, odd_rows, monkeypatch):
    """Made-up texts, more in a bucket than one block holds."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 3)
    r = random.Random(8)
    text = [f"w{r.randint(0, 5000)}" for _ in range(100)]
    rows = []
    for i in range(40):
        changed = list(text)
        for k in r.sample(range(100), r.choice([1, 2, 3, 4])):
            changed[k] = f"edit{i}.{k}"
        rows.append((100 + i, " ".join(changed)))
    assert dict(near_duplicates.duplicate_classes(make_docs(rows + list(odd_rows))).collect()) == _classes(rows + list(odd_rows))


def test_one_of_each_class_stays(make_docs, odd_rows):
    docs = make_docs(odd_rows + [(None, "no id"), (None, "no id"), (None, None), (None, None), (4, "word")])
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 0, 1, 2, 3, 4, 5, 7, 8, 9]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0
