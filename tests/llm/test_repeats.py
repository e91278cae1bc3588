import random
import re

import pyarrow as pa
import pytest

from callweave.llm import repeats, words


def _brute_force(rows):
    """Words that stay, document by document in the order of ids."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        found = re.findall("[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(found)
        for k in range(len(found) - 19):
            window = tuple(found[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        out[i] = (len(found), sum(gone), [w for w, g in zip(found, gone) if not g])
    return out


@pytest.fixture(scope="module")
def rows(odd_rows):
    """Made-up texts with shared passages, some across a text's own repeats and at its edges."""
    r = random.Random(3)
    word = lambda n: [f"{r.choice('abcdefg')}{r.randint(0, 400)}" for _ in range(n)]
    shared = [word(n) for n in (19, 20, 21, 60, 200)]
    texts = []
    for i in range(150):
        parts = [word(r.randint(0, 40)) for _ in range(3)] + r.sample(shared, 2)
        r.shuffle(parts)
        texts.append((100 + i, "\n ".join(r.choice(["  ", " "]).join(p) for p in parts)))
    return odd_rows + texts + [(500, "a " * 70), (501, "a b " * 40), (502, texts[0][1])]


@pytest.mark.parametrize("block_bytes", [words.BLOCK_BYTES, 2000])
def test_matches_brute_force(make_docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats.text_blocks, "__defaults__", (block_bytes,))
    got = repeats.remove_repeats(make_docs(rows).repartition(7)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], re.findall("[^\x20\x09-\x0D]+", r["text"] or "")) for r in got} \
        == _brute_force(rows)


def test_hot_minimisers_match_brute_force(make_docs, rows, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 10_000)
    got = repeats.remove_repeats(make_docs(rows).repartition(7)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in got} == {i: x[:2] for i, x in _brute_force(rows).items()}


def test_a_shared_line_does_not_fill_one_bucket(make_docs, monkeypatch):
    """Made-up texts with one line in common and other words around it."""
    line = " ".join(f"line{k}" for k in range(15))
    texts = [(i, " ".join(f"a{i}x{k}" for k in range(20)) + f" {line} " + " ".join(f"b{i}x{k}" for k in range(20)))
             for i in range(3000)]

    def weigh(bucket):
        return pa.table({"doc_id": [sum(bucket["raw"].to_pylist())], "tag": [0], "start": pa.array([0], pa.int32()), "n": pa.array([0], pa.int32())})

    monkeypatch.setattr(repeats, "BUCKET_BYTES", 50_000)
    monkeypatch.setattr(repeats, "_find_repeats", weigh)
    sizes = [r["doc_id"] for r in repeats.repeated_spans(repeats.with_tags(make_docs(texts), "doc_id")).collect()]
    assert max(sizes) < 4 * 50_000


def test_texts_without_repeats_stay_as_they_are(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    got = repeats.remove_repeats(docs)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == dict(odd_rows)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_copies_of_a_row_count_as_one(make_docs):
    text = " ".join(f"w{i}" for i in range(50))
    got = repeats.remove_repeats(make_docs([(1, text), (1, text), (None, text), (None, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (0, 0), (1, 50), (1, 50)]


def test_texts_that_share_an_id_are_cut_on_their_own(make_docs):
    """Made-up texts: a long one and a short one under one id, and under none, with one passage in common."""
    passage = " ".join(f"p{i}" for i in range(30))
    texts = lambda n: [passage, f"short{n} {passage}", " ".join(f"x{n}y{i}" for i in range(300))]
    rows = [(None, t) for t in texts(1)] + [(7, t) for t in texts(2)]
    got = repeats.remove_repeats(make_docs(rows).repartition(3)).collect()
    assert sorted(r["n_words"] for r in got) == sorted(len(t.split()) for _, t in rows)
    assert sum(r["n_removed"] for r in got) == 3 * 30
    assert {r["text"] for r in got} >= {texts(1)[2], texts(2)[2]}
