"""What the jobs over ``documents`` return, against plain Python over the same table."""

import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from callweave.llm import bpe, language, language_model, licenses, mixing, quality_rules, repeats, shards

SPACES = "[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}


def _rows(job, spark, data_dir):
    found = job(spark, data_dir).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(by_id) == len(found)
    return by_id


def _statistics(text):
    words = re.findall(SPACES, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(SPACES, line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_quality(spark, data_dir, docs):
    got = _rows(quality_rules.document_quality, spark, data_dir)
    assert got.keys() == docs.keys()
    for i, r in got.items():
        n, *rest = _statistics(docs[i]["text"] or "")
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (n, *rest)
        assert r["base_failed"] == (n < 50 or 100 * rest[-1] > 50 * n)
        assert not (r["kept"] and r["base_failed"])
    assert any(r["kept"] for r in got.values())


def test_mix(spark, data_dir, docs):
    got = _rows(mixing.source_mix, spark, data_dir)
    sizes = {i: len(re.findall(SPACES, r["text"] or "")) for i, r in docs.items()}
    by_source, taken = Counter(), Counter()
    for i, n in sizes.items():
        by_source[docs[i]["source"]] += n
        taken[docs[i]["source"]] += got[i]["taken"]
    for i, r in got.items():
        assert (r["size"], r["source_size"]) == (sizes[i], by_source[docs[i]["source"]])
        assert r["taken"] <= 3 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0)
        assert taken[docs[i]["source"]] == pytest.approx(r["target"], rel=0.1)


def test_languages(spark, data_dir, docs):
    got = _rows(language.document_languages, spark, data_dir)
    known = {r["lang"] for r in docs.values() if r["lang"]} | {"und"}
    right = []
    for i, r in got.items():
        text, lang = docs[i]["text"] or "", docs[i]["lang"]
        assert r["held_out"] == (crc32(str(i).encode()) % 3 == 1)
        assert r["lang_pred"] in known and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") or any(c.isalpha() for c in text)
        if r["held_out"] and lang and len(text) > 200:
            right.append(r["lang_pred"] == lang)
    assert got.keys() == docs.keys() and sum(right) >= 0.9 * len(right) > 0


def test_tokens(spark, data_dir, docs):
    truth = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    truth.no_truncation()
    truth.no_padding()
    for i, r in _rows(bpe.document_tokens, spark, data_dir).items():
        ids = truth.encode(docs[i]["text"] or "", add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == sha256(truth.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_licenses(spark, data_dir, docs):
    got = _rows(licenses.document_licenses, spark, data_dir)
    for i, r in got.items():
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), docs[i]["text"] or ""))
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(words), len(places), ",".join(sorted({x for _, x in places})))
        assert (r["first_word"], r["last_word"]) == (min((k for k, _ in places), default=None), max((k for k, _ in places), default=None))
        assert set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""}
    assert got.keys() == docs.keys()


def test_repeats(spark, data_dir, docs):
    got, seen = _rows(repeats.document_repeats, spark, data_dir), set()
    for i in sorted(docs):
        words = re.findall(SPACES, docs[i]["text"] or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert tuple(got[i])[1:] == (len(words), len(gone), sha256(kept.encode()).hexdigest())


def _jump(key, buckets):
    """The published loop, one key at a time."""
    b, j = -1, 0
    while j < buckets:
        b, key = j, (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return b


def test_shards(spark, data_dir, docs):
    got = _rows(shards.document_shards, spark, data_dir)
    hashes = dict(map(tuple, spark.createDataFrame([(i,) for i in docs], "i long").selectExpr("i", "xxhash64(i)").collect()))
    slots = {}
    for i, r in got.items():
        text = (docs[i]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 16, crc32(text), "key")
        assert (r["shard"], r["grown_shard"]) == (_jump(hashes[i] % 2**64, 40), _jump(hashes[i] % 2**64, 41))
        assert r["grown_shard"] in (r["shard"], 40)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert got.keys() == docs.keys() and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_scores(spark, data_dir, docs):
    got = _rows(language_model.document_scores, spark, data_dir)
    words = lambda i: [*re.findall(SPACES, re.sub("[A-Z]", lambda m: m.group().lower(), docs[i]["text"] or "")), None]
    held = {i: crc32(str(i).encode()) % 7 == 2 for i in docs}
    seen = Counter(w for i in docs if not held[i] for w in words(i))
    for i, r in got.items():
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == \
            (held[i], len(words(i)), sum(seen[w] > 0 for w in words(i)), seen.total())
        assert r["score"] < 0
    assert got.keys() == docs.keys()
    assert sum(r["score"] for i, r in got.items() if held[i]) > sum(r["base_score"] for i, r in got.items() if held[i])
