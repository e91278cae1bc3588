import random

from callweave.llm import language

#: Common words of three languages, from which the tests make up texts.
WORDS = {
    "en": "the of and to in that was for with his they this have from not word what were when your".split(),
    "de": "der die und das nicht mit sich auf für ist eine als auch werden aus hat dass nach wird bei".split(),
    "es": "de la que el en los del se las por un para con una su al lo como más pero sus le ya o este".split(),
}


def _texts(n, seed):
    r = random.Random(seed)
    return [(seed * 10_000 + i, " ".join(r.choices(WORDS[lang], k=r.randint(5, 60))), lang, None)
            for i, lang in enumerate(r.choices(list(WORDS), k=n))]


def test_held_out_accuracy_and_odd_texts(make_docs, odd_rows):
    model = language.learn(make_docs(_texts(600, 1) + [(1, None, "en", None), (2, "no label", None, None)]))
    unseen = _texts(300, 2)
    got = {r["doc_id"]: r for r in language.predict(make_docs(unseen + [(i, t) for i, t in odd_rows]), model).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, _, lang, _ in unseen) >= 0.98 * len(unseen)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {1, 2, 3, 9}


def test_without_labels_nothing_is_determined(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    assert {r["lang_pred"] for r in language.predict(docs, language.learn(docs)).collect()} == {"und"}
    assert language.predict(docs.limit(0), language.learn(docs)).count() == 0
