import re

import pytest

from callweave.llm import licenses


def _plain(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_plain_phrases_match_brute_force(make_docs, odd_rows):
    rows = odd_rows + [
        (20, "MIT License, mit-license; the mit\nlicense"), (21, "summit license mit licenses"), (22, "mit license" * 3),
        (23, "GNU General Public\tLicense. Apache  License!"), (24, "émit license mit licenseé"), (25, "general public mit license")]
    got = {r["doc_id"]: tuple(r[1:6]) for r in licenses.scan_licenses(make_docs(rows)).collect()}
    assert got == {i: _plain(t) for i, t in rows}
    assert licenses.scan_licenses(make_docs(rows).limit(0)).count() == 0


@pytest.mark.parametrize("text,labels", [
    ("licensed under the apache license version 2 0", ["apache-2.0"]),
    ("released under the mit license", ["mit"]),
    ("this work is licensed under the gnu general public license version 3", ["gpl-3.0"]),
    ("licensed under cc by nc 4 0 and the gnu lesser general public license", ["cc-by-nc-4.0", "lgpl"]),
    ("spdx license identifier mpl 2 0", ["mpl-2.0"]),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", ["mit"]),
    ("they permit a license to travel", []),
    ("neither name may be used to endorse or promote products derived from this software without specific prior written permission",
     ["bsd-3-clause"]),
])
def test_overlapping_detections_leave_the_most_telling(text, labels):
    assert [d.label for d in licenses.find_licenses(text)] == labels


def test_scans_find_every_wording(make_docs):
    """Made-up notices, with gaps of other characters than one space."""
    texts = {
        "Released under GPL version 2": "gpl-2.0", "Distributed under BSD": "bsd", "Published under\nthe  ISC": "isc",
        "Available under Expat": "mit", "Free and unencumbered software": "",
        "This is free and unencumbered software released into the public\ndomain": "unlicense",
        "This software is provided 'as-is', without any express or implied warranty": "zlib"}
    got = licenses.scan_licenses(make_docs(list(enumerate(texts)))).collect()
    assert {list(texts)[r["doc_id"]]: r["labels"] for r in got} == texts


def test_every_rule_passes_the_key_words():
    for _, text in licenses.SENTENCES:
        assert any(k in text for k in licenses.KEY_WORDS)
    for wording in ("spdx license identifier {}", "released under {}", "{} license"):
        assert any(k in wording for k in licenses.KEY_WORDS)


@pytest.mark.parametrize("wording", ["spdx license identifier {}", "licensed under {}", "made available under the {}", "{} licence"])
def test_every_license_is_found_in_every_wording(wording):
    for label, _, name, versions in licenses.LICENSES:
        plain = re.sub(r"\(\?:([^|)]*)[^)]*\)\??", r"\1", name).replace(" ?", " ")
        for text, found in [(wording.format(plain), label), *[(wording.format(plain) + " " + v.replace(".", " "), f"{label}-{v}") for v in versions]]:
            assert [(d.start, d.end, d.label) for d in licenses.find_licenses(text)] == [(0, len(text.split()), found)]


def test_no_rule_runs_without_its_wording(monkeypatch):
    class Unused:
        def finditer(self, words):
            raise AssertionError("not needed")

    rules = [r._replace(pattern=Unused()) for r in licenses.signature_rules()]
    monkeypatch.setattr(licenses, "signature_rules", lambda: rules)
    assert licenses.find_licenses("terms under which we accept a ruby or a permit from the python library") == []


def test_long_texts_take_time_in_proportion():
    """A made-up text of half a million words with a notice every few words, each found at its place."""
    notice = "released under the mit license and then some more words "
    found = licenses.find_licenses((notice * 50_000).strip())
    assert [d.start for d in found] == list(range(0, 500_000, 10)) and {d.label for d in found} == {"mit"}


def test_rules_are_ordered():
    rules = licenses.signature_rules()
    assert len(rules) > 200 and [r.priority for r in rules] == sorted(r.priority for r in rules)
