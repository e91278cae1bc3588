"""License scans with ordered signature rules.

Hundreds of regular expressions describe how texts name licenses, from whole
sentences of a license to its bare name. A text is read closely only if it holds
one of a few key words, and a rule runs only if the plain words that all its matches
hold are there. Where detections overlap, one inside another of the same or a higher
priority is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from callweave.llm.words import Block, split_words, text_blocks
from callweave.sources.tables import table_path

#: Plain phrases that always count, with their label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, key word, name and versions of each license. Names are matched on lower-case words with single
#: spaces between them, so a version 2.0 reads "2 0".
LICENSES = [
    ("mit", "mit", r"(?:mit|mit x11)", []),
    ("mit", "expat", r"expat", []),
    ("apache", "apache", r"apache(?: software)?", ["1.0", "1.1", "2.0"]),
    ("gpl", "general public", r"(?:gnu )?general public", ["1.0", "2.0", "3.0"]),
    ("gpl", "gpl", r"(?:gnu )?gpl", ["1.0", "2.0", "3.0"]),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public", ["2.1", "3.0"]),
    ("lgpl", "library", r"(?:gnu )?library general public", ["2.0"]),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ["2.1", "3.0"]),
    ("agpl", "affero", r"(?:gnu )?affero general public", ["1.0", "3.0"]),
    ("agpl", "agpl", r"(?:gnu )?agpl", ["1.0", "3.0"]),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation", ["1.1", "1.2", "1.3"]),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)", []),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)", []),
    ("bsd", "bsd", r"bsd", []),
    ("isc", "isc", r"isc", []),
    ("mpl", "mozilla", r"mozilla public", ["1.0", "1.1", "2.0"]),
    ("mpl", "mpl", r"mpl", ["1.1", "2.0"]),
    ("epl", "eclipse", r"eclipse public", ["1.0", "2.0"]),
    ("cddl", "common development", r"common development and distribution", ["1.0", "1.1"]),
    ("cpl", "common public", r"common public", ["1.0"]),
    ("eupl", "european union", r"european union public", ["1.0", "1.1", "1.2"]),
    ("artistic", "artistic", r"artistic", ["1.0", "2.0"]),
    ("zlib", "zlib", r"zlib(?: libpng)?", []),
    ("boost", "boost", r"boost software", ["1.0"]),
    ("ofl", "open font", r"(?:sil )?open font", ["1.0", "1.1"]),
    ("odbl", "open database", r"open database", ["1.0"]),
    ("osl", "open software", r"open software", ["2.1", "3.0"]),
    ("ms-pl", "microsoft", r"microsoft public", []),
    ("python", "python", r"python(?: software foundation)?", ["2.0"]),
    ("php", "php", r"php", ["3.0", "3.01"]),
    ("ruby", "ruby", r"ruby", []),
    ("wtfpl", "wtfpl", r"wtfpl", ["2.0"]),
    ("unlicense", "unlicense", r"unlicense", []),
    *[(f"cc-{code}", key, name, ["1.0", "2.0", "2.5", "3.0", "4.0"]) for code, key, name in [
        ("by", "cc by", r"cc by"), ("by-sa", "cc by", r"cc by sa"), ("by-nd", "cc by", r"cc by nd"), ("by-nc", "cc by", r"cc by nc"),
        ("by-nc-sa", "cc by", r"cc by nc sa"), ("by-nc-nd", "cc by", r"cc by nc nd"),
        ("by", "creative", r"creative commons attribution"),
        ("by-sa", "creative", r"creative commons attribution share ?alike"),
        ("by-nc", "creative", r"creative commons attribution non ?commercial"),
        ("by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike")]],
    ("cc0", "cc0", r"cc0", ["1.0"]),
]

#: Sentences that only the text or the notice of one license holds.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-2.0", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu library general public license"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl", "the accompanying materials are made available under the terms of the eclipse public license"),
    ("boost-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("artistic-1.0", "the intent of this document is to state the conditions under which a package may be copied"),
    ("ofl-1.1", "this font software is licensed under the sil open font license version 1 1"),
    ("cc0-1.0", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("python-2.0", "psf is making python available to licensee on an as is basis"),
]

_GRANTED = ["licensed", "released", "distributed", "published", "available", "provided", "made available"]
_UNDER = rf"(?:{'|'.join(_GRANTED)}) under (?:the )?(?:terms of (?:the )?)?"
#: How a license is named: priority (low first), confidence, plain words of which each match holds one, and the
#: words around its name and version.
WORDINGS = [
    (1, 0.98, ["spdx"], r"spdx licen[sc]e identifier {name}{version}"),
    (2, 0.95, [f"{word} under" for word in _GRANTED], _UNDER + r"{name}(?: licen[sc]e)?{version}"),
    (3, 0.8, [" licen"], r"{name} licen[sc]e{version}"),
]

#: Every wording and sentence holds one of these within a word, so a text without any of them names no license.
KEY_WORDS = ["licen", "under", "permission", "redistribut", "domain", "implied", "misrepresented", "acknowledgement"]

# Lower-cases A to Z; and the bytes between words: ASCII other than digits and lower-case letters.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_GAPS = re.compile("[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class Rule(NamedTuple):
    priority: int
    confidence: float
    label: str
    keyword: str
    pattern: re.Pattern[str]


class Detection(NamedTuple):
    """A license named by the words from ``start`` up to ``end``."""

    start: int
    end: int
    priority: int
    confidence: float
    label: str


@cache
def signature_rules() -> list[Rule]:
    """All rules, by priority; with a version they come before those without."""
    whole = lambda pattern: re.compile(f"(?<![^ ]){pattern}(?![^ ])")
    rules = [Rule(0, 1.0, label, text, whole(text)) for label, text in SENTENCES]
    for priority, confidence, _, wording in WORDINGS:
        for label, keyword, name, versions in LICENSES:
            for version in versions:
                digits = re.sub(r" 0$", "(?: 0)?", version.replace(".", " "))
                number = rf"(?: or)?(?: licen[sc]e)?(?: version| v)? (?:v)?{digits}"
                rules.append(Rule(priority, confidence, f"{label}-{version}", keyword,
                                  whole(wording.format(name=name, version=number))))
            rules.append(Rule(priority, confidence - 0.05, label, keyword, whole(wording.format(name=name, version=""))))
    return rules


def _word_starts(words: str) -> np.ndarray:
    """Where each word but the first starts."""
    return np.flatnonzero(np.frombuffer(words.encode("utf-32-le"), np.uint32) == 32) + 1


class _Widest:
    """Intervals of which none lies inside another, in order of their starts and so of their ends."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Take in an interval unless it lies inside one that is there; those inside it go."""
        place = bisect_right(self.starts, start)
        if place and self.ends[place - 1] >= end:
            return False
        first, last = bisect_left(self.starts, start), bisect_right(self.ends, end)
        self.starts[first:last], self.ends[first:last] = [start], [end]
        return True


def find_licenses(words: str) -> list[Detection]:
    """Detections in lower-case words with single spaces between them, in order of place."""
    worded = {priority for priority, _, plain, _ in WORDINGS if any(p in words for p in plain)}
    rules = [r for r in signature_rules() if r.priority == 0 or r.priority in worded]
    keywords = {k for k in {r.keyword for r in rules} if k in words}
    matches = [(r, spans) for r in rules if r.keyword in keywords and (spans := [m.span() for m in r.pattern.finditer(words)])]
    if not matches:
        return []
    found, starts = [], _word_starts(words)
    for rule, spans in matches:
        first, last = (np.searchsorted(starts, side, "right").tolist() for side in zip(*spans))
        found += [Detection(a, b + 1, rule.priority, rule.confidence, rule.label) for a, b in zip(first, last)]
    widest = _Widest()
    return sorted(d for d in sorted(found, key=lambda d: (d.priority, d.start - d.end, -d.confidence)) if widest.add(d.start, d.end))


def _phrase_places(words: str) -> list[tuple[int, str]]:
    """First word and label of every place of a plain phrase."""
    places = [(m.start(), label) for phrase, label in PHRASES.items() if phrase in words
              for m in re.finditer(f"(?<![^ ]){phrase}(?![^ ])", words)]
    starts = _word_starts(words) if places else []
    return sorted((int(np.searchsorted(starts, start, "right")), label) for start, label in places)


def _scan(block: Block) -> Iterator[dict[str, object]]:
    lower = Block(block.first, _LOWER[block.data], block.offsets)
    counts = np.diff(split_words(lower, _BETWEEN).bounds)
    for row, n_words in enumerate(counts.tolist()):
        text = lower.data[lower.offsets[row]:lower.offsets[row + 1]].tobytes().decode()
        out = {"n_words": n_words, "n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "",
               "score": 0.0, "detections": []}
        if any(k in text for k in KEY_WORDS):
            words = _GAPS.sub(" ", text).strip(" ")
            places, detections = _phrase_places(words), find_licenses(words)
            base = {label for _, label in places}
            out |= {"n_base": len(places), "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | {d.label for d in detections})),
                    "score": max([0.8 * bool(base), *(d.confidence for d in detections)]),
                    "detections": [{"label": d.label, "start": d.start, "end": d.end} for d in detections]}
            if places:
                out |= {"first_word": places[0][0], "last_word": places[-1][0]}
        yield out


_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("detections", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])
_FOUND_SQL = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
              "score double, detections array<struct<label: string, start: bigint, end: bigint>>")


def scan_licenses(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``, its ``key`` and the licenses that ``text`` names.

    ``detections`` gives the word range of each; ``n_base`` counts the plain
    phrases, ``first_word`` and ``last_word`` are their places (words from 0).
    A null text counts as empty. ``score`` is the confidence of the surest
    detection, 0 without one.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = pa.array(_scan(block), _FOUND)
                ids = batch.column(key).slice(block.first, len(found))
                yield pa.RecordBatch.from_arrays([ids, *found.flatten()], [key, *(f.name for f in _FOUND)])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(scan, f"`{key}` {kind}, {_FOUND_SQL}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return scan_licenses(spark.read.parquet(table_path(data_dir, "documents")))
