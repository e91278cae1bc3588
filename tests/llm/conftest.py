"""Small made-up document tables with odd rows, for every operator."""

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, rate string, label string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table of ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows.

    It carries extra columns whose names operators use themselves.
    """
    def make(rows):
        full = [(*r, *(None,) * (4 - len(r))) for r in rows]
        return spark.createDataFrame([(*r, len(r[1] or ""), "s", "r", "l") for r in full], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, one-word, repeated, non-Latin and very long texts."""
    long = " ".join(f"w{i % 997}x{i}" for i in range(60_000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "same text twice here now"), (6, "same text twice here now"),
            (7, "漢字 текст 🙂 naïve"), (8, long), (9, "!!! ### ...")]
