import re
from collections import defaultdict

from pyspark.sql import functions as F

from callweave.llm import quality_rules


def _statistics(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_brute_force(make_docs, odd_rows):
    rows = odd_rows + [(20, "a b c a b c\nx\nx\n\nx y"), (21, "a a a a a"), (22, "a b c d a b c # | <b>"), (23, "p q r s p q r s t")]
    got = quality_rules.with_statistics(make_docs(rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "size").collect()
    assert {r[0]: tuple(r[1:6]) for r in got} == {i: _statistics(t) for i, t in rows}
    assert {r["size"] for r in got} == {"s"}


def _labelled(make_docs):
    """Made-up documents: every third one is full of symbols and labelled bad."""
    texts = [(i, " ".join(f"{w}{'##' * (i % 3 == 0)}" for w in f"some plain words of number {i} that read well".split()))
             for i in range(120)]
    return make_docs(texts)


def test_rules_separate_bad_documents(spark, make_docs):
    docs = _labelled(make_docs)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(None, 0), (7, None)], "doc_id long, quality int")
    kept = {r[0] for r in quality_rules.keep_good_documents(docs, labels).select("doc_id").collect()}
    assert kept == {i for i in range(120) if i % 3}
    assert quality_rules.keep_good_documents(docs, labels).schema == docs.schema


def test_no_labels_reject_nothing(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.keep_good_documents(docs, none).count() == len(odd_rows)
    assert quality_rules.keep_good_documents(docs.limit(0), none).count() == 0


def test_first_rule_that_holds_is_named(make_docs):
    rules = [[quality_rules.Condition("symbols_per_word", True, 1.0)], [quality_rules.Condition("capitals", True, 0.5)]]
    rows = quality_rules.with_statistics(make_docs([(1, "## ###"), (2, "ABC"), (3, "abc"), (4, None), (5, "##A ###")]))
    got = dict(rows.select("doc_id", F.coalesce(quality_rules.failed_rule(rules), F.lit(0))).collect())
    assert got == {1: 1, 2: 2, 3: 0, 4: 0, 5: 1}


def test_repeats_are_exact_in_a_text_of_a_million_words(spark):
    words = [f"w{i}" for i in range(1_000_000)] + ["w7", "w8", "w9", "w10"]
    row = quality_rules.with_statistics(spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string")).first()
    assert (row["n_words"], row["n_repeat_words"]) == (1_000_004, 8)
