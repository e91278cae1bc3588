"""Quality rules learned from labelled documents as an ordered decision list.

Sequential covering: one rule at a time is grown from threshold conditions on
text statistics, pruned on labelled rows it was not grown on, and kept while it
is precise; the rows it covers leave the training set before the next rule. The
list is emitted as one ordered Spark conditional expression. Growing needs only
counts of labels by statistic and threshold, which Spark aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.session import cut_lineage
from callweave.sources.tables import table_path

WORD = r"[^ \t-\r]+"

#: The ratios that rules test, over the columns of ``with_statistics``.
RATIOS = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "word_length": "word_chars / n_words",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_exclamations / n_words",
}
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
              "n_exclamations"]

SAMPLE_ROWS = 10_000
MAX_RULES, MAX_CONDITIONS, CUTS = 8, 3, 16
MIN_PRECISION, MIN_PRUNED_PRECISION = 0.95, 0.75


class Condition(NamedTuple):
    """``ratio`` above ``threshold``, or at most ``threshold``; false where the ratio is undefined."""

    ratio: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = _ratio(self.ratio)
        return F.coalesce(value > self.threshold if self.above else value <= self.threshold, F.lit(False))


Rule = list[Condition]


def _ratio(name: str) -> Column:
    over, under = RATIOS[name].split(" / ")
    return F.when(F.col(under) > 0, F.col(over) / F.col(under))


def _all(conditions: Rule) -> Column:
    test = F.lit(True)
    for c in conditions:
        test = test & c.column()
    return test


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three words that the text holds twice or more.

    Sorted by hash, equal windows are neighbours, so a text of n words takes
    O(n log n) steps. Two of n different windows pass for equal with a chance
    of about n^2 / 2^65: 1 in 30 million for a text of a million words.
    """
    def repeated(w: Column) -> Column:
        window = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(window(i).alias("hash"), i.alias("at")))
        equal = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
        places = _let(F.sort_array(windows), lambda s: F.filter(
            F.transform(s, lambda x, j: F.when(equal(x, F.get(s, j - 1)) | equal(x, F.get(s, j + 1)), x["at"])),
            lambda at: at.isNotNull()))
        return _let(F.sort_array(places), lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.lit(3), F.get(p, j + 1) - x)),
            F.lit(0).cast("bigint"), lambda a, b: a + b))

    return F.when(F.size(words) >= 3, _let(words, repeated)).otherwise(F.lit(0).cast("bigint"))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the columns of ``STATISTICS`` (long), computed from ``text``.

    Null and empty texts have no words, and zero everywhere. A column that
    already has one of these names is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = lambda drop: F.length(F.regexp_replace(text, drop, "")).cast("bigint")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, F.lit(WORD)))
    docs = docs.withColumns({"_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), "_lines": lines})
    return docs.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": kept(r"[ \t-\r]+"),
        "n_symbols": kept(r"[^#*$%&|<>]+"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_capitals": kept(r"\P{Lu}+"),
        "n_exclamations": kept("[^!]+"),
    }).drop("_words", "_lines")


def _label_counts(rows: DataFrame, names: list[str]) -> dict[str, list[tuple[int, int]]]:
    """Per ratio, the bad and all rows that lie above each number of cuts."""
    bins = F.explode(F.array(*[F.struct(F.lit(n).alias("ratio"), F.col(n).alias("bin")) for n in names])).alias("b")
    found = rows.select(bins, "bad").groupBy("b.ratio", "b.bin") \
        .agg(F.sum(F.col("bad").cast("int")).alias("bad"), F.count(F.lit(1)).alias("n")).collect()
    out = {n: [(0, 0)] * (2 * CUTS + 1) for n in names}
    for r in found:
        if r["bin"] is not None:
            out[r["ratio"]][r["bin"]] = (r["bad"], r["n"])
    return out


def _best_condition(counts: dict[str, list[tuple[int, int]]], cuts: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The condition with the highest information gain on the bad rows."""
    best: tuple[float, Condition | None] = (0.0, None)
    for name, bins in counts.items():
        bad, n = (sum(x) for x in zip(*bins))
        low_bad = low_n = 0
        for i, threshold in enumerate(cuts[name]):
            low_bad, low_n = low_bad + bins[i][0], low_n + bins[i][1]
            for above, p, rows in ((False, low_bad, low_n), (True, bad - low_bad, n - low_n)):
                if p and rows < n:
                    gain = p * (math.log2(p / rows) - math.log2(bad / n))
                    best = max(best, (gain, Condition(name, above, threshold)), key=lambda x: x[0])
    return best


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that find bad documents, in order of use.

    ``labelled`` holds the columns of ``with_statistics``, a boolean ``bad`` and
    a long ``doc_id``. Two thirds of the rows grow rules, the rest prune them.
    A rule must be right on ``MIN_PRECISION`` of all rows it covers and on
    ``MIN_PRUNED_PRECISION`` of the pruning rows, so documents without a clear
    fault are left alone. No labels: no rules.
    """
    names = list(RATIOS)
    table = cut_lineage(labelled.select(*STATISTICS, "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune")))
    shares = [(i + 0.5) / CUTS for i in range(CUTS)]
    quantiles = table.groupBy("bad").agg(*[F.percentile_approx(_ratio(n), shares, 1000).alias(n) for n in names]).collect()
    cuts = {n: sorted({q for row in quantiles for q in row[n] or []}) for n in names}
    for_bin = lambda n: F.when(_ratio(n).isNotNull(), F.size(F.filter(
        F.array(*[F.lit(c) for c in cuts[n]]).cast("array<double>"), lambda c: c < _ratio(n))))
    rows = cut_lineage(table.select("*", *[for_bin(n).alias(n) for n in names]))

    rules: list[Rule] = []
    for _ in range(MAX_RULES):
        rule: Rule = []
        while len(rule) < MAX_CONDITIONS:
            gain, condition = _best_condition(_label_counts(rows.where(~F.col("prune") & _all(rule)), names), cuts)
            if condition is None or gain <= 1e-9:
                break
            rule.append(condition)
        if not rule:
            break
        share = lambda test: F.coalesce(F.try_divide(F.count_if(test & F.col("bad")), F.count_if(test)), F.lit(0.0))
        tests = [_all(rule[:k + 1]) for k in range(len(rule))]
        right = rows.agg(*[F.struct(share(t & F.col("prune")), share(t)) for t in tests]).first()
        pruned, k = max((r[0], -k) for k, r in enumerate(right))
        rule = rule[:1 - k]
        if pruned >= MIN_PRUNED_PRECISION and right[-k][1] >= MIN_PRECISION:
            rules.append(rule)
        rows = rows.where(~_all(rule))
    return rules


def failed_rule(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that a document fails; null if none."""
    found = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        found = F.when(_all(rules[k - 1]), F.lit(k)).otherwise(found)
    return found


def label_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``sample_rows`` labelled documents (all, if fewer), chosen by a hash of their id.

    Labels with a null id or quality are left out; an id with several labels
    counts as bad if one of them is.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    share = min(1.0, sample_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("labels")), F.lit(1 << 20)) < int(share * (1 << 20))) \
        .groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def judge(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with the text statistics, ``failed_rule`` and ``kept``.

    Rules are learned from ``labelled`` (``doc_id``, ``text``, ``bad``).
    Documents without words fail no rule.
    """
    rules = learn_rules(with_statistics(labelled))
    return with_statistics(docs).withColumn("failed_rule", failed_rule(rules)) \
        .withColumn("kept", F.col("failed_rule").isNull())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict on every document.

    Texts under 50 words, or with more than half their words in repeated
    three-word windows, fail before any learned rule (``base_failed``).
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(docs.select("doc_id", "text"), label_sample(docs, labels)) \
        .withColumn("base_failed", failed) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (F.col("kept") & ~F.col("base_failed")).alias("kept"), "failed_rule")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that fail no learned rule, with their own columns only."""
    names = docs.columns
    rules = learn_rules(with_statistics(label_sample(docs, labels)))
    judged = with_statistics(docs.select(F.struct(*names).alias("_doc"), "text"))
    # The generator keeps the filter behind it, so no statistic is computed again for each rule that reads it.
    once = judged.select("_doc", F.inline(F.array(F.struct(*STATISTICS))))
    return once.where(failed_rule(rules).isNull()).select("_doc.*")
