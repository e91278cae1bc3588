"""Ranking all documents for many queries at once, with shared partial scores.

Queries of one set have many terms in common. Terms that stand together in
several queries become a shared sum, sums that stand together become larger ones,
and so on. For each block of documents every sum is computed once, from smaller
to larger, and a query adds up the few sums that are left of its terms.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.best import BestOf, merge_best
from callweave.llm.words import BETWEEN_TERMS, LOWER, Block, hash_words, split_words, text_blocks
from callweave.sources.tables import table_path

RESULTS = 10
#: Text of the queries that are evaluated together. More queries take more passes over the documents.
QUERY_BYTES = 4 << 20
#: Partial scores that are held at once: a sum and a document each.
HELD_SCORES = 2 << 20

#: How a text's length counts, in percent: 10 for any text, and 90 for one of mean length.
LENGTH_SHARE = 90
#: Scores are integers: a term's weight counts in thousandths, its share of a text in millionths.
WEIGHT_UNIT, SHARE_UNIT = 1_000, 1_000_000


class Plan(NamedTuple):
    """Hashes of all ``terms``, in order, the ``sums`` of two parts each, and the ``parts`` of every query.

    Parts are numbered from the terms on to the sums; a sum follows its own parts.
    """

    terms: np.ndarray
    sums: list[tuple[int, int]]
    parts: list[np.ndarray]


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term of a block, in order, and the number of terms of each text."""
    words = split_words(block, BETWEEN_TERMS)
    return hash_words(LOWER[block.data], words), np.diff(words.bounds)


def share_sums(queries: list[list[int]], first: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Replace neighbours that several queries share by sums, numbered from ``first`` on, until none are left.

    Of two pairs that overlap, the one with more queries is replaced.
    """
    sums: dict[tuple[int, int], int] = {}
    while True:
        shared = Counter(pair for q in queries for pair in zip(q, q[1:]))
        if not any(n > 1 for n in shared.values()):
            return list(sums), queries
        shorter = []
        for q in queries:
            out, i = [], 0
            while i < len(q):
                here, after = shared[tuple(q[i:i + 2])], shared[tuple(q[i + 1:i + 3])]
                if here > 1 and here >= after:
                    out.append(sums.setdefault((q[i], q[i + 1]), first + len(sums)))
                    i += 2
                else:
                    out.append(q[i])
                    i += 1
            shorter.append(out)
        queries = shorter


def plan_queries(texts: pa.Array) -> Plan:
    """The plan for queries with these texts. Terms of more queries come first, so that shared ones are neighbours."""
    found = []
    for block in text_blocks(texts):
        hashes, sizes = _terms(block)
        found += np.split(hashes, np.cumsum(sizes)[:-1])
    terms = np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)
    places = [np.unique(np.searchsorted(terms, h)) for h in found]
    held = np.bincount(np.concatenate(places), minlength=len(terms)) if len(terms) else np.empty(0, np.int64)
    sums, parts = share_sums([p[np.lexsort((p, -held[p]))].tolist() for p in places], len(terms))
    return Plan(terms, sums, [np.array(p, np.int64) for p in parts])


def _matches(block: Block, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and place in ``terms`` of every term that is one of them, and the number of terms of each text."""
    hashes, sizes = _terms(block)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = terms[place] == hashes
    return np.repeat(np.arange(len(sizes)), sizes)[hit], place[hit], sizes


class Weights(NamedTuple):
    """The weight of each term, the number of texts with a term, and all terms in them."""

    terms: np.ndarray
    texts: int
    length: int


def _weigh(docs: DataFrame, plan: Plan) -> Weights:
    shared = docs.sparkSession.sparkContext.broadcast(plan.terms)
    n = len(plan.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n + 2, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                row, place, sizes = _matches(block, shared.value)
                total[:n] += np.bincount(np.unique(row * n + place) % n, minlength=n)
                total[n:] += [(sizes > 0).sum(), sizes.sum()]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["at", "n"])

    counted = docs.select("text").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(n + 2, np.int64)
    total[counted["at"].to_numpy()] = counted["n"].to_numpy()
    texts, length = total[n:].tolist()
    weights = [math.floor(WEIGHT_UNIT * math.log((2 * texts + 2) / (2 * df + 1))) for df in total[:n].tolist()]
    return Weights(np.array(weights, np.int64), texts, length)


def _scores(block: Block, plan: Plan, weights: Weights) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of all queries (rows) for some of the block's texts at a time, with the first of them."""
    row, place, sizes = _matches(block, plan.terms)
    length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * weights.texts // max(weights.length, 1)
    n, nodes = len(plan.terms), len(plan.terms) + len(plan.sums)
    step = max(1, HELD_SCORES // nodes)
    for first in range(0, len(sizes), step):
        width = min(step, len(sizes) - first)
        begin, end = np.searchsorted(row, [first, first + width])
        seen, times = np.unique(place[begin:end] * width + row[begin:end] - first, return_counts=True)
        held = np.zeros((nodes, width), np.int64)
        share = WEIGHT_UNIT * SHARE_UNIT * times // (WEIGHT_UNIT * times + 8 * length[first + seen % width])
        held.reshape(-1)[seen] = weights.terms[seen // width] * share
        for i, (a, b) in enumerate(plan.sums, n):
            np.add(held[a], held[b], out=held[i])
        yield first, np.array([held[parts].sum(0) for parts in plan.parts])


def _rank(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    plan = plan_queries(queries["text"])
    if not len(plan.terms):
        return docs.sparkSession.createDataFrame([], "query bigint, item_id bigint, rank int, doc_id bigint, score bigint")
    shared = docs.sparkSession.sparkContext.broadcast((plan, _weigh(docs, plan), queries["id"].to_numpy()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights, items = shared.value
        best = BestOf(len(plan.parts), k)
        for batch in batches:
            ids = batch.column("id")
            named, ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            for block in text_blocks(batch.column("text")):
                for first, scores in _scores(block, plan, weights):
                    rows = slice(block.first + first, block.first + first + scores.shape[1])
                    best.add(0, scores, ids[rows], (scores > 0) & named[rows])
        query, score, found = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, items[query], found, score)],
                                         ["query", "item_id", "doc_id", "score"])

    found = docs.mapInArrow(search, "query bigint, item_id bigint, doc_id bigint, score bigint")
    return merge_best(found, ["query"], "score", "doc_id", k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the ``k`` best documents of every query.

    ``docs`` holds ``id`` and ``text``, ``queries`` likewise. Terms are runs of letters
    and digits, with A to Z in lower case; characters beyond ASCII are letters. A
    term counts more the fewer texts hold it, the more often the text repeats it, and
    the shorter the text is. Only scores above 0 are listed, ties by ``doc_id``.
    Texts without an id count, but are not listed; null texts have no terms.
    Queries without an id are left out, and those with one id are ranked one by one.
    """
    queries = queries.where("id IS NOT NULL").select(F.col("id").cast("bigint").alias("id"), "text")
    docs = docs.select(F.col("id").cast("bigint").alias("id"), "text")
    held = queries.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    portions = 1 + held // QUERY_BYTES
    ranked = [_rank(docs, queries.where(F.pmod(F.xxhash64("id"), F.lit(portions)) == i).toArrow(), k) for i in range(portions)]
    whole = ranked[0]
    for portion in ranked[1:]:
        whole = whole.unionByName(portion)
    return whole.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item, to find where benchmarks leaked into a corpus."""
    docs, items = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return rank_documents(docs.select(F.col("doc_id").alias("id"), "text"), items.select(F.col("item_id").alias("id"), "text"))
