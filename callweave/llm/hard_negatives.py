"""Hard negatives for contrastive training, by exact integer inner products.

An anchor's positives are the best rows of its own label. For each positive, the
hard negatives are the best rows of other labels whose score lies in a window
below the positive's: near enough to be hard, far enough to be no hidden match.

Vectors become integers, so scores are exact and ties are real. Tiles of anchors
and candidates are multiplied by Strassen's recursion, which needs seven products
of half the size instead of eight. Each task keeps the best candidates as it goes
along, once for the positives and once for the windows that follow from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.llm.best import BestOf, merge_best

POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Anchors that are sent to every task at once. More anchors take more passes over the table.
ANCHOR_BYTES = 16 << 20
#: Rows of one tile, and the side from which on a product is no longer split.
ANCHOR_ROWS, CANDIDATE_ROWS, LEAF = 512, 4_096, 32

_ROWS = "id bigint, label bigint, vector array<double>"


class Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _small_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``, by floating-point units where every sum is an integer that they hold exactly."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if bound < 2**53 else a @ b


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices. Odd sides are padded with zeros.

    Sums on the way may wrap around; the result is right as long as it fits itself.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        return _small_product(a, b)
    (m, k), n = a.shape, b.shape[1]
    if m % 2 or k % 2 or n % 2:
        return product(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1, p2 = product(a11 + a22, b11 + b22), product(a21 + a22, b11)
    p3, p4 = product(a11, b12 - b22), product(a22, b21 - b11)
    p5, p6 = product(a11 + a12, b22), product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def _rows(batch: pa.RecordBatch | pa.Table, scale: int) -> Rows:
    """Ids, labels and integer vectors. Shorter vectors are padded with zeros."""
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    vectors = np.zeros((len(sizes), max(sizes, default=0)), np.int64)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * float(scale))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = np.clip(values, -2.0**62, 2.0**62)
    return Rows(batch.column("id").to_numpy(), batch.column("label").to_numpy(), vectors)


def _tiles(batches: Iterator[pa.RecordBatch], anchors: Rows, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per pair of tiles its first anchor, the scores, the candidates' ids, and where labels are the same."""
    for batch in batches:
        for part in (batch.slice(i, CANDIDATE_ROWS) for i in range(0, len(batch), CANDIDATE_ROWS)):
            rows = _rows(part, scale)
            width = min(rows.vectors.shape[1], anchors.vectors.shape[1])
            for first in range(0, len(anchors.ids), ANCHOR_ROWS):
                tile = slice(first, first + ANCHOR_ROWS)
                scores = product(anchors.vectors[tile, :width], rows.vectors[:, :width].T)
                yield first, scores, rows.ids, anchors.labels[tile, None] == rows.labels


def _percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """So many percent of each score, rounded down, without leaving 64 bits."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _best_positives(rows: DataFrame, anchors: Rows, scale: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the anchor, score and id of every positive."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        best = BestOf(len(own.ids), k)
        for first, scores, ids, same in _tiles(batches, own, scale):
            best.add(first, scores, ids, same & (own.ids[first:first + ANCHOR_ROWS, None] != ids))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.found()], ["anchor", "score", "id"])

    found = merge_best(rows.mapInArrow(search, "anchor bigint, score bigint, id bigint"), ["anchor"], "score", "id", k).toArrow()
    return tuple(found[c].to_numpy() for c in ("anchor", "score", "id"))


def _best_negatives(rows: DataFrame, anchors: Rows, scale: int, positives: int, negatives: int) -> DataFrame:
    place, score, positive = _best_positives(rows, anchors, scale, positives)
    order = np.lexsort((positive, ~score, place))
    place, score, positive = place[order], score[order], positive[order]
    nth = np.arange(len(place)) - np.searchsorted(place, place)
    shared = rows.sparkSession.sparkContext.broadcast((anchors, place, nth, score, positive))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, place, nth, score, positive = shared.value
        low, high = np.ones((positives, len(own.ids)), np.int64), np.zeros((positives, len(own.ids)), np.int64)
        low[nth, place], high[nth, place] = -_percent(-score, LEAST_PERCENT), _percent(score, MOST_PERCENT)
        best = [BestOf(len(own.ids), negatives) for _ in range(positives)]
        for first, scores, ids, same in _tiles(batches, own, scale):
            tile = slice(first, first + ANCHOR_ROWS)
            for heap, least, most in zip(best, low, high):
                heap.add(first, scores, ids, ~same & (scores >= least[tile, None]) & (scores <= most[tile, None]))
        at = np.full((positives, len(own.ids)), -1)
        at[nth, place] = np.arange(len(place))
        for heap, pairs in zip(best, at):
            anchor, found, ids = heap.found()
            pair = pairs[anchor]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (pair, own.ids[anchor], positive[pair], ids, score[pair], found)],
                ["pair", "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    found = rows.mapInArrow(search, "pair bigint, anchor_id bigint, positive_id bigint, negative_id bigint, "
                                    "positive_score bigint, negative_score bigint")
    return merge_best(found, ["pair"], "negative_score", "negative_id", negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def usable(vector: Column) -> Column:
    """Not null, and every component a finite number."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    ``rows`` holds ``id`` and ``label`` (integers) and ``vector``; ``is_anchor`` tells
    which rows are anchors. Rows with a null or a component that is not finite take
    no part. A row is no positive of an anchor with its id. Anchors with one id are
    mined one by one. Shorter vectors count as padded with zeros. Scores must fit
    64 bits.

    Anchors are a small share of the rows. They are sent to the tasks in portions
    of ``ANCHOR_BYTES``, and each portion is compared with all rows.
    """
    rows = rows.select(F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                       F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("anchor")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    held = anchors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    portions = 1 + held["n"] * 8 * (held["width"] or 0) // ANCHOR_BYTES
    mined = rows.sparkSession.createDataFrame(
        [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    for portion in range(portions if held["n"] else 0):
        own = _rows(anchors.where(F.pmod(F.xxhash64("id"), F.lit(portions)) == portion).toArrow(), scale)
        mined = mined.unionByName(_best_negatives(rows, own, scale, positives, negatives))
    return mined
