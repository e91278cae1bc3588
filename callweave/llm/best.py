"""The best few scored candidates of each query, kept block by block and merged across tasks.

Higher scores come first, ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FREE = np.iinfo(np.int64).min


class BestOf:
    """The ``k`` best candidates for each of ``queries`` queries, best first."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), _FREE)
        self.ids = np.zeros((queries, k), np.int64)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in candidates ``ids`` with one row of ``scores`` for each query from ``first`` on, where ``allowed``."""
        rows, k = slice(first, first + len(scores)), self.scores.shape[1]
        limit = self.scores[rows, -1]
        if (limit == _FREE).any() and scores.shape[1] > k:
            limit = np.maximum(limit, np.partition(np.where(allowed, scores, _FREE), -k, axis=1)[:, -k])
        row, column = np.nonzero(allowed & (scores >= limit[:, None]))
        if not len(row):
            return
        changed, row = np.unique(row, return_inverse=True)
        row = np.concatenate((np.repeat(np.arange(len(changed)), k), row))
        score = np.concatenate((self.scores[rows][changed].reshape(-1), scores[changed[row[len(changed) * k:]], column]))
        found = np.concatenate((self.ids[rows][changed].reshape(-1), ids[column]))
        order = np.lexsort((found, ~score, row))
        best = order[np.searchsorted(row[order], np.arange(len(changed)))[:, None] + np.arange(k)]
        self.scores[first + changed], self.ids[first + changed] = score[best], found[best]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, score and id of all candidates kept."""
        query, place = np.nonzero(self.scores != _FREE)
        return query, self.scores[query, place], self.ids[query, place]


def merge_best(found: DataFrame, query: list[str], score: str, candidate: str, k: int) -> DataFrame:
    """The ``k`` best rows per query among those that all tasks found, with ``rank`` from 1."""
    order = Window.partitionBy(*query).orderBy(F.desc(score), candidate)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
