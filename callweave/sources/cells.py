"""The wide-column call store: one row per cell, pivoted into one row per call.

A call is one ``row_key``. Each ``(family, qualifier)`` may hold several
versions; the newest wins. Only the wanted family and qualifiers are read,
so the filter reaches the Parquet scan and the other cells are never
shuffled. The pivot is one hash aggregate on ``row_key`` with a
``max(struct(version, value))`` per qualifier: map-side combining, no
separate pivot-value job, and a deterministic winner on equal versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions.text import utf8_text

# Qualifiers of the "basic" family that describe a call.
CALL_QUALIFIERS = ("cell_phone", "other_cell_phone", "init_type", "start_time", "duration")


def newest_cells(cells: DataFrame, wanted: dict[str, tuple[str, ...]], all_rows: bool = False,
                 decode: Callable[[str], Column] = utf8_text) -> DataFrame:
    """``row_key`` plus one text column per wanted ``family:qualifier``.

    ``wanted`` maps a family to its qualifiers. Columns are named by
    qualifier (qualifiers must be unique across families). Values are
    decoded as UTF-8, by default with malformed bytes replaced by U+FFFD; a
    missing cell is NULL. Rows without any wanted cell are left out, unless ``all_rows``.
    """
    cond = F.lit(False)
    for fam, quals in wanted.items():
        cond = cond | ((F.col("family") == F.lit(fam)) & F.col("qualifier").isin(*quals))
    picked = (cells if all_rows else cells.where(cond)).select("row_key", "family", "qualifier", "version", "value")
    aggs = []
    for fam, quals in wanted.items():
        for q in quals:
            hit = (F.col("family") == F.lit(fam)) & (F.col("qualifier") == F.lit(q))
            aggs.append(F.max(F.when(hit, F.struct("version", "value")))["value"].alias(q))
    wide = picked.groupBy("row_key").agg(*aggs)
    return wide.select("row_key", *[decode(q).alias(q) for quals in wanted.values() for q in quals])


def call_rows(cells: DataFrame, decode: Callable[[str], Column] = utf8_text) -> DataFrame:
    """The three call columns the call-graph rules read, newest version each."""
    return newest_cells(cells, {"basic": ("cell_phone", "other_cell_phone", "init_type")}, decode=decode)


def typed_calls(cells: DataFrame) -> DataFrame:
    """One typed row per call: numbers, label, start time, duration and source."""
    wide = newest_cells(cells, {"basic": CALL_QUALIFIERS, "meta": ("src",)}, all_rows=True)
    return wide.select(
        "row_key", "cell_phone", "other_cell_phone", "init_type",
        F.try_to_timestamp("start_time", F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("start_time"),
        F.when(F.col("duration").rlike("^[+-]?[0-9]+\\z"), F.col("duration").try_cast("bigint")).alias("duration_s"),
        "src")
