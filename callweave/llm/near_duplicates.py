"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A text is a multiset of runs of five words. Each run's weight, its count, is cut
into the ranges (0, 1], (1, 2], (2, 4], ... and each range emits the points of a
Poisson process of its own, thinned to the part that the weight covers. A
signature keeps the earliest point that falls on each register, so two texts
agree on a register with a chance equal to their weighted Jaccard similarity
(Ertl, "BagMinHash", KDD 2018). Texts that agree on a whole band of registers meet
in a bucket and are compared: all of them with the bucket's most central text, and
those that this leaves apart with the rest of the bucket. A link needs an exact
multiset overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.words import Block, hash_windows, hash_words, mix, split_words, text_blocks
from callweave.operators.components import component_labels
from callweave.session import cut_lineage
from callweave.sources.tables import table_path

SHINGLE = 5
SIMILARITY = 0.8
#: Two texts with a similarity of 0.8 miss each other in all bands with a chance of 3 in 100,000.
BANDS, BAND_ROWS = 20, 4
#: Texts that are signed together, and their bytes.
SIGNED_ROWS, SIGNED_BYTES = 1000, 1 << 20
#: Texts of one bucket that are held together, and their runs.
BLOCK_ROWS, BLOCK_RUNS = 1024, 1 << 22

_STEP, _PLACE = np.uint64(0xD1342543DE82EF95), np.uint64(0xAF251AF3B0F025B5)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of five words, and its row. A shorter text is one run."""
    words = split_words(block)
    hashes, sizes = hash_words(block.data, words), np.diff(words.bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    grams = hash_windows(hashes, SHINGLE)
    inside = np.flatnonzero(row[:len(grams)] == row[SHINGLE - 1:]) if len(grams) else np.empty(0, np.int64)
    found, rows = [grams[inside]], [row[inside]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(sizes == size)
        if len(short):
            found.append(hash_windows(hashes, size)[words.bounds[short]])
            rows.append(short)
    return np.concatenate(found), np.concatenate(rows)


def _counted(grams: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that brings equal runs of one row together, where each group begins, and the group sizes."""
    order = np.argsort(mix(grams + rows.astype(np.uint64) * _STEP))
    g, r = grams[order], rows[order]
    begins = np.flatnonzero(np.append(True, (g[1:] != g[:-1]) | (r[1:] != r[:-1]))) if len(g) else np.empty(0, np.int64)
    return order, begins, np.diff(np.append(begins, len(g)))


def _unit(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(grams: np.ndarray, rows: np.ndarray, n_rows: int, registers: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The earliest point on each register, per row; infinite for rows without shingles.

    Points are drawn up to a time by which a row's registers are mostly full.
    Rows that still miss one are drawn again up to twice that time.
    """
    order, begins, weight = _counted(grams, rows)
    element, row = grams[order][begins], rows[order][begins]
    parts = [(element, row, weight, np.ones(len(element)), np.zeros(len(element)))]
    low = 1
    while len(weight) and low < weight.max():
        wide = weight > low
        parts.append((mix(element[wide] + np.uint64(low)), row[wide], weight[wide],
                      np.full(wide.sum(), float(low)), np.full(wide.sum(), float(low))))
        low *= 2
    seed, row, weight, width, low = (np.concatenate(x) for x in zip(*parts))

    out = np.full((n_rows, registers), np.inf)
    total = np.bincount(rows, minlength=n_rows)
    until = registers * (np.log(registers) + 3) / np.maximum(total, 1)
    missing = total > 0
    while missing.any():
        live = np.flatnonzero(missing[row])
        out[missing] = np.inf
        time, step = np.zeros(len(live)), 0
        while len(live):
            step += 1
            draw = mix(seed[live] + np.uint64(step * int(_STEP) % 2**64))
            time = time - np.log(_unit(draw)) / width[live]
            early = time < until[row[live]]
            live, time, draw = live[early], time[early], draw[early]
            place = mix(draw + _PLACE)
            covered = low[live] + width[live] * _unit(mix(place)) <= weight[live]
            covered |= low[live] == 0
            np.minimum.at(out.reshape(-1), (row[live] * registers + (place % np.uint64(registers)).astype(np.int64))[covered],
                          time[covered])
        missing &= np.isinf(out).any(axis=1)
        until = until * 2
    return out


def _bands(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts:
        for block in text_blocks(batch.column("text"), SIGNED_BYTES):
            n = len(block.offsets) - 1
            grams, rows = shingles(block)
            points = signatures(grams, rows, n)
            keys = points.view(np.uint64).reshape(n, BANDS, BAND_ROWS)
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS)).copy()
            for i in range(BAND_ROWS):
                band = mix(band * _STEP + keys[:, :, i])
            full = np.isfinite(points[:, 0])
            lists = [b if ok else [] for b, ok in zip(band.view(np.int64), full)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(block.first, n), batch.column("digest").slice(block.first, n),
                 pa.array(np.bincount(rows, minlength=n)), pa.array(lists, pa.list_(pa.int64()))], ["id", "digest", "runs", "bands"])


def _shingle_sets(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's multiset of shingles as a set: the k-th copy of a run is a run of its own.

    Runs are told apart by 32 bits, ample between two texts.
    """
    for batch in (b.slice(i, SIGNED_ROWS) for b in texts for i in range(0, len(b), SIGNED_ROWS)):
        for block in text_blocks(batch.column("text"), SIGNED_BYTES):
            (grams, rows), n = shingles(block), len(block.offsets) - 1
            order, begins, sizes = _counted(grams, rows)
            copy = np.arange(len(grams)) - np.repeat(begins, sizes)
            tagged, rows = mix(grams[order] + copy.astype(np.uint64) * _STEP).astype(np.uint32), rows[order]
            sets = np.split(tagged[np.argsort(rows, kind="stable")], np.cumsum(np.bincount(rows, minlength=n))[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(block.first, n), pa.array([x.tobytes() for x in sets], pa.binary())], ["id", "grams"])


def _overlap(a: bytes, b: bytes) -> bool:
    """Whether two sets of runs overlap enough for a link."""
    a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both >= SIMILARITY * (len(a) + len(b) - both)


def _alike(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        keep = [_overlap(a.as_py(), b.as_py()) for a, b in zip(batch.column("a"), batch.column("b"))]
        yield batch.select(["src", "dst", "met"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``src``, ``dst``) whose multisets overlap enough."""
    both = pairs.join(sets.select(F.col("id").alias("src"), F.col("grams").alias("a")), "src") \
        .join(sets.select(F.col("id").alias("dst"), F.col("grams").alias("b")), "dst").select("src", "dst", "met", "a", "b")
    return cut_lineage(both.mapInArrow(_alike, "src bigint, dst bigint, met bigint"))


def joining_links(labels: np.ndarray, asks: np.ndarray, answers: np.ndarray, grams: list[bytes]) -> list[tuple[int, int]]:
    """Links between the texts that ask and those that answer, as positions: just those that join two labels.

    A text is compared with all others at once: its runs are marked, and the marks counted in each other text.
    """
    sizes = np.array([len(x) // 4 for x in grams])
    runs = np.unique(np.frombuffer(b"".join(grams), np.uint32), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    others = np.flatnonzero(answers)
    theirs = runs[np.repeat(answers, sizes)]
    begins = np.cumsum(sizes[others]) - sizes[others]
    groups, marked, found = labels.copy(), np.zeros(len(runs), bool), []
    for i in np.flatnonzero(asks):
        if not (groups[others] != groups[i]).any():
            continue
        own = runs[ends[i] - sizes[i]:ends[i]]
        marked[own] = True
        both = np.add.reduceat(marked[theirs], begins, dtype=np.int64)
        marked[own] = False
        near = others[(both >= SIMILARITY * (sizes[i] + sizes[others] - both)) & (groups[others] != groups[i])]
        joined, first = np.unique(groups[near], return_index=True)
        found += [(int(i), int(k)) for k in near[first]]
        groups[np.isin(groups, joined)] = groups[i]
    return found


def _links_in_cells(cells: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in cells:
        src, dst = [], []
        for texts in batch.column("texts"):
            ids, labels, asks, answers = (texts.values.field(k).to_numpy(zero_copy_only=False) for k in ("id", "label", "asks", "answers"))
            for i, k in joining_links(labels, asks, answers, texts.values.field("grams").to_pylist()):
                src.append(ids[i])
                dst.append(ids[k])
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])


def _connect(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the texts with a similar one in one of their buckets.

    ``members`` holds ``bucket``, its size ``n``, ``id``, its number of ``runs``, and how
    many texts it ``met`` in all buckets. A group of near copies mostly shares its
    buckets, and the text that meets most others is closest to what they were
    copied from. Comparing each bucket with that text links most of the group at one
    comparison per text, and texts that are linked to one text share a label. What is
    outside a bucket's largest label is then compared with the whole bucket, block by
    block, so no similar pair in a bucket stays apart. Only links that join two labels
    leave a block, never more than it has texts.
    """
    leads = cut_lineage(members.groupBy("bucket").agg(F.max(F.struct("met", "id", "runs")).alias("lead")))
    near = F.least("runs", "lead.runs") >= SIMILARITY * F.greatest("runs", "lead.runs")
    pairs = members.join(leads, "bucket").where(F.expr("struct(met, id) < struct(lead.met, lead.id)") & near) \
        .select(F.col("id").alias("src"), F.col("lead.id").alias("dst"), F.col("lead.met").alias("met")).distinct()
    links = _links(pairs, sets)

    up = cut_lineage(links.groupBy(F.col("src").alias("id")).agg(F.max(F.struct("met", "dst")).getField("dst").alias("label")))
    labels = cut_lineage(up.join(up.toDF("label", "above"), "label", "left").select("id", F.coalesce("above", "label").alias("label")))
    # Both texts of a pair have been compared by now.
    labelled = cut_lineage(members.where("n > 2").join(labels, "id", "left").select("bucket", "id", "runs", F.coalesce("label", "id").alias("label")))
    sizes = labelled.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("k"), F.sum("runs").alias("runs"))
    blocks = lambda k, runs: F.ceil(F.greatest(k / BLOCK_ROWS, runs / BLOCK_RUNS)).cast("int")
    apart = cut_lineage(sizes.groupBy("bucket").agg(F.max(F.struct("k", "label", "runs")).alias("top"), F.sum("k").alias("n"), F.sum("runs").alias("all_runs"))
                        .where("n > top.k").select("bucket", F.col("top.label").alias("largest"), blocks(F.col("n"), F.col("all_runs")).alias("wide"),
                                                   blocks(F.col("n") - F.col("top.k"), F.col("all_runs") - F.col("top.runs")).alias("high")))
    place = F.xxhash64("id")
    rows = labelled.join(apart, "bucket").select("bucket", "id", "label", (F.col("label") != F.col("largest")).alias("rest"), "wide", "high",
                                                 F.pmod(place, "wide").cast("int").alias("x"), F.pmod(place, "high").cast("int").alias("y"))
    # Every text answers in each row of blocks; one of the rest also asks in each column.
    cells = F.expr("""concat(
        transform(sequence(0, high - 1), i -> struct(x AS column, i AS row, rest AND i = y AS asks, true AS answers)),
        transform(filter(sequence(0, wide - 1), i -> rest AND i <> x), i -> struct(i AS column, y AS row, true AS asks, false AS answers)))""")
    texts = cut_lineage(rows.select("bucket", "id", "label", F.inline(cells))).join(sets, "id") \
        .groupBy("bucket", "column", "row").agg(F.collect_list(F.struct("id", "label", "asks", "answers", "grams")).alias("texts"))
    found = cut_lineage(texts.select("texts").mapInArrow(_links_in_cells, "src bigint, dst bigint"))
    return component_labels(links.select("src", "dst").unionByName(found))


def duplicate_classes(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``class_id`` for every row of ``docs``: texts linked by similarity share a class.

    Two texts are linked if the multisets of their five-word runs overlap by 80%
    or more (Jaccard). ``class_id`` is the smallest ``key`` (an integer, unique) of the
    class. Equal texts always share a class; they are compared once, through the
    row with the smallest key. A null text or a null key is a class of its own.
    """
    texts = docs.where(F.col("text").isNotNull() & F.col(key).isNotNull()) \
        .select(F.col(key).cast("bigint").alias("id"), F.unhex(F.md5("text")).alias("digest"), "text")
    signed = cut_lineage(texts.mapInArrow(_bands, "id bigint, digest binary, runs bigint, bands array<bigint>"))
    copies = cut_lineage(signed.groupBy("digest").agg(F.min("id").alias("first")))
    distinct = signed.join(copies.select(F.col("first").alias("id")), "id")
    members = cut_lineage(distinct.select("id", "runs", F.explode("bands").alias("bucket")))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = cut_lineage(members.join(cut_lineage(shared), "bucket"))
    central = cut_lineage(members.groupBy("id").agg(F.sum("n").alias("met")))
    sets = cut_lineage(texts.select("id", "text").join(central.select("id"), "id").mapInArrow(_shingle_sets, "id bigint, grams binary"))
    firsts = copies.join(_connect(cut_lineage(members.join(central, "id")), sets), F.col("first") == F.col("id"), "left") \
        .select("digest", F.coalesce("component", "first").alias("class_id"))
    classes = signed.select("id", "digest").join(cut_lineage(firsts), "digest").select("id", "class_id")
    alone = docs.where(F.col("text").isNull() | F.col(key).isNull()) \
        .select(F.col(key).cast("bigint").alias("id"), F.col(key).cast("bigint").alias("class_id"))
    return classes.unionByName(alone).withColumnRenamed("id", key)


def keep_one_of_each(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that come first in their class. Rows with a null text stay.

    Of rows with one key, or without a key, each text stays once.
    """
    later = duplicate_classes(docs, key).where(F.col("class_id") < F.col(key)).select(F.col(key).alias("_later")).distinct()
    first = docs.join(later, F.col(key) == F.col("_later"), "left_anti")
    text = F.coalesce(F.md5("text"), F.monotonically_increasing_id().cast("string"))
    return first.withColumn("_text", text).dropDuplicates([key, "_text"]).drop("_text")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
