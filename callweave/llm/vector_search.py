"""Nearest neighbours by inverted lists and an adaptive scan of dimensions.

Vectors are dealt to the list of their nearest centre, and a query looks into the
lists nearest to it. There it reads the candidates' rotated vectors a few columns
at a time. After a random rotation the first columns are a fair sample of the
distance, so a test on the partial distance abandons most candidates long before
their last column (Gao and Long, "ADSampling", SIGMOD 2023). The distances of
those that remain are computed on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.session import cut_lineage
from callweave.sources.tables import table_path

NEIGHBOURS = 10
#: Expected rows that centres and the number of probed lists are fitted on.
SAMPLE_ROWS = 16_000
ROWS_PER_LIST, MOST_LISTS = 1_000, 1_024
#: Share of true neighbours, among the sample, that probed lists must hold.
PROBED_RECALL = 0.98
#: Vectors of one list that are searched at once, and queries that travel together.
BLOCK_ROWS, PACK_ROWS = 4_096, 512
#: Columns read between two tests, and how sure a test must be: the higher, the fewer neighbours are lost.
COLUMNS, CERTAINTY = 16, 2.1


class Index(NamedTuple):
    rotation: np.ndarray
    centres: np.ndarray
    probes: int


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)


def fit(sample: np.ndarray, rows: int, seed: int = 3) -> Index:
    """Centres for a table of ``rows`` vectors, and how many lists a query must probe.

    Each tenth vector of the sample looks for its neighbours among the others; the
    lists probed are as many as hold ``PROBED_RECALL`` of them.
    """
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    lists = min(1 + rows // ROWS_PER_LIST, MOST_LISTS, len(sample))
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(8):
        nearest = _distances(sample, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    nearest = _distances(sample, centres).argmin(1)
    tries = sample[::10]
    apart = _distances(tries, sample)
    apart[np.arange(len(tries)), np.arange(0, len(sample), 10)] = np.inf
    near = np.argpartition(apart, min(NEIGHBOURS, len(sample) - 1), axis=1)[:, :NEIGHBOURS]
    place = _distances(tries, centres).argsort(1).argsort(1)
    needed = np.take_along_axis(place, nearest[near], axis=1)
    return Index(rotation, centres, int(np.quantile(needed, PROBED_RECALL)) + 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _list_blocks(vectors: DataFrame, index: Index) -> DataFrame:
    """The vectors (``id``, ``vector``) packed by list, about ``BLOCK_ROWS`` to a row.

    A list longer than that is dealt over several rows, so no list is too long for a task.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                data = _matrix(batch.column("vector"))
                places = _distances(data, shared.value.centres).argmin(1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places), batch.column("id"), pa.array([v.tobytes() for v in data], pa.binary())], ["list", "id", "data"])

    dealt = cut_lineage(vectors.mapInArrow(deal, "list int, id bigint, data binary"))
    sizes = F.broadcast(dealt.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")))
    return dealt.join(sizes, "list").groupBy("list", F.pmod(F.xxhash64("id"), "blocks").alias("block")) \
        .agg(F.count(F.lit(1)).alias("n"), F.collect_list(F.struct("id", "data")).alias("rows"))


def _query_packs(queries: DataFrame, index: Index, sizes: np.ndarray, k: int) -> DataFrame:
    """The queries packed by the lists that they probe: the nearest, and more while these hold too few vectors."""
    shared = queries.sparkSession.sparkContext.broadcast((index, sizes))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, held = shared.value
        for batch in batches:
            if not len(batch):
                continue
            ids, data = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            order = _distances(data, fitted.centres).argsort(1)
            before = np.cumsum(held[order], axis=1) - held[order]
            probed = (np.arange(order.shape[1]) < fitted.probes) | (before < 4 * k)
            query, column = np.nonzero(probed)
            rows = []
            for place in np.unique(order[query, column]):
                own = query[order[query, column] == place]
                rows += [(int(place), ids[b].tobytes(), data[b].tobytes())
                         for b in np.array_split(own, -(-len(own) // PACK_ROWS))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                ["list", "query_ids", "queries"])

    return queries.mapInArrow(probe, "list int, query_ids binary, queries binary")


def scan(query: np.ndarray, turned: np.ndarray, turned_block: np.ndarray, block: np.ndarray, ids: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of ``block`` to ``query``: their places and distances, ties to the smaller id.

    ``turned`` and ``turned_block`` are the rotated vectors. The first vectors
    are measured in full and set the distance to beat.
    """
    width = len(query)
    exact = lambda places: np.sqrt(((block[places] - query)**2).sum(1))
    first = min(len(ids), max(64, 4 * k))
    limit = np.partition(exact(np.arange(first)), min(k, first) - 1)[min(k, first) - 1] if first >= k else np.inf
    live, partial = np.arange(len(ids)), np.zeros(len(ids))
    for begin in range(0, width, COLUMNS):
        end = min(begin + COLUMNS, width)
        partial += ((turned_block[live, begin:end] - turned[begin:end])**2).sum(1)
        slack = (1 + CERTAINTY / np.sqrt(end)) if end < width else 1 + 1e-9
        near = partial * (width / end) <= (limit * slack)**2 + 1e-12
        live, partial = live[near], partial[near]
    distance = exact(live)
    best = np.lexsort((ids[live], distance))[:k]
    return live[best], distance[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance, of each query's neighbours.

    Both tables hold ``id`` (an integer) and ``vector``. A vector is no neighbour of
    a query with its id. Vectors that are null, zero or not finite take no part, nor
    do those of another length than most.
    """
    clean = lambda df: df.where(usable(F.col("vector")) & F.col("id").isNotNull()) \
        .select(F.col("id").cast("bigint").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    vectors, queries = clean(vectors), clean(queries)
    widths = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], empty)
    vectors, queries = (df.where(F.size("vector") == widths["width"]) for df in (vectors, queries))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = vectors.where(draw < SAMPLE_ROWS / widths["count"]).toArrow()
    index = fit(_matrix((chosen if len(chosen) else vectors.limit(1).toArrow())["vector"]), widths["count"])

    blocks = cut_lineage(_list_blocks(vectors, index))
    sizes = np.zeros(len(index.centres), np.int64)
    for r in blocks.groupBy("list").agg(F.sum("n").alias("n")).collect():
        sizes[r["list"]] = r["n"]
    packs = cut_lineage(_query_packs(queries, index, sizes, k))
    shared = vectors.sparkSession.sparkContext.broadcast(index.rotation)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                ids, query_ids = np.array([x["id"] for x in r["rows"]]), np.frombuffer(r["query_ids"], np.int64)
                block = np.frombuffer(b"".join(x["data"] for x in r["rows"]), np.float64).reshape(len(ids), -1)
                own = np.frombuffer(r["queries"], np.float64).reshape(len(query_ids), -1)
                turned_block, turned = block @ shared.value, own @ shared.value
                found = [scan(q, t, turned_block, block, ids, k + 1) for q, t in zip(own, turned)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_ids, [len(p) for p, _ in found])),
                    pa.array(ids[np.concatenate([p for p, _ in found])]),
                    pa.array(np.concatenate([d for _, d in found]))], ["query_id", "vec_id", "score"])

    found = blocks.join(packs, "list").select("rows", "query_ids", "queries") \
        .mapInArrow(search, "query_id bigint, vec_id bigint, score double").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings")) \
        .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows, rows.where(F.col("id") % 100 == 0))
