"""Scoring texts with a hierarchical Pitman-Yor language model of word pairs.

Every word is a context with a restaurant of its own, whose guests are the words
that follow it. A guest joins a table that serves its word or opens one, and each
new table sends one guest to the parent restaurant that all contexts share. The
number of contexts and words grows with the texts; none is left out.

Work is dealt in three ways, each a grouped job over compressed rows:

1. Pairs of words go to buckets by their context. Gibbs sweeps seat the guests of a
   bucket's contexts there, next to the bucket's own picture of the parent.
2. The tables of all buckets are summed per word. That is the parent's seating.
3. Both answers return to the block of texts that asked, where chances are combined.

Blocks ask for each pair once, however often it occurs in them, and a frequent
context is spread over several buckets by the words that follow it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.words import LOWER, Block, hash_words, mix, split_words, text_blocks
from callweave.session import remove_own_folder, run_folder
from callweave.sources.tables import table_path

SWEEPS, BURN_IN = 8, 3
STRENGTH = 1.0

#: Bytes of text whose pairs one bucket holds, and bytes of text in a block.
BUCKET_BYTES, BLOCK_BYTES = 12 << 20, 8 << 20

#: Frequent words travel as short codes. They come from a sample of about so many
#: texts, which decides how rows are packed and dealt, never what is counted.
CODES, SAMPLED_TEXTS = (1 << 16) - 1, 4000

#: Hashes of words have 56 bits; ``END`` stands for the end of a text.
_HASH_BITS, END = np.uint64(56), np.uint64(0)

_CODEC = pa.Codec("zstd", 1)
_PACKED = "kind string, block bigint, bucket int, packed binary"
_NAMES = ["kind", "block", "bucket", "packed"]


class Frequent(NamedTuple):
    """Hashes of frequent words, ascending, and over how many buckets the pairs of each are spread."""

    hashes: np.ndarray
    spread: np.ndarray


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of 8-byte numbers, compressed byte by byte position, so that small numbers take little."""
    head = np.array([len(arrays), *map(len, arrays)], np.int64)
    raw = b"".join([head.tobytes(), *(np.ascontiguousarray(a).view(np.uint8).reshape(-1, 8).T.tobytes() for a in arrays)])
    return len(raw).to_bytes(8, "little") + _CODEC.compress(raw, asbytes=True)


def unpack(packed: bytes, *types: type) -> list[np.ndarray]:
    """The arrays that ``pack`` was given, as ``types``."""
    raw = _CODEC.decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)
    sizes, at, out = np.frombuffer(raw, np.int64, len(types), 8), 8 * (len(types) + 1), []
    for size, kind in zip(sizes.tolist(), types):
        planes = np.frombuffer(raw, np.uint8, 8 * size, at).reshape(8, size)
        out.append(np.ascontiguousarray(planes.T).view(kind).reshape(size))
        at += 8 * size
    return out


def _short(values: np.ndarray) -> np.ndarray:
    """Values in single precision, which pack well."""
    return values.astype(np.float32).astype(np.float64)


def _encode(hashes: np.ndarray, frequent: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """The code of each word (``CODES`` for others), and whether it has none."""
    code = np.minimum(np.searchsorted(frequent.hashes, hashes), len(frequent.hashes) - 1)
    other = frequent.hashes[code] != hashes
    return np.where(other, CODES, code), other


def _decode(codes: np.ndarray, others: np.ndarray, frequent: Frequent) -> np.ndarray:
    hashes = frequent.hashes[np.minimum(codes, len(frequent.hashes) - 1)]
    hashes[codes == CODES] = others
    return hashes


def _spread(hashes: np.ndarray, frequent: Frequent) -> np.ndarray:
    codes, other = _encode(hashes, frequent)
    return np.where(other, 1, frequent.spread[np.minimum(codes, len(frequent.hashes) - 1)])


def _home(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each word; it never falls as hashes rise."""
    return ((hashes >> np.uint64(24)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _pair_buckets(context: np.ndarray, follower: np.ndarray, home: np.ndarray, spread: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each pair, given as places in a block's list of words."""
    return (home[context] + home[follower] % spread[context]) % buckets


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words, A to Z in lower case, with ``END`` after each text; and tokens per text."""
    lower = Block(block.first, LOWER[block.data], block.offsets)
    words = split_words(lower)
    hashes = np.maximum(hash_words(lower.data, words) >> (np.uint64(64) - _HASH_BITS), np.uint64(1))
    return np.insert(hashes, words.bounds[1:], END), np.diff(words.bounds) + 1


def _pairs(word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context and follower of each different pair, in order, and the pair of each token.

    The first word of a text follows the end of the one before, word 0.
    """
    different, place = np.unique(np.concatenate(([0], word[:-1])) * size + word, return_inverse=True)
    return different // size, different % size, place


def _bounds(ordered: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each value in a sorted array with its first place and the place after its last."""
    values, first = np.unique(ordered, return_index=True)
    return zip(values.tolist(), first.tolist(), np.append(first[1:], len(ordered)).tolist())


def _find_frequent(docs: DataFrame, rows: int, buckets: int) -> Frequent:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, counts = np.unique(_tokens(block)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "c"])

    sample = docs.select("text").sample(min(1.0, SAMPLED_TEXTS / max(rows, 1)), seed=3)
    counts = sample.mapInArrow(count, "word bigint, c bigint").groupBy("word").agg(F.sum("c").alias("c"))
    top = counts.orderBy(F.desc("c"), "word").limit(CODES).toArrow()
    hashes, seen = top["word"].to_numpy().view(np.uint64), top["c"].to_numpy()
    if not len(hashes):
        return Frequent(np.array([END]), np.ones(1, np.int64))
    order = np.argsort(hashes)
    spread = np.ceil(4 * buckets * seen / seen.sum()).astype(np.int64)
    return Frequent(hashes[order], np.clip(spread, 1, buckets)[order])


def _split_blocks(docs: DataFrame, frequent: Frequent, buckets: int) -> DataFrame:
    """Blocks of texts as rows of three kinds: ``texts``, and by bucket their ``words`` and ``pairs``."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, number = shared.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                number += 1
                here = slice(block.first, block.first + len(block.offsets) - 1)
                keys = batch.column("key").slice(here.start, here.stop - here.start)
                learns = batch.column("learns").to_numpy(zero_copy_only=False)[here].astype(bool)
                tokens, sizes = _tokens(block)
                words, word = np.unique(tokens, return_inverse=True)
                home, spread = _home(words, buckets), _spread(words, common)
                yield _rows([("texts", number, -1, pack(
                    keys.fill_null(0).to_numpy(), np.asarray(keys.is_null()).astype(np.int64), sizes, word,
                    np.bincount(home, minlength=buckets), spread))])
                codes, other = _encode(words, common)
                yield _rows([("words", number, b, pack(codes[i:j], words[i:j][other[i:j]])) for b, i, j in _bounds(home)])

                context, follower, place = _pairs(word, len(words))
                count = np.bincount(place, np.repeat(learns, sizes), len(context)).astype(np.int64)
                bucket = _pair_buckets(context, follower, home, spread, buckets)
                order = np.argsort(bucket, kind="stable")
                out = []
                for b, i, j in _bounds(bucket[order]):
                    at = order[i:j]
                    c, runs = np.unique(context[at], return_counts=True)
                    w = follower[at]
                    out.append(("pairs", number, b, pack(codes[c], words[c[other[c]]], runs, codes[w], words[w[other[w]]], count[at])))
                yield _rows(out)

    return docs.mapInArrow(split, _PACKED)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kind, block, bucket, packed = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(kind), pa.array(block, pa.int64()), pa.array(bucket, pa.int32()), pa.array(packed, pa.binary())], _NAMES)


def _discount(counts: np.ndarray) -> float:
    """The discount that the words seen once and twice suggest."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


def seat(guests: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that ``guests`` of one dish each take, seated anew.

    A guest opens a table with weight ``opening`` and joins one of t tables, with n
    guests at them, with weight n - discount * t. Guests arrive in groups as large
    as what is seated already, and one group shares one chance, so a million
    guests take twenty steps.
    """
    tables, seated = (guests > 0).astype(np.float64), np.minimum(guests, 1)
    live = np.flatnonzero(guests > 1)
    while len(live):
        group = np.minimum(seated[live], guests[live] - seated[live])
        join = seated[live] + (group - 1) / 2 - discount * tables[live]
        tables[live] += rng.binomial(group, opening[live] / (opening[live] + join))
        seated[live] += group
        live = live[seated[live] < guests[live]]
    return tables


def sample_tables(context: np.ndarray, dish: np.ndarray, guests: np.ndarray, spread: np.ndarray, seed: int = 5) -> tuple[np.ndarray, float]:
    """Mean tables of each pair over the later Gibbs sweeps, and the discount of a table.

    ``spread`` tells for each context over how many buckets its dishes lie, of
    which these are one.
    """
    rng = np.random.default_rng(seed)
    own, average = _discount(guests), np.zeros(len(guests))
    if not len(guests):
        return average, own
    width, tables = int(dish.max()) + 1, np.ones(len(guests))
    served = np.bincount(dish, guests, width)
    parent, shared = served / served.sum(), _discount(served)
    for sweep in range(SWEEPS):
        held = np.bincount(context, tables, len(spread)) * spread
        tables = seat(guests, (STRENGTH + own * held)[context] * parent[dish], own, rng)
        sent = np.bincount(dish, tables, width).astype(np.int64)
        above = seat(sent, np.full(width, (STRENGTH + shared * np.count_nonzero(sent)) / width), shared, rng)
        parent = (sent - shared * above + (STRENGTH + shared * above.sum()) / width) / (STRENGTH + sent.sum())
        if sweep >= BURN_IN:
            average += tables
    return average / (SWEEPS - BURN_IN), own


def _seat_pairs(pairs: DataFrame, frequent: Frequent, buckets: int) -> DataFrame:
    """``seated``: guests less discounts of each pair that a block asked for; ``sums``: tables, guests and discounts by word."""
    shared = pairs.sparkSession.sparkContext.broadcast(frequent)

    def learn(table: pa.Table) -> pa.Table:
        common, parts = shared.value, []
        for packed in table["packed"]:
            c, c_other, runs, w, w_other, n = unpack(packed.as_py(), np.int64, np.uint64, np.int64, np.int64, np.uint64, np.int64)
            parts.append((np.repeat(_decode(c, c_other, common), runs), _decode(w, w_other, common), n))
        sizes = [len(p[2]) for p in parts]
        context, word, count = (np.concatenate(x) for x in zip(*parts))
        del parts
        _, first, place = np.unique(mix(context) + word, return_index=True, return_inverse=True)
        guests = np.bincount(place, count).astype(np.int64)
        some = np.flatnonzero(guests)
        contexts, c = np.unique(context[first[some]], return_inverse=True)
        words, w = np.unique(word[first[some]], return_inverse=True)
        del context, word, count
        tables, discount = sample_tables(c, w, guests[some], _spread(contexts, common))
        rest = guests.astype(np.float64)
        rest[some] -= discount * tables
        rest = _short(rest)[place]
        ends = np.cumsum(sizes)
        bucket = table["bucket"][0].as_py()
        out = [("seated", b, bucket, pack(rest[end - size:end])) for b, size, end in zip(table["block"].to_pylist(), sizes, ends)]

        named = np.union1d(contexts, words)
        sums = np.zeros((3, len(named)))
        sums[0, np.searchsorted(named, words)] = np.bincount(w, tables, len(words))
        sums[1, np.searchsorted(named, contexts)] = np.bincount(c, guests[some], len(contexts))
        sums[2, np.searchsorted(named, contexts)] = np.bincount(c, discount * tables, len(contexts))
        codes, other = _encode(named, common)
        for b, i, j in _bounds(_home(named, buckets)):
            out.append(("sums", -1, b, pack(codes[i:j], named[i:j][other[i:j]], _short(sums[0, i:j]), sums[1, i:j], _short(sums[2, i:j]))))
        return pa.Table.from_batches([_rows(out)])

    return pairs.groupBy("bucket").applyInArrow(learn, _PACKED)


def _sum_words(rows: DataFrame, frequent: Frequent) -> DataFrame:
    """``known``: what the parent and each context hold of the words that a block asked for; ``totals`` of each bucket."""
    shared = rows.sparkSession.sparkContext.broadcast(frequent)

    def add(table: pa.Table) -> pa.Table:
        common, asked, found = shared.value, [], [(np.empty(0, np.uint64), *[np.empty(0)] * 3)]
        for row in table.to_pylist():
            if row["kind"] == "words":
                asked.append((row["block"], row["packed"]))
            else:
                codes, other, *sums = unpack(row["packed"], np.int64, np.uint64, *[np.float64] * 3)
                found.append((_decode(codes, other, common), *sums))
        named, *sums = (np.concatenate(x) for x in zip(*found))
        words, place = np.unique(named, return_inverse=True)
        tables, guests, back = (np.bincount(place, s, len(words)) for s in sums)
        sent = np.rint(tables).astype(np.int64)
        discount, width = _discount(sent), max(len(words), 1)
        above = discount * seat(sent, np.full(len(words), (STRENGTH + discount * len(words)) / width), discount, np.random.default_rng(5))
        above = np.minimum(above, tables)
        bucket = table["bucket"][0].as_py()
        out = [("totals", -1, bucket, pack(np.array([guests.sum(), np.count_nonzero(guests), tables.sum(), above.sum()])))]
        # One more place, for words that were never seen.
        sums = [np.append(s, 0.0) for s in (_short(tables - above), guests, _short(back))]
        for block, packed in asked:
            hashes = _decode(*unpack(packed, np.int64, np.uint64), common)
            at = np.searchsorted(words, hashes)
            at[np.append(words, END)[at] != hashes] = len(words)
            out.append(("known", block, bucket, pack(*(s[at] for s in sums))))
        return pa.Table.from_batches([_rows(out)])

    return rows.groupBy("bucket").applyInArrow(add, _PACKED)


def _combine(rows: DataFrame, buckets: int, totals: np.ndarray) -> DataFrame:
    """The scores of each text, from its block's ``texts``, ``seated`` and ``known`` rows."""
    tokens, different, tables, above = totals.tolist()
    names = ["key", "n_tokens", "n_known", "base_score", "score"]

    def combine(table: pa.Table) -> pa.Table:
        parts = {(r["kind"], r["bucket"]): r["packed"] for r in table.to_pylist()}
        keys, no_key, sizes, word, homes, spread = unpack(parts["texts", -1], *[np.int64] * 6)
        home = np.repeat(np.arange(buckets), homes)
        context, follower, place = _pairs(word, len(home))
        bucket = _pair_buckets(context, follower, home, spread, buckets)
        rest = np.empty(len(context))
        rest[np.argsort(bucket, kind="stable")] = np.concatenate([unpack(parts["seated", b], np.float64)[0] for b in np.unique(bucket).tolist()])
        served, guests, back = (np.concatenate(x) for x in zip(*(unpack(parts["known", b], *[np.float64] * 3) for b in np.flatnonzero(homes).tolist())))
        parent = (served + (STRENGTH + above) / (different + 1)) / (STRENGTH + tables)
        chance = (rest + (STRENGTH + back[context]) * parent[follower]) / (STRENGTH + guests[context])
        row = np.repeat(np.arange(len(sizes)), sizes)
        total = lambda x: np.bincount(row, x, len(sizes))
        return pa.table([
            pa.array(keys, mask=no_key.astype(bool)), pa.array(sizes), pa.array(total(guests[word] > 0).astype(np.int64)),
            pa.array(total(np.log10(guests + 1)[word]) - sizes * np.log10(tokens + different + 1)),
            pa.array(total(np.log10(chance)[place]))], names=names)

    return rows.groupBy("block").applyInArrow(combine, "key bigint, n_tokens bigint, n_known bigint, base_score double, score double")


def score(docs: DataFrame, learns: Column, key: str = "doc_id") -> DataFrame:
    """Per row its tokens, known tokens and log10 probability, by the model and by plain add-one counts.

    The model learns from the rows where ``learns`` is true and scores all. ``key``
    is an integer; rows that share one, or have none, are scored one by one. A null
    text is an empty one, and a table without rows gives none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("bigint").alias("key"), "text", F.coalesce(learns, F.lit(False)).alias("learns"))
    rows, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = size // BUCKET_BYTES + 1
    frequent = _find_frequent(texts, rows, buckets)
    folder = run_folder(spark, "language-model")

    def keep(found: DataFrame, name: str) -> None:
        found.write.partitionBy("kind").option("compression", "none").parquet(f"{folder}/{name}")

    def read(*parts: str) -> DataFrame:
        """Rows of ``step/kind`` parts; a kind that no row has is empty."""
        steps = {step: spark.read.schema(_PACKED).parquet(f"{folder}/{step}") for step in {p.split("/")[0] for p in parts}}
        found = [steps[p.split("/")[0]].where(F.col("kind") == p.split("/")[1]).select(_NAMES) for p in parts]
        for more in found[1:]:
            found[0] = found[0].unionAll(more)
        return found[0]

    keep(_split_blocks(texts, frequent, buckets), "blocks")
    keep(_seat_pairs(read("blocks/pairs"), frequent, buckets), "seats")
    remove_own_folder(spark, f"{folder}/blocks/kind=pairs")
    keep(_sum_words(read("blocks/words", "seats/sums"), frequent), "parent")
    remove_own_folder(spark, f"{folder}/blocks/kind=words")
    remove_own_folder(spark, f"{folder}/seats/kind=sums")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((unpack(p.as_py(), np.float64)[0] for b in batches for p in b.column("packed")), np.zeros(4))
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in total], ["tokens", "words", "tables", "above"])

    sums = read("parent/totals").mapInArrow(add, "tokens double, words double, tables double, above double") \
        .agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in ("tokens", "words", "tables", "above"))).first()
    return _combine(read("blocks/texts", "seats/seated", "parent/known"), buckets, np.array(sums)).select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(int(sums[0])).cast("bigint").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, by a model of six sevenths of them.

    ``held_out`` marks the seventh, chosen by a checksum of the id, that the model
    never learns from.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *[c for c in scores.columns if c != "doc_id"])
