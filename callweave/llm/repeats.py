"""Removing passages that repeat, with super-k-mer partitioning.

Every window of ``WINDOW`` words has a minimiser, the smallest hash of the short
word runs inside it. Neighbouring windows mostly share theirs, so they travel
together as one packed piece of text to the bucket of the minimiser. Equal
windows have equal minimisers and meet there, where sorting finds each window
that also starts earlier. The words under such windows are removed.

A line that many documents share gives all windows around it one minimiser.
Where a minimiser has more text than a bucket should hold, its windows travel as
hashes, each to the bucket of its own hash, where equal windows meet as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.words import Block, Words, hash_windows, hash_words, split_words, text_blocks
from callweave.session import cut_lineage
from callweave.sources.tables import table_path

WINDOW = 20
#: Words in the runs that minimisers are chosen from.
MINIMISER = 4
#: Text in one bucket, packed pieces included.
BUCKET_BYTES = 8 << 20
#: Minimisers are weighed in so many groups a bucket. A group with over a quarter of a bucket's text is hot.
GROUPS = 16

#: Up to so many repeated keys are sent to every task; more are joined by shuffling.
BROADCAST_KEYS = 500_000

#: What a packed row holds: pieces of text, repeats found already, or hashes of single windows.
TEXT, SETTLED, HASHED = range(3)

_CODEC = pa.Codec("zstd", 3)
_PIECES = "bucket int, kind int, n int, packed binary, raw bigint"
_SPANS = "doc_id bigint, tag bigint, start int, n int"

#: Stands for a null key, which comes first.
_NO_KEY = -1 << 63


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` values in a row."""
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (size - reach)], values[size - reach:]) if size > reach else values


def _repeated(keys: np.ndarray, ids: np.ndarray, tags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each window has an equal one that starts earlier, by ``ids``, ``tags`` and then ``starts``.

    Rows with one id and tag are copies of one document: the same window in them is one window.
    """
    late = np.zeros(len(keys), bool)
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
    some = order[shared]
    some = some[np.lexsort((starts[some], tags[some], ids[some], keys[some]))]
    if len(some):
        begins = np.concatenate(([True], keys[some][1:] != keys[some][:-1]))
        first = some[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
        late[some] = (ids[some] != ids[first]) | (tags[some] != tags[first]) | (starts[some] != starts[first])
    return late


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run, given where a new one begins."""
    begins = np.flatnonzero(breaks)
    return begins, np.diff(np.append(begins, len(breaks)))


def _row(bucket: int, kind: int, ids: np.ndarray, tags: np.ndarray, starts: np.ndarray, sizes: np.ndarray, data: bytes = b"") -> tuple:
    """One compressed row: ids as steps, tags, first words, and bytes of text (without text: windows) per piece."""
    steps = np.diff(ids, prepend=0)
    raw = b"".join((steps.astype(np.int64).tobytes(), tags.astype(np.int64).tobytes(), starts.astype(np.int32).tobytes(), sizes.astype(np.int32).tobytes(), data))
    return bucket, kind, len(ids), _CODEC.compress(raw, asbytes=True), len(raw)


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, tags, first words, sizes, and text or hashes of the pieces in a row."""
    n, raw = row["n"], np.frombuffer(_CODEC.decompress(row["packed"], row["raw"], asbytes=True), np.uint8)
    steps, tags, starts, sizes, text = np.split(raw, [8 * n, 16 * n, 20 * n, 24 * n])
    return np.cumsum(steps.view(np.int64)), tags.view(np.int64), starts.view(np.int32), sizes.view(np.int32), text


def _windows(block: Block) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block, the row of each, and the first word, hash and minimiser of each window inside one text."""
    words = split_words(block)
    hashes = hash_words(block.data, words)
    keys = hash_windows(hashes, WINDOW)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    if not len(keys):
        return words, row, np.empty(0, np.int64), keys, keys
    at = np.flatnonzero(row[:len(keys)] == row[WINDOW - 1:])
    return words, row, at, keys[at], _sliding_min(hash_windows(hashes, MINIMISER), WINDOW - MINIMISER + 1)[at]


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key with the sum of its values."""
    different, place = np.unique(keys, return_inverse=True)
    return different, np.bincount(place, values, len(different))


def _hot_groups(docs: DataFrame, groups: int) -> np.ndarray:
    """The groups of minimisers with too much text for one bucket, in order."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.empty(0, np.int64), np.empty(0))]
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, _, at, _, least = _windows(block)
                if len(at):
                    first, count = _runs(np.append(True, (np.diff(at) != 1) | (least[1:] != least[:-1])))
                    size = words.ends[at[first] + count + WINDOW - 2] - words.starts[at[first]]
                    found.append(_sums((least[first] % np.uint64(groups)).astype(np.int64), size))
        seen, sizes = _sums(*(np.concatenate(x) for x in zip(*found)))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sizes.astype(np.int64))], ["at", "size"])

    found = docs.select("text").mapInArrow(weigh, "at bigint, size bigint").groupBy("at").agg(F.sum("size").alias("size")) \
        .where(F.col("size") > BUCKET_BYTES // 4).select("at").toArrow()
    return np.sort(found["at"].to_numpy())


def _pack(block: Block, ids: np.ndarray, tags: np.ndarray, buckets: int, hot: np.ndarray) -> Iterator[tuple]:
    """The pieces of a block's texts, one row per bucket, and the windows of ``hot`` minimisers.

    A window that repeats inside the block is settled here, and only its first
    place travels. So a passage that a third of all documents share reaches its
    bucket once per block, not once per document. Settled windows ride along in
    a row without text.
    """
    words, row, at, keys, least = _windows(block)
    if not len(at):
        return
    ids, tags, starts = ids[row[at]], tags[row[at]], at - words.bounds[row[at]]
    late = _repeated(keys, ids, tags, starts)

    settled = np.flatnonzero(late)
    if len(settled):
        first, count = _runs(np.append(True, np.diff(at[settled]) != 1))
        first = settled[first]
        yield _row(int(least[first[0]] % np.uint64(buckets)), SETTLED, ids[first], tags[first], starts[first], count)

    alone = np.isin((least % np.uint64(GROUPS * buckets)).astype(np.int64), hot)
    single = np.flatnonzero(~late & alone)
    if len(single):
        target = (keys[single] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        single, target = single[order], target[order]
        for g, n in zip(*(x.tolist() for x in _runs(np.append(True, np.diff(target) != 0)))):
            part = single[g:g + n]
            yield _row(int(target[g]), HASHED, ids[part], tags[part], starts[part], np.ones(n), keys[part].tobytes())

    fresh = np.flatnonzero(~late & ~alone)
    if len(fresh):
        first, count = _runs(np.append(True, (np.diff(at[fresh]) != 1) | (np.diff(least[fresh].view(np.int64)) != 0)))
        first = fresh[first]
        target = (least[first] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        first, count, target = first[order], count[order], target[order]
        begin, end = words.starts[at[first]], words.ends[at[first] + count + WINDOW - 2]
        text, (groups, sizes) = block.data.tobytes(), _runs(np.append(True, np.diff(target) != 0))
        for g, n in zip(groups.tolist(), sizes.tolist()):
            part = slice(g, g + n)
            pieces = [text[a:b] for a, b in zip(begin[part].tolist(), end[part].tolist())]
            yield _row(int(target[g]), TEXT, ids[first[part]], tags[first[part]], starts[first[part]], end[part] - begin[part], b"".join(pieces))


def _spans(ids: np.ndarray, tags: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "tag": pa.array(tags, pa.int64()), "start": pa.array(starts, pa.int32()), "n": pa.array(counts, pa.int32())})


def _find_repeats(bucket: pa.Table) -> pa.Table:
    """Runs of repeated windows among a bucket's pieces: document, first window and number of windows."""
    found, data, sizes, ids, tags, starts, single = [], [], [], [], [], [], []
    for row in bucket.to_pylist():
        piece_ids, piece_tags, piece_starts, piece_sizes, text = _unpack(row)
        if row["kind"] == SETTLED:
            found.append(_spans(piece_ids, piece_tags, piece_starts, piece_sizes))
            continue
        if row["kind"] == HASHED:
            single.append((np.frombuffer(text.tobytes(), np.uint64), piece_ids, piece_tags, piece_starts))
            continue
        for whole, part in ((ids, piece_ids), (tags, piece_tags), (starts, piece_starts), (sizes, piece_sizes), (data, text)):
            whole.append(part)
    if single:
        keys, *place = (np.concatenate(x) for x in zip(*single))
        late = _repeated(keys, *place)
        found.append(_spans(*(x[late] for x in place), np.ones(late.sum())))
    if data:
        block = Block(0, np.concatenate(data), np.append(0, np.cumsum(np.concatenate(sizes), dtype=np.int64)))
        ids, tags, starts = np.concatenate(ids), np.concatenate(tags), np.concatenate(starts).astype(np.int64)
        words = split_words(block)
        keys = hash_windows(hash_words(block.data, words), WINDOW)
        row = np.repeat(np.arange(len(ids)), np.diff(words.bounds))
        at = np.flatnonzero(row[:len(keys)] == row[WINDOW - 1:])
        row = row[at]
        ids, tags, starts = ids[row], tags[row], starts[row] + at - words.bounds[row]
        late = np.flatnonzero(_repeated(keys[at], ids, tags, starts))
        if len(late):
            first, count = _runs(np.append(True, np.diff(at[late]) != 1))
            found.append(_spans(ids[late[first]], tags[late[first]], starts[late[first]], count))
    return pa.concat_tables(found) if found else _spans(*[np.empty(0)] * 4)


def with_tags(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with ``_id`` and ``_tag``, which tell documents apart.

    The tag is 0, but a hash of the text where different texts share a ``key`` or lack one.
    """
    named = docs.withColumns({"_id": F.coalesce(F.col(key).cast("bigint"), F.lit(_NO_KEY)), "_hash": F.xxhash64("text")})
    mixed = cut_lineage(named.groupBy(F.col("_id").alias("_mixed")).agg(F.min("_hash").alias("low"), F.max("_hash").alias("high"))
                        .where("low < high").select("_mixed"))
    if mixed.count() <= BROADCAST_KEYS:
        mixed = F.broadcast(mixed)
    return named.join(mixed, F.col("_id") == F.col("_mixed"), "left") \
        .withColumn("_tag", F.when(F.col("_mixed").isNull(), 0).otherwise(F.col("_hash"))).drop("_hash", "_mixed")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``tag``, ``start`` and ``n``: ``n`` windows from word ``start`` on also start earlier.

    ``docs`` comes from ``with_tags``. Earlier means in a row with a smaller id, in one
    with the same id and a smaller tag, or in the same text. The number of buckets
    follows the size of all texts.
    """
    docs = docs.select(F.col("_id").alias("doc_id"), F.col("_tag").alias("tag"), "text").where("text IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    buckets = 1 + 3 * size // BUCKET_BYTES
    hot = _hot_groups(docs, GROUPS * buckets)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _PIECES.split(", ")]
        types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int64()]
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                ids, tags = (batch.column(c).slice(block.first, len(block.offsets) - 1).to_numpy() for c in ("doc_id", "tag"))
                rows = list(_pack(block, ids, tags, buckets, hot))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.mapInArrow(pack, _PIECES).groupBy("bucket").applyInArrow(_find_repeats, _SPANS)


def _cut(texts: pa.Array, spans: pa.Array) -> tuple[list[str | None], list[int], list[int]]:
    """The texts without the words under ``spans``, their words before, and how many went."""
    kept, n_words, n_removed = [], [], []
    for block in text_blocks(texts):
        words = split_words(block)
        n_words += np.diff(words.bounds).tolist()
        for i in range(len(block.offsets) - 1):
            row, (a, b) = block.first + i, block.offsets[i:i + 2]
            cuts = spans[row].as_py()
            text = block.data[a:b].tobytes()
            if not cuts:
                kept.append(text.decode() if texts[row].is_valid else None)
                n_removed.append(0)
                continue
            starts = np.append(words.starts[words.bounds[i]:words.bounds[i + 1]], b) - a
            depth = np.zeros(len(starts) + WINDOW, np.int64)
            np.add.at(depth, [s["start"] for s in cuts], 1)
            np.add.at(depth, [s["start"] + s["n"] + WINDOW - 1 for s in cuts], -1)
            gone = np.cumsum(depth)[:len(starts) - 1] > 0
            begins, sizes = _runs(np.append(True, np.diff(gone) != 0))
            pieces = [text[:starts[0]]] + [text[starts[p]:starts[p + n]] for p, n in zip(begins, sizes) if not gone[p]]
            kept.append(b"".join(pieces).decode())
            n_removed.append(int(gone.sum()))
    return kept, n_words, n_removed


def remove_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_words`` and ``n_removed`` (long).

    A word goes if a window of 20 words over it also starts earlier; windows are
    judged on the texts as they come. A removed word takes the white space after
    it along. Null texts stay null, texts under 20 words stay whole. Rows with one
    ``key`` and text count as copies of one document, those with one key and
    different texts as several. Columns named like the new ones are replaced.
    """
    names = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    tagged = with_tags(docs, key)
    spans = repeated_spans(tagged).groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")) \
        .agg(F.collect_list(F.struct("start", "n")).alias("_spans"))
    joined = tagged.join(spans, ["_id", "_tag"], "left").select(*names, "text", "_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, n_words, n_removed = _cut(batch.column("text"), batch.column("_spans"))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(text, pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], [*names, "text", "n_words", "n_removed"])

    schema = docs.select(*names, "text").schema.add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(cut, schema).select(*docs.drop("n_words", "n_removed").columns, "n_words", "n_removed")


def words_digest(text: Column) -> Column:
    """SHA-256 of the words of a text joined by one space."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")), 256)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat earlier passages, and a digest of the words that stay."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", words_digest(F.col("text")).alias("kept_sha256"))
