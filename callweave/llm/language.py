"""Language identification from averaged subword embeddings.

A text is the mean of the embeddings of its hashed runs of 2 to 4 bytes, and a
linear softmax over that mean gives the language. Embeddings and weights are
trained together by stochastic gradient descent in numpy, on a bounded sample.
Confidences are calibrated on rows held back from training, which also set the
confidence below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.words import Block, text_blocks
from callweave.sources.tables import table_path

BUCKETS = 1 << 15
RUNS = (2, 3, 4)
DIMENSIONS = 16

#: Expected number of labelled texts per language that the model learns from.
SAMPLE_PER_LANGUAGE = 400
EPOCHS, RATE = 12, 0.5
#: Share of right calibration rows that the rejection may cost.
REJECTED_RIGHT = 0.01

UNDETERMINED = "und"


class Model(NamedTuple):
    """``scores`` holds each bucket's embedding times the weights, so a text's logits are a mean of rows."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    least_confidence: float


def subwords(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of run, the bucket at each byte and whether the run stays inside its text."""
    data, n = block.data.astype(np.uint32), len(block.data)
    room = np.repeat(block.offsets[1:], np.diff(block.offsets)) - np.arange(n)
    code = data.copy()
    for size in range(2, max(RUNS) + 1):
        code[:n - size + 1] |= data[size - 1:] << np.uint32(8 * (size - 1))
        if size in RUNS:
            mixed = (code ^ np.uint32(size * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
            yield (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35) >> np.uint32(17), room >= size


def _bucket_counts(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts:
        for block in text_blocks(batch.column("text")):
            runs = [np.where(inside, buckets, BUCKETS) for buckets, inside in subwords(block)]
            buckets, counts = [], []
            for a, b in zip(block.offsets[:-1], block.offsets[1:]):
                found = np.bincount(np.concatenate([r[a:b] for r in runs]), minlength=BUCKETS + 1)[:BUCKETS]
                buckets.append(np.flatnonzero(found).astype(np.int32))
                counts.append(found[buckets[-1]].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(block.first, len(buckets)), pa.array(buckets, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["lang", "buckets", "counts"])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 7) -> Model:
    """Fit a model to ``(language, buckets, counts)`` rows; a fifth of them only calibrates."""
    rng = np.random.default_rng(seed)
    rows = [(lang, np.asarray(b), np.asarray(c, np.float32) / sum(c)) for lang, b, c in rows if len(b)]
    languages = sorted({r[0] for r in rows})
    label = {lang: i for i, lang in enumerate(languages)}
    order = rng.permutation(len(rows))
    held, used = order[:len(rows) // 5], order[len(rows) // 5:]
    embeddings = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights, bias = np.zeros((len(languages), DIMENSIONS), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        for i in rng.permutation(used):
            lang, buckets, shares = rows[i]
            mean = shares @ embeddings[buckets]
            error = _softmax(weights @ mean + bias)
            error[label[lang]] -= 1
            back = error @ weights
            weights -= rate * np.outer(error, mean)
            bias -= rate * error
            # Shares are small, so the embeddings take larger steps than the weights.
            embeddings[buckets] -= rate * len(buckets) * shares[:, None] * back
    scores = embeddings @ weights.T
    model = Model(languages, scores, bias, 1.0, 0.0)
    return _calibrated(model, [rows[i] for i in held] or rows, label) if rows else model


def _calibrated(model: Model, rows: list[tuple[str, np.ndarray, np.ndarray]], label: dict[str, int]) -> Model:
    """Scale the logits so that confidences match how often the model is right on ``rows``.

    One more error than seen is allowed for, so a model without errors isn't taken for certain.
    """
    logits = np.array([shares @ model.scores[b] + model.bias for _, b, shares in rows])
    truth = np.array([label[lang] for lang, _, _ in rows])
    wrong = 1 / (len(truth) + 2)

    def fits(scale: float) -> float:
        right = np.clip(_softmax(logits * scale)[np.arange(len(truth)), truth], 1e-12, 1 - 1e-12)
        return ((1 - wrong) * np.log(right) + wrong * np.log(1 - right)).mean()

    sharpness = max(np.geomspace(0.05, 5, 60), key=fits)
    confidence = _softmax(logits * sharpness).max(axis=1)[logits.argmax(axis=1) == truth]
    least = float(np.quantile(confidence, REJECTED_RIGHT)) if len(confidence) else 0.0
    return model._replace(sharpness=float(sharpness), least_confidence=least)


def learn(labelled: DataFrame, key: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """A model of the ``lang`` of ``text``, from about ``per_language`` rows of each language.

    Rows are chosen by a hash of ``key``. The driver receives one number per
    subword bucket of each chosen text, so long texts stay bounded too.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(key, "lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return train([])
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.where(draw < F.element_at(shares, F.col("lang"))).withColumn("text", F.lower("text"))
    counted = sample.mapInArrow(_bucket_counts, "lang string, buckets array<int>, counts array<int>").toArrow()
    return train(sorted(((r["lang"], r["buckets"], r["counts"]) for r in counted.to_pylist()), key=str))


def predict(docs: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``.

    Only ``text`` is looked at. Null texts and texts without a letter are ``und``
    with score 0, and so are all texts if the model knows no language.
    ``accepted`` is false where the confidence is too low to rely on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = len(block.offsets) - 1
                sums, runs = np.zeros((rows, len(known.languages))), np.zeros(rows)
                for buckets, inside in subwords(block):
                    runs += np.diff(np.concatenate(([0], np.cumsum(inside)))[block.offsets])
                    for k in range(len(known.languages)):
                        total = np.cumsum(np.where(inside, known.scores[:, k][buckets], 0), dtype=np.float64)
                        sums[:, k] += np.diff(np.concatenate(([0], total))[block.offsets])
                chances = _softmax((sums / np.maximum(runs, 1)[:, None] + known.bias) * known.sharpness)
                best, score = chances.argmax(axis=1), chances.max(axis=1)
                letters = batch.column("has_letter").slice(block.first, rows).to_pylist()
                yield pa.RecordBatch.from_arrays([
                    batch.column(key).slice(block.first, rows),
                    pa.array([known.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)], pa.string()),
                    pa.array([float(s) if ok else 0.0 for s, ok in zip(score, letters)], pa.float64()),
                    pa.array([bool(ok and s >= known.least_confidence) for s, ok in zip(score, letters)], pa.bool_()),
                ], [key, "lang_pred", "score", "accepted"])

    kind = docs.schema[key].dataType.simpleString()
    letter = F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)) if model.languages else F.lit(False)
    if not model.languages:
        return docs.select(key, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), letter.alias("accepted"))
    return docs.select(key, F.lower("text").alias("text"), letter.alias("has_letter")) \
        .mapInArrow(classify, f"`{key}` {kind}, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third, chosen by a checksum of the id, that the model
    never learns from.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = predict(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
