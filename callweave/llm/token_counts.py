"""Counting tokens with a two-tier lookup, without encoding every text.

A BPE model with byte fallback never joins characters across certain borders, so
a text falls into pieces whose tokens can be counted one by one. Few pieces make
up most of a corpus. Their counts travel to every executor in one compact hash
table that is searched for whole blocks of texts at once. The rest is encoded by
the tokenizer, once per worker as long as its cache holds them. Texts and pieces
are never shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.words import Block, mix, text_blocks
from callweave.sources.tables import table_path

TOKEN_LIMIT = 4096
#: Pieces in the hash table at most, and the bytes of the longest one.
TABLE_PIECES, KEY_BYTES = 65_536, 16
#: Expected texts, of ``SAMPLE_BYTES`` at most, in which frequent pieces are looked up.
#: The sample decides how fast texts are counted, never the counts.
SAMPLE_ROWS, SAMPLE_BYTES = 2_000, 64_000
#: A worker forgets the pieces it has encoded when it knows this many.
KNOWN_PIECES = 200_000

SPACE_LETTER = "▁"

#: For each length, the bytes of a key that lie behind its piece. No UTF-8 text has the byte 255.
_BEHIND = np.where(np.arange(KEY_BYTES) < np.arange(KEY_BYTES + 1)[:, None], 0, 255).astype(np.uint8).view(np.uint64)


class Table(NamedTuple):
    """An open-addressing hash table: two halves of each key, and tokens (0: free)."""

    keys: np.ndarray
    tokens: np.ndarray


def _slots(keys: np.ndarray, table: Table) -> np.ndarray:
    return (mix(keys[:, 0] ^ mix(keys[:, 1])) & np.uint64(len(table.tokens) - 1)).astype(np.int64)


def build_table(keys: np.ndarray, tokens: np.ndarray) -> Table:
    """A table at most half full, so searches are short."""
    table = Table(np.zeros((2 << max(len(keys), 1).bit_length(), 2), np.uint64), np.zeros(2 << max(len(keys), 1).bit_length(), np.int32))
    for slot, key, n in zip(_slots(keys, table).tolist(), keys, tokens):
        while table.tokens[slot]:
            slot = (slot + 1) % len(table.tokens)
        table.keys[slot], table.tokens[slot] = key, n
    return table


def search(table: Table, keys: np.ndarray) -> np.ndarray:
    """Tokens of each key, 0 for keys that the table lacks."""
    found, open_, slot = np.zeros(len(keys), np.int64), np.arange(len(keys)), _slots(keys, table)
    while len(open_):
        tokens = table.tokens[slot]
        hit = (table.keys[slot] == keys[open_]).all(1) & (tokens > 0)
        found[open_[hit]] = tokens[hit]
        more = ~hit & (tokens > 0)
        open_, slot = open_[more], (slot[more] + 1) % len(table.tokens)
    return found


class PieceCounter:
    """Pieces of texts and their tokens under one SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = [self._model.id_to_piece(i) for i in range(len(self._model))]
        joined = set("".join(p for i, p in enumerate(letters) if len(p) > 1 and not (
            self._model.is_byte(i) or self._model.is_control(i) or self._model.is_unknown(i))))
        if "\n" in joined or not any(map(self._model.is_byte, range(len(letters)))) \
                or any(SPACE_LETTER in p.lstrip(SPACE_LETTER) for p in letters):
            raise ValueError("token counts need a BPE model with byte fallback that splits texts at spaces and line ends")
        #: ASCII characters that no token joins to others: they are pieces of their own.
        self._alone = np.array([b < 128 and b != 32 and chr(b) not in joined for b in range(256)])
        self._known: dict[bytes, int] = {}

    def pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Where the block's pieces start, with the end of its bytes last, and the first piece of each text.

        A piece begins at a space behind another character, and on both sides of a character that stands alone.
        """
        data = block.data
        alone, space = self._alone[data], data == 32
        begins = np.zeros(len(data) + 1, bool)
        begins[:-1] = alone
        begins[1:-1] |= alone[:-1] | (space[1:] & ~space[:-1])
        written = np.flatnonzero((data[2:-1] == 0x81) & (data[1:-2] == 0x96) & (data[:-3] == 0xE2) & space[3:])
        begins[written + 3] = False  # a written-out space letter and a space are one run of spaces
        begins[block.offsets] = True
        starts = np.flatnonzero(begins)
        return starts, np.searchsorted(starts, block.offsets)

    def tokens(self, pieces: list[bytes]) -> list[int]:
        """Tokens of each piece. A line end before it keeps the tokenizer from adding a space to it."""
        if len(self._known) > KNOWN_PIECES:
            self._known.clear()
        fresh = list(set(pieces).difference(self._known))
        for some in (fresh[i:i + 10_000] for i in range(0, len(fresh), 10_000)):
            ids = self._model.encode(["\n" + p.decode() for p in some], num_threads=1)
            self._known.update(zip(some, [len(x) - 2 for x in ids]))
        return list(map(self._known.__getitem__, pieces))

    def frequent(self, texts: pa.Array) -> Table:
        """The table of the most frequent short pieces of ``texts``."""
        seen: Counter[bytes] = Counter()
        for block in text_blocks(texts):
            starts, _ = self.pieces(block)
            data = block.data.tobytes()
            seen.update(data[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()) if b - a <= KEY_BYTES)
        chosen = [p for p, _ in seen.most_common(TABLE_PIECES)]
        keys = np.frombuffer(b"".join(p.ljust(KEY_BYTES, b"\xff") for p in chosen), np.uint64).reshape(-1, KEY_BYTES // 8)
        return build_table(keys, np.array(self.tokens(chosen), np.int32))

    def count(self, texts: pa.Array, table: Table) -> np.ndarray:
        """Tokens of each text. A text other than an empty one must begin with the space that the tokenizer adds."""
        totals = []
        for block in text_blocks(texts):
            starts, firsts = self.pieces(block)
            sizes = np.diff(starts)
            padded = np.append(block.data, np.zeros(KEY_BYTES, np.uint8))
            keys = np.lib.stride_tricks.sliding_window_view(padded, KEY_BYTES)[starts[:-1]].view(np.uint64)
            tokens = search(table, keys | _BEHIND[np.minimum(sizes, KEY_BYTES)])
            tokens[sizes > KEY_BYTES] = 0
            data, missed = block.data.tobytes(), np.flatnonzero(tokens == 0)
            tokens[missed] = self.tokens([data[a:b] for a, b in zip(starts[missed].tolist(), starts[missed + 1].tolist())])
            before = np.append(0, np.cumsum(tokens))
            totals.append(np.diff(before[firsts]))
        return np.concatenate(totals) if totals else np.empty(0, np.int64)


_loaded: dict[bytes, PieceCounter] = {}


def _counter(model: bytes) -> PieceCounter:
    """One counter per worker process, with the pieces it knows."""
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = PieceCounter(model)
    return _loaded[model]


def read_model(path: str | None = None) -> bytes:
    """The model file ``path``, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``n_tokens`` (long), the tokens of ``text`` without begin and end tokens.

    ``model`` is the content of a SentencePiece model file. Null and empty texts
    have no tokens. A column named ``n_tokens`` is replaced.
    """
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
    rate = SAMPLE_ROWS / max(docs.count(), 1)
    sample = docs.where((F.octet_length("text") <= SAMPLE_BYTES) & (F.rand(5) < rate)).select(spaced.alias("text")).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((model, PieceCounter(model).frequent(sample["text"])))

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        source, table = shared.value
        return pa.array(_counter(source).count(texts, table), pa.int64())

    return docs.withColumn("n_tokens", tokens(spaced))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its bytes and tokens, and whether it has more tokens than a model's context holds."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return count_tokens(docs, read_model()).select(
        "doc_id", text_bytes(F.col("text")).alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
