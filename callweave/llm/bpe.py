"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

BPE gives every prefix of a word exactly one last token. It is the one token
ending there that keeps its border to the last token of the prefix before it: no
merge reaches across the border while both tokens are being built. An automaton
over the vocabulary lists the tokens that end at each position; following the
stored tokens back from the end of the word emits the same ids as running the
merges in order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from callweave.sources.tables import table_path

#: How a text is split before BPE, as the vocabulary was trained.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A task forgets the words it has encoded when it knows this many.
KNOWN_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself if printable, else from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Bpe:
    """A vocabulary with its merges, read from the JSON of a tokenizer file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self._words = regex.compile(PATTERN)
        self.bytes = {i: bytes(letters[c] for c in t) for t, i in vocab.items()} \
            | {i: t.encode() for t, i in self.special.items()}
        self._merges: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, joined = vocab[left], vocab[right], vocab[left + right]
            self._merges[a, b] = rank
            self._halves.setdefault(joined, (a, b, rank))
        self._keeps: dict[tuple[int, int], bool] = {}
        self._ends = ahocorasick.Automaton()
        whole = {i for t, i in vocab.items() if len(t) == 1}
        for token, (a, b, rank) in sorted(self._halves.items(), key=lambda x: x[1][2]):
            if a in whole and b in whole and self._border_holds(a, b, rank):
                whole.add(token)
        for i in whole:
            self._ends.add_word(self.bytes[i].decode("latin-1"), (i, len(self.bytes[i])))
        self._ends.make_automaton()
        self._known: dict[str, tuple[int, ...]] = {}

    def _border_holds(self, left: int, right: int, until: float = float("inf")) -> bool:
        """No merge of rank below ``until`` joins an end of ``left`` to a beginning of ``right``.

        Such a merge happens if both pieces still stand alone at its rank. Of two
        merges of one rank the left one comes first.
        """
        a, a_gone = left, float("inf")
        while True:
            b, b_gone = right, float("inf")
            while True:
                rank = self._merges.get((a, b), until)
                if rank < until and rank < a_gone and rank <= b_gone:
                    return False
                if b not in self._halves:
                    break
                b, _, b_gone = self._halves[b]
            if a not in self._halves:
                return True
            _, a, a_gone = self._halves[a]

    def _encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of one word: its last token for every prefix, then back from the end."""
        data = word.encode().decode("latin-1")
        last: list[int] = [-1] * (len(data) + 1)
        size = [0] * (len(data) + 1)
        keeps = self._keeps
        for end, (token, length) in self._ends.iter(data):
            end += 1
            if size[end]:
                continue
            before = last[end - length]
            if end > length:
                if before < 0:
                    continue
                holds = keeps.get((before, token))
                if holds is None:
                    holds = keeps[before, token] = self._border_holds(before, token)
                if not holds:
                    continue
            last[end], size[end] = token, length
        ids, end = [], len(data)
        while end:
            ids.append(last[end])
            end -= size[end]
        return tuple(reversed(ids))

    def _encode_plain(self, text: str) -> list[int]:
        words = self._words.findall(text)
        known = self._known
        for word in set(words).difference(known):
            known[word] = self._encode_word(word)
        ids = list(chain.from_iterable(map(known.__getitem__, words)))
        if len(known) > KNOWN_WORDS:
            known.clear()
            self._keeps.clear()
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text. Special tokens written out in it get their own id."""
        ids, start = [], 0
        for found in self._special.finditer(text):
            ids += self._encode_plain(text[start:found.start()])
            ids.append(self.special[found.group()])
            start = found.end()
        return ids + self._encode_plain(text[start:]) if start else self._encode_plain(text)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[str, Bpe] = {}


def _bpe(source: str) -> Bpe:
    """One encoder per worker process, with the words it knows."""
    key = sha256(source.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Bpe(source)
    return _loaded[key]


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file ``path``, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``.

    ``vocabulary`` is the content of a tokenizer file; it is sent to each
    executor once. A null text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [c for c in docs.columns if c not in ("text", "token_ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                ids = [bpe.encode(t.as_py() or "") for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in names] + [pa.array(ids, pa.list_(pa.int32()))], [*names, "token_ids"])

    schema = docs.select(*names).schema.add("token_ids", ArrayType(IntegerType()))
    return docs.select(*names, "text").mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    shared = spark.sparkContext.broadcast(read_vocabulary())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(sha256(",".join(map(str, ids)).encode()).hexdigest())
                of_texts.append(sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
