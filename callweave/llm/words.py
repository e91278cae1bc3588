"""Words of Arrow text columns as numpy arrays: boundaries and 64-bit hashes.

Tasks that look at every word of a corpus work on blocks of a few megabytes.
A block holds whole texts only, so a very long text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
#: Bytes that are hashed at once, so that a task's memory hardly grows with its blocks.
HASHED_BYTES = 1 << 20

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Lower-cases A to Z; and the bytes between terms: ASCII other than letters and digits.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


class Block(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column, as UTF-8 bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte range of each word, and the range of words of each row (``bounds``)."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of whole texts of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    start = 0
    while start < rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        stop = min(stop, rows)
        yield Block(start, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
        start = stop


def split_words(block: Block, separator: np.ndarray = SPACE) -> Words:
    """Runs of bytes that are not separators, never across two texts."""
    inside = ~separator[block.data]
    cut = np.zeros(len(inside) + 1, bool)
    cut[block.offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    stops[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, block.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@cache
def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, HASHED_BYTES + 1), _powers(pow(_BASE, -1, 2**64), HASHED_BYTES + 1)


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    hashes, first = np.empty(len(words.starts), np.uint64), 0
    while first < len(hashes):
        base = words.starts[first]
        last = max(first + 1, int(np.searchsorted(words.ends, base + HASHED_BYTES, "right")))
        part = data[base:words.ends[last - 1]]
        up, down = _power_tables() if len(part) <= HASHED_BYTES else (_powers(_BASE, len(part)), np.ones(1, np.uint64))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * up[:len(part)], out=sums[1:])
        starts = words.starts[first:last] - base
        hashes[first:last] = mix((sums[words.ends[first:last] - base] - sums[starts]) * down[starts])
        first = last
    return hashes


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words in a row, by its first word.

    Runs are taken over the whole block: callers drop those that leave their text.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, size):
        total *= np.uint64(_BASE)
        total += hashes[i:i + count]
    return mix(total)
