"""Words of a batch of texts as arrays: where each word lies and a 64-bit hash of it.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All work is done by numpy over the joined bytes of
many texts at once, so no Python code runs per word. Texts are cut into slices
of about `SLICE_BYTES`, which bounds memory whatever the batch size; a longer
text forms a slice of its own.

Hashes are equal for equal words (A-Z lower-cased if asked). Two different
words or shingles share a 64-bit hash with a chance of about 1 in 10**19.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << bits
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


@dataclass
class Slice:
    """Some consecutive texts: their bytes, and the words in them in order."""

    first: int  # row of the first text in the batch
    texts: int
    data: np.ndarray  # bytes of all texts, as they are
    bounds: np.ndarray  # texts + 1 byte offsets into data
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    text: np.ndarray  # text of each word, counted from 0 in this slice
    hash: np.ndarray  # uint64 per word
    totals: np.ndarray  # running sums from which any range of bytes can be hashed

    @property
    def word_bounds(self) -> np.ndarray:
        """texts + 1 offsets into the word arrays."""
        return np.searchsorted(self.text, np.arange(self.texts + 1))

    def range_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from `start` to `end`, elementwise."""
        return mix((self.totals[end] - self.totals[start]) * _powers(max(20, len(self.data).bit_length()))[1][start])


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a string column and its offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    joined = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return joined, offsets


def slices(texts: pa.Array, lower: bool = True) -> Iterator[Slice]:
    """Cut a string column into slices and find the words of each."""
    if len(texts) == 0:
        return
    joined, offsets = column_bytes(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        bounds = offsets[row : stop + 1] - offsets[row]
        yield _slice(row, joined[offsets[row] : offsets[stop]], bounds, lower)
        row = stop


def _slice(first: int, data: np.ndarray, bounds: np.ndarray, lower: bool) -> Slice:
    size = len(data)
    inside = ~IS_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < size)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers, inverses = _powers(max(20, int(size).bit_length()))
    totals = np.zeros(size + 1, dtype=np.uint64)
    values = (LOWER[data] if lower else data).astype(np.uint64)
    values += np.uint64(1)
    values *= powers[:size]
    np.cumsum(values, out=totals[1:])
    hashed = mix((totals[end] - totals[start]) * inverses[start]) if len(start) else np.zeros(0, np.uint64)
    text = np.searchsorted(bounds, start, side="right") - 1
    return Slice(first, len(bounds) - 1, data, bounds, start, end, text, hashed, totals)


def shingles(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `width` words and the index of its first word.

    A text with fewer words gives one run of them all; one without words none.
    """
    count = len(part.hash)
    salts = mix(np.arange(1, width + 1, dtype=np.uint64))
    runs = max(0, count - width + 1)
    total = np.zeros(runs, dtype=np.uint64)
    for i in range(width):
        total += part.hash[i : i + runs] * (salts[i] | np.uint64(1))
    whole = np.flatnonzero(part.text[:runs] == part.text[width - 1 : width - 1 + runs])
    bounds = part.word_bounds
    lengths = np.diff(bounds)
    few = np.flatnonzero((lengths > 0) & (lengths < width))
    short = np.zeros(len(few), dtype=np.uint64)
    for i in range(width - 1):
        has = lengths[few] > i
        short[has] += part.hash[bounds[few[has]] + i] * (salts[i] | np.uint64(1))
    short += lengths[few].astype(np.uint64)
    return np.concatenate([mix(total[whole]), mix(short)]), np.concatenate([whole, bounds[few]])
