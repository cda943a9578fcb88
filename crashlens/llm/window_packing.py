"""Fill token windows of equal size without padding, cutting as few documents as it takes.

Each task gathers some million tokens and packs them by themselves:

1. Whole windows are cut off documents that are longer than one.
2. The pieces that remain are counted by size, in 64ths of a window. All
   combinations of up to four sizes that fill a window are listed, and a
   non-negative least-squares fit to these counts tells how often to repeat each.
3. The repeats are rounded and given pieces. As sizes are rounded up, small gaps
   may stay in these windows.
4. The pieces left over are laid end to end into the gaps and then into further
   windows, cut wherever one is full. What does not fill a last window goes into
   sequences whose lengths are powers of two, which need no padding either.

Nothing is shuffled, and a task holds `TOKENS_AT_ONCE` tokens and one slice of text
at most. A document's tokens are its ids and an end id. Defined cases: null and
empty texts are the end id alone; rows that repeat are packed as often as they
occur; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from crashlens.llm.chunks import library_tokens
from crashlens.llm.shared import id_and_text

SIZES = 64
MOST_PARTS = 4
TOKENS_AT_ONCE = 1 << 23


@lru_cache(maxsize=1)
def fillings() -> np.ndarray:
    """Every combination of up to four sizes that add up to a window: a column each, with how often it uses each size."""
    columns = []
    for parts in range(1, MOST_PARTS + 1):
        for sizes in combinations_with_replacement(range(1, SIZES + 1), parts - 1):
            last = SIZES - sum(sizes)
            if last >= max(sizes, default=1):
                columns.append(np.bincount([*sizes, last], minlength=SIZES + 1)[1:])
    return np.array(columns).T


def least_squares_repeats(uses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats x that bring `uses @ x` closest to `counts`, by the active-set method."""
    repeats, chosen = np.zeros(uses.shape[1]), []
    for _ in range(3 * len(counts)):
        gain = uses.T @ (counts - uses @ repeats)
        gain[chosen] = 0
        if gain.max() <= 1e-6 * max(1, counts.max()):
            break
        chosen.append(int(gain.argmax()))
        while chosen:
            before = repeats[chosen]
            best = np.linalg.lstsq(uses[:, chosen].astype(float), counts, rcond=None)[0]
            below = best <= 0
            # Go towards the best fit until the first repeat reaches zero; that one is dropped.
            share = (before[below] / (before[below] - best[below] + 1e-300)).min() if below.any() else 1.0
            repeats[chosen] = np.where(before + share * (best - before) > 1e-9, before + share * (best - before), 0)
            chosen = [c for c in chosen if repeats[c] > 0]
            if not below.any():
                break
    return repeats


def combine(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window (-1: none) and offset of each piece after the fitted combinations are given pieces."""
    size = -(-lengths * SIZES // window)
    order = np.argsort(size, kind="stable")
    counts = np.bincount(size, minlength=SIZES + 1)[1:]
    ends, taken = np.cumsum(counts), np.cumsum(counts) - counts
    place, offset, windows = np.full(len(lengths), -1), np.zeros(len(lengths), np.int64), 0
    uses = fillings()
    repeats = least_squares_repeats(uses, counts.astype(float))
    for filling in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)].tolist():
        sizes = np.flatnonzero(uses[:, filling])
        often = int(min(round(repeats[filling]), *((ends[sizes] - taken[sizes]) // uses[sizes, filling])))
        fill = np.zeros(often, np.int64)
        for s in sizes.tolist():
            for _ in range(int(uses[s, filling])):
                pieces = order[taken[s] : taken[s] + often]
                place[pieces], offset[pieces] = windows + np.arange(often), fill
                fill += lengths[pieces]
                taken[s] += often
        windows += often
    return place, offset


def pack(lengths: np.ndarray, window: int) -> np.ndarray:
    """Columns (piece, start, length, sequence, offset) that place all tokens of pieces of up to a window."""
    place, offset = combine(lengths, window)
    fill = np.bincount(place[place >= 0], weights=lengths[place >= 0]).astype(np.int64)
    # Combinations with the largest gaps are given up until the pieces left over can fill all other gaps.
    widest = np.argsort(fill, kind="stable")
    missing = (window - fill).sum() - lengths[place < 0].sum() - np.arange(len(fill) + 1) * window
    given_up = int(np.argmax(missing <= 0)) if len(fill) else 0
    place[np.isin(place, widest[:given_up])] = -1
    fill[widest[:given_up]] = window

    whole = np.flatnonzero(place >= 0)
    rest = np.flatnonzero(place < 0)
    rest = rest[np.argsort(lengths[rest], kind="stable")]
    gaps = np.flatnonzero(fill < window)
    left = int(lengths[rest].sum() - (window - fill[gaps]).sum())
    further = [window] * (left // window) + [1 << b for b in reversed(range(window.bit_length())) if left % window >> b & 1]
    room = np.concatenate([window - fill[gaps], np.array(further, dtype=np.int64)])
    sequence = np.concatenate([gaps, len(fill) + np.arange(len(further))])
    begin = np.concatenate([fill[gaps], np.zeros(len(further), np.int64)])

    piece_ends, room_ends = np.cumsum(lengths[rest]), np.cumsum(room)
    cuts = np.union1d(np.append(piece_ends, 0), room_ends)
    piece, slot = (np.searchsorted(ends, cuts[:-1], side="right") for ends in (piece_ends, room_ends))
    start = cuts[:-1] - (piece_ends - lengths[rest])[piece]
    filled = [rest[piece], start, np.diff(cuts), sequence[slot], begin[slot] + cuts[:-1] - (room_ends - room)[slot]]
    kept = [whole, np.zeros(len(whole), np.int64), lengths[whole], place[whole], offset[whole]]
    return np.concatenate([np.stack(kept), np.stack(filled)], axis=1)


def _place_tokens(doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray, window: int, first: int) -> tuple[pa.RecordBatch, int]:
    """Rows for some documents whose ids lie between `ends`, and the next free sequence number."""
    total = np.diff(ends)
    full, tail = total // window, total % window
    doc = np.repeat(np.arange(len(total)), full)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * window
    windows = [doc, start, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), np.int64)]
    short = np.flatnonzero(tail)
    piece, at, length, sequence, offset = pack(tail[short], window) if len(short) else np.zeros((5, 0), np.int64)
    doc_of = short[piece]
    packed = [doc_of, full[doc_of] * window + at, length, len(doc) + sequence, offset]
    doc, start, length, sequence, offset = np.concatenate([np.stack(windows), np.stack(packed)], axis=1)
    view = memoryview(ids).cast("B")
    low = ends[doc] + start
    crc = [zlib.crc32(view[4 * a : 4 * (a + n)]) for a, n in zip(low.tolist(), length.tolist(), strict=True)]
    columns = [start, length, np.array(crc, dtype=np.int64), total[doc], first + sequence, offset]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(doc)), *map(pa.array, columns)], names), first + int(sequence.max()) + 1


def _pack_documents(path: str, end_id: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def placed() -> pa.RecordBatch:
            nonlocal sequence
            doc_ids, ids, counts = (list(x) for x in zip(*held, strict=True))
            held.clear()
            ends = np.append(0, np.cumsum(np.concatenate(counts)))
            rows, sequence = _place_tokens(pa.concat_arrays(doc_ids), np.concatenate(ids), ends, window, sequence)
            return rows

        for batch in batches:
            for row, ids, bounds in library_tokens(path).texts(batch.column("text")):
                with_end = np.insert(ids, bounds[1:], end_id).astype("<u4")
                held.append((batch.column("doc_id").slice(row, len(bounds) - 1), with_end, np.diff(bounds) + 1))
                if sum(len(x[1]) for x in held) >= TOKENS_AT_ONCE:
                    yield placed()
        if held:
            yield placed()

    return run


def fill_windows(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """`(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)`, one row per piece of a document.

    `tokenizer` is the path of a tokenizer file; `window` is a power of two of at
    least 64. `ids_crc32` is the checksum of the piece's ids as little-endian
    32-bit numbers. Every sequence is a full window or as long as a power of two.
    """
    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.mapInArrow(_pack_documents(tokenizer, end_id, window), schema)
