"""Best-fit packing of tokenized documents into sequences of a fixed capacity.

Every task tokenizes its documents, cuts those longer than a sequence and packs
the pieces locally: longest first, each into the fullest sequence that still
has room. Sequences that are nearly full are settled. The others are taken apart,
as the pieces that would fill them may lie in other tasks: one task may hold only
long texts, another only short ones.

What is left is merged by its lengths. Pieces of one length are interchangeable,
so a table of how many there are of each, which has no more rows than a sequence
has tokens, is enough to pack all of them together by best fit. Every piece then
looks its place up by its length and its number among the pieces of that length. No
task holds more than its own documents and this table, however much is left.

A document's tokens are its ids and an end id. Defined cases: null and empty
texts are the end id alone; rows that repeat are packed as often as they occur;
other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.chunks import library_tokens
from crashlens.llm.shared import id_and_text, stored

#: Share of a sequence that may stay empty when it is settled.
ROOM = 0.01


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and how full each bin is; longest items first."""
    bins, offsets, fill = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has exactly r left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, place = capacity, len(fill)
            fill.append(0)
        bins[item], offsets[item] = place, fill[place]
        fill[place] += length
        with_room[room - length].append(place)
        rooms |= 1 << (room - length)
    return bins, offsets, np.array(fill, dtype=np.int64)


def best_fit_by_length(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Pack many pieces of few lengths as :func:`best_fit` would, all of one length at a time.

    Columns (length, from, each, bin, offset): pieces of `length` from number `from`
    on go `each` to a bin, into bins from `bin` on, the first at `offset`.
    """
    with_room: dict[int, list[tuple[int, int]]] = {}  # stretches of bins by what they have left
    rooms, bins, moves = 0, 0, []

    def keep(room: int, first: int, size: int) -> None:
        nonlocal rooms
        if size and room:
            with_room.setdefault(room, []).append((first, size))
            rooms |= 1 << room

    for length in sorted(counts, reverse=True):
        number, left = 0, counts[length]
        while left:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                first, size = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
            else:
                room, first, size = capacity, bins, -(-left // (capacity // length))
                bins += size
            each = min(room // length, left)
            used = min(size, left // each)
            moves.append((length, number, each, first, capacity - room))
            keep(room - each * length, first, used)
            keep(room, first + used, size - used)
            number, left = number + used * each, left - used * each
    return np.array(moves, dtype=np.int64).reshape(-1, 5)


def _numbered(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The number of each piece among those of its length; `seen` counts them."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    number = np.empty(len(lengths), np.int64)
    number[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
    seen += np.bincount(lengths, minlength=len(seen))
    return number


def _pack_documents(path: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, columns = [], []
        for batch in batches:
            for row, ids, bounds in library_tokens(path).texts(batch.column("text")):
                raw = np.insert(ids, bounds[1:], end_id).astype("<u4")
                ends = bounds + np.arange(len(bounds))
                counts = -(-np.diff(ends) // capacity)
                document = np.repeat(np.arange(len(counts)), counts)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(np.diff(ends)[document] - start, capacity)
                low, view = ends[document] + start, memoryview(raw).cast("B")
                crc = [zlib.crc32(view[4 * a : 4 * (a + n)]) for a, n in zip(low.tolist(), length.tolist(), strict=True)]
                ids_of.append(batch.column("doc_id").slice(row, len(counts)).take(pa.array(document)))
                columns.append(np.column_stack([piece, start, length, np.array(crc, dtype=np.int64)]))
        if not ids_of:
            return
        table, task = np.concatenate(columns), TaskContext.get().partitionId()
        bins, offsets, fill = best_fit(table[:, 2], capacity)
        left = np.flatnonzero((capacity - fill > ROOM * capacity)[bins])
        number = np.full(len(table), -1)
        number[left] = _numbered(table[left, 2], np.zeros(capacity + 1, np.int64))
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "task", "number"]
        arrays = [pa.concat_arrays(ids_of), *[pa.array(c) for c in table.T], pa.array((task << 32) + bins), pa.array(offsets)]
        arrays[1] = arrays[1].cast(pa.int32())
        yield from pa.Table.from_arrays([*arrays, pa.array(np.full(len(table), task)), pa.array(number)], names).to_batches(20_000)

    return run


def _look_up(moves: np.ndarray):
    """Places of the pieces that were packed by length; their sequences have negative ids."""
    moves = moves[np.lexsort((moves[:, 1], moves[:, 0]))]
    keys = (moves[:, 0] << 44) + moves[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            _, start, each, first, offset = moves[np.searchsorted(keys, (length << 44) + number, side="right") - 1].T
            bins, turn = np.divmod(number - start, each)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(-1 - first - bins), pa.array(offset + turn * length)], _RESULT)

    return run


_RESULT = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """`(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`, one row per piece.

    `tokenizer` is the path of a tokenizer file; `ids_crc32` is the checksum of
    the piece's ids as little-endian 32-bit numbers.
    """
    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    packed = stored(docs.mapInArrow(_pack_documents(tokenizer, end_id, capacity), f"{schema}, task bigint, number bigint"), "packed")
    left = packed.where("number >= 0")
    # One row per task and length; numbers start anew in each task.
    counts = left.groupBy("task", "length").agg((F.max("number") + 1).alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.select("task", "length", "pieces", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier")), "lengths")
    totals = {r.length: r.pieces for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}  # at most `capacity` rows
    numbered = left.join(counts.drop("pieces"), ["task", "length"]).withColumn("number", F.col("number") + F.col("earlier"))
    merged = numbered.select(*_RESULT, "number").mapInArrow(_look_up(best_fit_by_length(totals, capacity)), schema)
    return packed.where("number < 0").select(*_RESULT).union(merged)
