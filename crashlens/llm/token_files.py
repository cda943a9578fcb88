"""Token ids of a corpus in Arrow files that give random access without copying.

Documents are tokenized in ascending `doc_id` order, each followed by an end id,
and their ids are laid end to end in sequences of equal length. Every task writes
one shard: a file of record batches whose columns are fixed-size lists, `ids` and
`mask` (false where the last sequence is padded), and a small file saying where
each document starts. Sequence `i` of a shard lies at a fixed place, so a reader
that maps the file into memory gets it without parsing or copying.

Each attempt of a task writes files under names of its own, and only the names
that a finished task returns are used, so a lost executor leaves no half-written
shard behind in the result. Shards are as large as the partitions of the input.

Defined cases: null and empty texts are the end id alone; rows that repeat a
`doc_id` follow each other; null ids come first; an empty table gives no shards.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.chunks import library_tokens
from crashlens.llm.shared import id_and_text, stored

BATCH = 128


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder or file, local or remote."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _write(path: str, folder: str, end_id: int, length: int, small: bool):
    kind = np.uint16 if small else np.uint32
    schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])

    def batch(ids: np.ndarray) -> pa.RecordBatch:
        room = -len(ids) % length
        mask = pa.array(np.arange(len(ids) + room) < len(ids))
        ids = pa.array(np.concatenate([ids, np.zeros(room, kind)]))
        return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(x, length) for x in (ids, mask)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        names = [f"part-{part:06d}-{name}.{what}.arrow" for what in ("tokens", "documents")]
        places = pa.schema([("doc_id", first.schema.field("doc_id").type), ("start", pa.int64()), ("n_tokens", pa.int64())])
        total, rest, step = 0, np.zeros(0, kind), BATCH * length
        with (
            system.open_output_stream(f"{root}/{names[0]}") as a,
            pa.ipc.new_file(a, schema) as tokens,
            system.open_output_stream(f"{root}/{names[1]}") as b,
            pa.ipc.new_file(b, places) as documents,
        ):
            while first is not None:
                for row, ids, bounds in library_tokens(path).texts(first.column("text")):
                    rest = np.concatenate([rest, np.insert(ids, bounds[1:], end_id).astype(kind)])
                    ends = bounds + np.arange(len(bounds))
                    columns = [first.column("doc_id").slice(row, len(ends) - 1), pa.array(total + ends[:-1]), pa.array(np.diff(ends))]
                    documents.write_batch(pa.RecordBatch.from_arrays(columns, schema=places))
                    total += int(ends[-1])
                    whole = len(rest) // step * step
                    for at in range(0, whole, step):
                        tokens.write_batch(batch(rest[at : at + step]))
                    rest = rest[whole:]
                first = next(batches, None)
            if len(rest):
                tokens.write_batch(batch(rest))
        yield pa.RecordBatch.from_pylist([{"part": part, "tokens": f"{folder}/{names[0]}", "documents": f"{folder}/{names[1]}", "n_tokens": total}])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, length: int = 2048, vocabulary: int = 50257) -> DataFrame:
    """Write the corpus under `folder`; returns its shards `(part, tokens, documents, n_tokens, start)` in order.

    Ids take two bytes if the `vocabulary` allows it, else four. `start` counts
    the ids of all shards before.
    """
    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write = _write(tokenizer, folder, end_id, length, vocabulary <= 1 << 16)
    shards = stored(ordered.mapInArrow(write, "part bigint, tokens string, documents string, n_tokens bigint"), "shards")
    # One row per shard.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class TokenFile:
    """Random access to the sequences of one shard."""

    def __init__(self, path: str):
        system, plain = _open(path)
        source = pa.memory_map(plain) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(plain)
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size

    def flat(self, batch: int) -> np.ndarray:
        """All ids of a batch in a row, padding included, as a view of the file."""
        return self.reader.get_batch(batch).column("ids").flatten().to_numpy()

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence `i`."""
        at = i % BATCH
        mask = self.reader.get_batch(i // BATCH).column("mask")[at].values.to_numpy(zero_copy_only=False)
        return self.flat(i // BATCH)[at * self.length : (at + 1) * self.length], mask

    def tokens(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from `start` on, in pieces that each lie within one batch."""
        step = BATCH * self.length
        while count:
            piece = self.flat(start // step)[start % step :][:count]
            yield piece
            start, count = start + len(piece), count - len(piece)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        tokens = TokenFile(shard["tokens"])
        system, plain = _open(shard["documents"])
        with system.open_input_file(plain) as source:
            documents = pa.ipc.open_file(source)
            for k in range(documents.num_record_batches):
                rows = documents.get_batch(k)
                sums = []
                for start, count in zip(rows.column("start").to_pylist(), rows.column("n_tokens").to_pylist(), strict=True):
                    crc = 0
                    for piece in tokens.tokens(start, count):
                        crc = zlib.crc32(piece.astype("<u4"), crc)
                    sums.append(crc)
                start = pa.array(rows.column("start").to_numpy() + shard["start"])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), start, rows.column("n_tokens"), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )


def read_token_files(shards: DataFrame, kind: str = "bigint") -> DataFrame:
    """`(doc_id, start, n_tokens, ids_crc32)` of every document, read back from the files.

    `kind` is the type of `doc_id`. Shards are dealt out one by one.
    """
    schema = f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
    return shards.repartition(max(1, shards.count()), "part").mapInArrow(_read, schema)
