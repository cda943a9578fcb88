"""Cluster vectors around centroids with an exact, progressive search for the nearest one.

Every component becomes an integer, so all sums and distances are exact. Vectors
and centroids are compared by their Walsh-Hadamard coefficients, whose squared
differences add up to 64 times the squared distance. The coefficients are in
order from coarse to fine: the first few describe means of large blocks and
carry most of the distance between centroids that lie far apart. A centroid
whose sum so far exceeds the full distance of a likely one is strictly worse and
is left out of the finer steps; those that remain are compared by all 64.

The vectors are transformed once and stored. Each round is one pass that returns
one sum per task, centroid and coefficient; vectors never leave their task.

Defined cases: vectors of another length, with nulls or with numbers that are
not finite are left out; rows that repeat count as often as they occur; null ids
stay but cannot start a centroid unless ids run out; with fewer vectors than
centroids there are as many centroids as vectors; an empty table gives no rows;
other columns are ignored. Components beyond 2**18 stop the job with an error,
as their distances would not fit a 64-bit number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.shared import stored

SIZE = 64
STEPS = (0, 8, 16, 32, 64)
LARGEST = 1 << 24
ROWS = 4096
#: Coefficients that are constant on large blocks first.
COARSE_FIRST = np.array([int(f"{i:06b}"[::-1], 2) for i in range(SIZE)])


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of integer rows; applied twice it gives 64 times the input."""
    out = vectors
    for half in (1, 2, 4, 8, 16, 32):
        pairs = out.reshape(-1, SIZE // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
    return out.reshape(-1, SIZE)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller on a tie) and squared distance, from coefficients, coarse first."""
    start, stop = STEPS[:2]
    sums = ((vectors[:, None, start:stop] - centroids[None, :, start:stop]) ** 2).sum(axis=2)
    likely = ((vectors - centroids[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    remain = sums <= likely[:, None]
    for start, stop in zip(STEPS[1:-1], STEPS[2:], strict=True):
        row, centroid = np.nonzero(remain)
        sums[row, centroid] += ((vectors[row, start:stop] - centroids[centroid, start:stop]) ** 2).sum(axis=1)
        remain[row, centroid] = sums[row, centroid] <= likely[row]
    sums[~remain] = np.iinfo(np.int64).max
    best = sums.argmin(axis=1)
    return best, sums[np.arange(len(best)), best] // SIZE


def _to_coefficients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("vector").cast(pa.list_(pa.float64()))
        right_size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == SIZE
        values = lists.filter(pa.array(right_size)).flatten().fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, SIZE)
        finite = np.isfinite(values).all(axis=1)
        whole = np.floor(values[finite] * SIZE)
        if len(whole) and np.abs(whole).max() > LARGEST:
            raise ValueError(f"a vector has a component beyond {LARGEST // SIZE}")
        coefficients = np.ascontiguousarray(transform(whole.astype(np.int64))[:, COARSE_FIRST].astype("<i4"))
        offsets = np.arange(len(whole) + 1, dtype=np.int32) * (4 * SIZE)
        column = pa.BinaryArray.from_buffers(pa.binary(), len(whole), [None, pa.py_buffer(offsets), pa.py_buffer(coefficients)])
        kept = pa.array(np.flatnonzero(right_size)[finite])
        yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(kept), column], ["vec_id", "coefficients"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and coefficients, some thousand rows at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            values = np.frombuffer(b"".join(part.column("coefficients").to_pylist()), dtype="<i4")
            yield part.column("vec_id"), values.reshape(-1, SIZE).astype(np.int64)


def _sum_clusters(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), SIZE), np.int64)
        for _, vectors in _blocks(batches):
            cluster, _ = nearest(vectors, centroids)
            for number in np.unique(cluster):
                members = vectors[cluster == number]
                counts[number] += len(members)
                sums[number] += members.sum(axis=0)
        found = np.flatnonzero(counts)
        columns = [np.repeat(found, SIZE), np.tile(np.arange(SIZE), len(found)), np.repeat(counts[found], SIZE), sums[found].ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "members", "total"])

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _blocks(batches):
            cluster, distance = nearest(vectors, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def _as_coefficients(centroids: list[list[int]]) -> np.ndarray:
    return transform(np.array(centroids, dtype=np.int64))[:, COARSE_FIRST]


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    sums = vectors.mapInArrow(_sum_clusters(_as_coefficients(centroids)), "cluster bigint, place bigint, members bigint, total bigint")
    sums = sums.groupBy("cluster", "place").agg(F.sum("members").alias("members"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals: dict[int, np.ndarray] = {}
    members = {}
    for row in sums.collect():  # one row per centroid and coefficient
        totals.setdefault(row.cluster, np.zeros(SIZE, dtype=object))[COARSE_FIRST[row.place]] = int(row.total)
        members[row.cluster] = row.members
    out = list(centroids)
    for number, total in totals.items():
        out[number] = [int(x) // SIZE // members[number] for x in transform(total)[0]]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, vector: str = "embedding", seed: int = 1) -> DataFrame:
    """`(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`, one row per vector of 64 finite numbers.

    Components are scaled by 64 and rounded down. The first centroids are the
    vectors whose ids, with the seed, have the smallest SHA-256. `distance` is
    squared; the inertias are its sums over the cluster and over all vectors.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col("vec_id"), F.col(vector).alias("vector"))
    kind = named.schema["vec_id"].dataType.simpleString()
    ready = stored(named.mapInArrow(_to_coefficients, f"vec_id {kind}, coefficients binary"), "coefficients")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = ready.orderBy(draw.asc_nulls_last(), "coefficients").limit(clusters).collect()
    centroids = []
    for row in first:
        values = np.zeros(SIZE, dtype=np.int64)
        values[COARSE_FIRST] = np.frombuffer(row.coefficients, dtype="<i4")
        centroids.append([int(x) // SIZE for x in transform(values)[0]])
    for _ in range(rounds if centroids else 0):
        centroids = _moved(ready, centroids)
    assign = _assign(_as_coefficients(centroids)) if centroids else lambda batches: iter(())
    assigned = stored(ready.mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint"), "assigned")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = [
        (i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for i, centroid in enumerate(centroids)
        if i in inertia
    ]
    about = spark.createDataFrame(summary, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
