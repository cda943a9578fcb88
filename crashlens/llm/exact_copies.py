"""Exact duplicate removal with an extendible-hash index.

Texts are equal when they are identical after lower-casing A-Z. Of equal texts
the row with the largest `doc_id` stays.

The index maps a 64-bit hash of a text to the texts that have it. Its directory
is addressed by the leading bits of the hash. It starts with one bucket, and a
bucket over its capacity is split by doubling the directory there, so that
buckets are even. The capacity follows the number of rows, which keeps the
directory within 2**18 cells at any size of input.

Each bucket is a range of hashes, and each task owns some of these ranges. The
texts go to their owner, which chains those with the same hash, compares their
bytes and writes one entry for each different text to files in the shared
folder. Rows then look up their entry. A bucket that no split can bring under
its capacity holds a text with very many copies: there copies are combined where
they are read, so that the owner gets a few rows even if one text makes up a
third of the corpus.

Defined cases: null counts as empty text, and all empty texts are equal; of
rows that repeat both `doc_id` and text one stays; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.shared import id_and_text, stored

CELL_BITS = 18
BUCKETS = 1 << 15

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _cell(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - CELL_BITS).cast("int")


def split_buckets(counts: dict[int, int], capacity: int, bits: int = CELL_BITS) -> list[tuple[int, int, int]]:
    """Buckets `(first cell, last cell, depth)` after doubling until each holds `capacity` at most.

    A bucket of a single cell is never split further.
    """
    sums = [0]
    for cell in range(1 << bits):
        sums.append(sums[-1] + counts.get(cell, 0))
    done, waiting = [], [(0, (1 << bits) - 1, 0)]
    while waiting:
        low, high, depth = waiting.pop()
        if depth == bits or sums[high + 1] - sums[low] <= capacity:
            done.append((low, high, depth))
        else:
            middle = (low + high) // 2
            waiting += [(low, middle, depth + 1), (middle + 1, high, depth + 1)]
    return sorted(done)


def _directory(spark: SparkSession, counts: dict[int, int], buckets: int) -> DataFrame:
    """`(cell, bucket, overfull)` for every cell."""
    capacity = max(1, -(-sum(counts.values()) // buckets))
    split = [
        (bucket, low, high, low == high and counts.get(low, 0) > capacity)
        for bucket, (low, high, _) in enumerate(split_buckets(counts, capacity))
    ]
    listed = spark.createDataFrame(split, "bucket int, low int, high int, overfull boolean")
    return listed.select(F.explode(F.sequence("low", "high")).alias("cell"), "bucket", "overfull")


def _owned_entries(texts: DataFrame, directory: DataFrame) -> DataFrame:
    """One entry per different text, made by the task that owns its bucket and in the order of the hashes."""
    placed = texts.join(F.broadcast(directory), _cell(F.col("key")) == F.col("cell"))
    chain = ["bucket", "key", "text"]
    single = placed.where("not overfull").select(*chain, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    combined = placed.where("overfull").groupBy(*chain).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # The tasks that own the ranges chain what they got; nothing is sent again for that.
    chained = single.union(combined).repartitionByRange("bucket", "key").groupBy(*chain)
    entries = chained.agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return entries.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size").sortWithinPartitions("bucket", "key")


def exact_copies(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """`(doc_id, keep_id, group_size, kept, text_sha256)` for every row."""
    texts = id_and_text(docs).select("doc_id", F.translate("text", _UPPER, _UPPER.lower()).alias("text"))
    texts = texts.select("doc_id", "text", F.xxhash64("text").alias("key"))
    rows = stored(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "fingerprints")

    # At most 2**18 pairs of numbers, whatever the input.
    counts = {r.cell: r.rows for r in rows.groupBy(_cell(F.col("key")).alias("cell")).agg(F.count("*").alias("rows")).collect()}
    index = stored(_owned_entries(texts, _directory(rows.sparkSession, counts, buckets)), "index")

    again = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy("key"))
    numbered = stored(rows.withColumn("again", again), "numbered")
    found = numbered.join(index, ["key", "text_sha256"])
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("again") == 1)
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, with all their columns: each text once."""
    found = stored(exact_copies(docs).select("doc_id", "text_sha256", "kept"), "copies")
    ids = found.groupBy(F.col("doc_id").alias("copy_id")).agg(F.max("kept").alias("some_stay"), F.min("kept").alias("all_stay"))
    ids = ids.where("not all_stay").select("copy_id", "some_stay")
    same = docs["doc_id"].eqNullSafe(F.col("copy_id"))
    whole = docs.join(ids, same, "left_anti")
    # Rows that repeat a doc_id of which only some stay are told apart by their text.
    twice = docs.join(ids.where("some_stay"), same, "left_semi")
    digest = F.sha2(F.translate(F.coalesce(twice["text"], F.lit("")), _UPPER, _UPPER.lower()), 256)
    twice = twice.select(F.struct("*").alias("row"), F.col("doc_id").alias("copy_id"), digest.alias("text_sha256"))
    stay = found.where("kept").select(F.col("doc_id").alias("stay_id"), F.col("text_sha256").alias("stay_sha256"))
    twice = twice.dropDuplicates(["copy_id", "text_sha256"]).join(
        stay, F.col("copy_id").eqNullSafe(F.col("stay_id")) & (F.col("text_sha256") == F.col("stay_sha256")), "left_semi"
    )
    return whole.union(twice.select("row.*"))
