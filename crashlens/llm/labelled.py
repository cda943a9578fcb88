"""Learning from labelled documents: which rows may teach, and a bounded sample of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.shared import id_and_text, stored


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, picked by `doc_id`, is kept for judging models and never teaches them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """`(id, text, label, weight)` of at most `most` documents of either label, without held-out ones.

    A document weighs as much as the labelled ones it stands for, so both labels
    keep their true shares however many of each are left out.

    The documents are picked by a hash of their id, so the choice repeats. Rows
    without a label or with another value than 0 and 1 are passed over. The
    sample is kept in the shared folder; its texts stay on the executors.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
    known = known.where(~held_out(F.col("id")) & F.col("id").isNotNull())
    known = known.where("label in (0, 1)")
    held = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    sides = [
        known.where(F.col("label") == side).orderBy(F.xxhash64("id"), "id").limit(most).withColumn("weight", F.lit(max(1.0, held.get(side, 0) / most)))
        for side in (0, 1)
    ]
    # At most 2 * most rows of three numbers.
    chosen = F.broadcast(reduce(DataFrame.union, sides))
    return stored(id_and_text(docs).join(chosen, F.col("doc_id") == F.col("id")).select("id", "text", "label", "weight"), "labelled")
