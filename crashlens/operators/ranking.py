"""Ordering, top-k, rank ranges and top-per-group with one tie rule.

Every ranking in the library orders by its measure descending and then by the
key ascending, with NULL last in both. That picks exactly one answer where
several rows tie, and the same one on every run and partitioning.

Plans: ``orderBy(...).limit(k)`` and ``orderBy(...).offset(o).limit(k)`` run
as ``TakeOrderedAndProject``: each task keeps only its own best ``o + k``
rows, so no full sort or single-task gather of the input happens. Top row per
group uses ``row_number`` filtered to 1, which Spark turns into a
``WindowGroupLimit`` that trims each group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import checkpoint_root


def rank_order(measure: str, keys: Sequence[str] | str, nulls_last_measure: bool = True) -> list[Column]:
    """Sort expressions: measure descending, then each key ascending, NULLs last."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    m = F.col(measure).desc_nulls_last() if nulls_last_measure else F.col(measure).desc()
    return [m] + [F.col(k).asc_nulls_last() for k in keys]


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Rows per key, NULL being a key of its own; counts are BIGINT."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, measure: str, keys: Sequence[str] | str, k: int, offset: int = 0) -> DataFrame:
    """Rows at positions ``offset + 1`` to ``offset + k`` of the rank order."""
    ordered = df.orderBy(*rank_order(measure, keys))
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(k)


def most_frequent(df: DataFrame, key: str, k: int, name: str = "n") -> DataFrame:
    """The ``k`` values of ``key`` with most rows, as ``(key, n)`` in rank order."""
    return top_k(count_by(df, key, name), name, key, k)


def with_position(df: DataFrame, measure: str, keys: Sequence[str] | str, name: str = "pos") -> DataFrame:
    """Every row with its 1-based position in the rank order.

    The rows are range-partitioned by the rank order and sorted within each
    partition, so partition ``i`` holds only rows ranked before those of
    partition ``i + 1``. A row's position is its index inside its partition
    plus the sizes of all earlier partitions. Only the per-partition sizes (one
    row per partition) are gathered; the rows themselves never leave their
    tasks, so no single task sees the whole table. The range exchange appears
    twice in the plan and Spark reuses it, so both uses see the same layout;
    a session with exchange reuse switched off gets a checkpoint instead.
    """
    order = rank_order(measure, keys)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() - F.col("_part").cast("bigint") * F.lit(1 << 33))
    )
    if df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() == "false":
        # Without exchange reuse the two uses below could sample different
        # range bounds; a reliable checkpoint pins one layout for both.
        checkpoint_root(df.sparkSession)
        ranged = ranged.checkpoint()
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("int"))
        .drop("_part", "_row", "_offset")
    )


def top_per_group(df: DataFrame, groups: Sequence[str] | str, measure: str, keys: Sequence[str] | str) -> DataFrame:
    """The first row of each group in the rank order, exactly one per group."""
    groups = [groups] if isinstance(groups, str) else list(groups)
    w = Window.partitionBy(*groups).orderBy(*rank_order(measure, keys))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_listed(df: DataFrame, column: str, listed: DataFrame, listed_column: str | None = None) -> DataFrame:
    """Rows whose ``column`` value appears in the small ``listed`` table.

    ``listed`` must be bounded by construction (a top-k result); it is
    broadcast, so the big side is neither shuffled nor multiplied. A semi
    join keeps each row once however often a value is listed, so the list
    needs no distinct step.
    """
    listed_column = listed_column or column
    small = listed.select(F.col(listed_column).alias("_listed"))
    return df.join(F.broadcast(small), F.col(column) == F.col("_listed"), "left_semi")
