"""Counting combinations of records that share a crash, without building them.

Several analyses pair every record of one table with every record of another
table in the same crash and then only count the pairs per label. Building the
pairs multiplies a crowded crash out (40 vehicles by 70 persons is 2,800 rows
for one crash). The count is the same when each side is first reduced to
``(CRASH_ID, labels, rows)`` and the row counts are multiplied after the join:

    pairs(label) = sum over crashes of  rows_a(crash, label) * rows_b(crash)

Each reduction is a hash aggregate with a map-side partial step, so a crash
holding a large share of all rows collapses to one row per label before it is
shuffled, and the join then sees at most (labels of A) x (labels of B) rows
for that crash. The result is exact: no row is dropped, capped or sampled.

When only a per-crash product is wanted (no side carries labels), the sides
are stacked and grouped once instead: one shuffle in total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.schema import CRASH


def reduce_side(df: DataFrame, labels: Sequence[str] = (), keys: Sequence[str] = (CRASH,), name: str = "rows") -> DataFrame:
    """``(keys, labels, rows)``: rows per key and label combination."""
    return df.groupBy(*keys, *labels).agg(F.count(F.lit(1)).alias(name))


def combination_counts(
    sides: Sequence[tuple[DataFrame, Sequence[str]]],
    keys: Sequence[str] = (CRASH,),
    name: str = "pairs",
    anchor: int | None = None,
) -> DataFrame:
    """Number of combinations of one row from each side sharing ``keys``.

    ``sides`` lists ``(table, label columns)``; label columns must not repeat
    across sides. Returns ``keys``, every side's labels and ``name``, the
    number of combinations behind that row. Rows whose key is NULL never pair.

    ``anchor`` names one side that is joined row by row instead of being
    reduced first. Each of its rows meets at most one reduced row per label
    combination of the other sides, so nothing multiplies beyond the label
    counts, and the anchor is never shuffled just to be reduced: when the
    reduced sides are small, adaptive execution broadcasts them and the
    anchor is read, joined and partially aggregated in one pipeline.
    """
    if anchor is None and not any(labels for _, labels in sides):
        return _stacked_products(sides, keys, name)
    parts = []
    for i, (df, labels) in enumerate(sides):
        if i == anchor:
            parts.append(df.select(*keys, *labels, F.lit(1).cast("bigint").alias(f"_rows{i}")))
        else:
            parts.append(reduce_side(df, labels, keys, f"_rows{i}"))
    joined = parts[0]
    for other in parts[1:]:
        joined = joined.join(other, list(keys), "inner")
    product = F.col("_rows0")
    for i in range(1, len(parts)):
        product = product * F.col(f"_rows{i}")
    labels = [c for _, ls in sides for c in ls]
    return joined.select(*keys, *labels, product.alias(name))


def _stacked_products(sides: Sequence[tuple[DataFrame, Sequence[str]]], keys: Sequence[str], name: str) -> DataFrame:
    """Per-key products of row counts when no side carries labels, in one grouped pass.

    The sides are stacked into one narrow table (the keys plus a 0/1 column
    per side) and grouped once, so there is a single shuffle instead of one
    aggregation per side followed by joins.
    """
    n = len(sides)
    stacked = None
    for i, (df, _) in enumerate(sides):
        part = df.where(_keys_present(keys)).select(
            *keys, *[F.lit(1 if j == i else 0).cast("bigint").alias(f"_rows{j}") for j in range(n)]
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    counted = stacked.groupBy(*keys).agg(*[F.sum(f"_rows{j}").alias(f"_rows{j}") for j in range(n)])
    product = F.col("_rows0")
    for j in range(1, n):
        product = product * F.col(f"_rows{j}")
    present = F.lit(True)
    for j in range(n):
        present = present & (F.col(f"_rows{j}") > 0)
    return counted.where(present).select(*keys, product.alias(name))


def _keys_present(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def count_combinations_by(
    sides: Sequence[tuple[DataFrame, Sequence[str]]],
    by: Sequence[str],
    keys: Sequence[str] = (CRASH,),
    name: str = "n",
    anchor: int | None = None,
) -> DataFrame:
    """Combinations sharing ``keys``, summed per ``by`` (label columns of the sides)."""
    combos = combination_counts(sides, keys, "_pairs", anchor)
    return combos.groupBy(*by).agg(F.sum("_pairs").cast("bigint").alias(name))
