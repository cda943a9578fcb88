"""Current state of a record feed: the latest version of every key.

A feed delivers amendments as new rows with a later load time, and re-sends
some rows verbatim. The current state keeps, per key, the row with the
greatest load time. Among distinct rows sharing that time the greatest by all
columns wins, so the choice never depends on arrival order or partitioning,
and merging a feed in pieces gives the same table as merging it at once
(``max`` is associative, commutative and idempotent).

The reduction is ``max(struct(...))`` with a partial step before the shuffle, so
a key repeated millions of times sends one row per task, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str = "LOAD_TS", prefer: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``, all columns kept.

    Among rows that share it, those with the greatest ``prefer`` columns win, a
    value before NULL.
    """
    keys = list(keys)
    rest = [*prefer, *[c for c in df.columns if c not in keys and c != order_by and c not in prefer]]
    # Struct ordering puts NULL fields first, so a NULL load time never wins over a known one.
    best = F.max(F.struct(F.col(order_by).alias("_order"), *[F.col(c) for c in rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(
        *[F.col(k) for k in keys],
        *[F.col(f"_best.{c}").alias(c) for c in rest],
        F.col("_best._order").alias(order_by),
    ).select(*df.columns)


def with_next(df: DataFrame, keys: Sequence[str], order_by: str = "LOAD_TS") -> DataFrame:
    """``df`` with ``next``, a struct of the ``order_by`` of the key's following row; NULL for its last row.

    Rows of a key are in order of ``order_by``, then of all other columns, so its last row is the one that
    :func:`latest_per_key` picks. Rows are shuffled as they are and sorted once, afterwards. That suits
    wide rows of keys that have few each.
    """
    rest = [c for c in df.columns if c not in keys and c != order_by]
    in_order = Window.partitionBy(*keys).orderBy(order_by, *rest)
    return df.withColumn("next", F.lead(F.struct(order_by)).over(in_order))


#: The keys of a feed of up to so many rows are few enough to filter a state where it is read.
SMALL_FEED = 100_000


def split_by_feed(state: DataFrame, feed: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``state`` whose keys do not occur in ``feed``, and those whose keys do.

    A merge only works the second part out anew. With a small feed its keys are
    broadcast and the state is filtered where it is read, without a shuffle. With
    a larger one, finding the untouched rows would shuffle the state twice more
    than merging it does, so all rows are in the second part.
    """
    # Reading stops at the first row past the limit, while a count would read the whole feed once more.
    if feed.select(F.lit(1)).offset(SMALL_FEED).take(1):
        return state.limit(0), state
    touched = feed.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return state.join(touched, same, "left_anti"), state.join(touched, same, "left_semi")
