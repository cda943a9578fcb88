"""Reusable relational building blocks: ranking, pair counting, latest version, sketches."""

from crashlens.operators.latest import latest_per_key, split_by_feed, with_next
from crashlens.operators.pairs import combination_counts, count_combinations_by, reduce_side
from crashlens.operators.ranking import (
    count_by,
    keep_listed,
    most_frequent,
    rank_order,
    top_k,
    top_per_group,
    with_position,
)
from crashlens.operators.sketches import approx_distinct_by

__all__ = [
    "approx_distinct_by",
    "combination_counts",
    "count_by",
    "count_combinations_by",
    "keep_listed",
    "latest_per_key",
    "most_frequent",
    "rank_order",
    "reduce_side",
    "split_by_feed",
    "top_k",
    "top_per_group",
    "with_next",
    "with_position",
]
