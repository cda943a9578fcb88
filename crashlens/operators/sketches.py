"""Approximate distinct counts per group, for dashboards over the full feed.

Uses Spark's built-in HyperLogLog sketch aggregate (``hll_sketch_agg``, the
Apache DataSketches HLL): each task builds one compact sketch per group and
only the sketches are shuffled and merged, so a group holding a third of all
rows costs the same network as a small one. Small groups stay in the
sketch's exact coupon-list mode, so their estimates are essentially exact;
large groups switch to 2^14 registers (about 8 KiB per group), a relative
standard error near 0.8%, well inside a 5% error budget.

The sketches themselves can be stored (``distinct_sketches_by``) and merged
later with ``hll_union_agg``, so daily sketches roll up to any period without
rescanning the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14


def distinct_sketches_by(df: DataFrame, groups: Sequence[str] | str, counted: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One mergeable HLL sketch (BINARY column ``sketch``) of ``counted`` per group."""
    groups = [groups] if isinstance(groups, str) else list(groups)
    return df.groupBy(*groups).agg(F.hll_sketch_agg(counted, lg_k).alias("sketch"))


def approx_distinct_by(
    df: DataFrame, groups: Sequence[str] | str, counted: str, name: str = "estimate", lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    """Estimated number of distinct non-NULL ``counted`` values per group, as DOUBLE."""
    groups = [groups] if isinstance(groups, str) else list(groups)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(counted, lg_k)).cast("double")
    return df.groupBy(*groups).agg(estimate.alias(name))


def merge_sketches_by(sketches: DataFrame, groups: Sequence[str] | str, name: str = "estimate") -> DataFrame:
    """Estimate per group from stored sketches, merging several sketches per group."""
    groups = [groups] if isinstance(groups, str) else list(groups)
    return sketches.groupBy(*groups).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias(name))
