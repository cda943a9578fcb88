"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`(node, label)` for every node of `links(a, b)`; equal labels mean connected.

    Each pass puts the nodes in a new random order, maps every node to the first
    of itself and the nodes next to it, then redraws the links between the mapped
    nodes. About half of the nodes are left after a pass, whatever their ids, so
    even a long chain ends after a logarithmic number of passes. All state is in
    tables; the only value that reaches the program is whether links are left.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    labels, turn = None, 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a")).withColumn("order", F.xxhash64("b", F.lit(turn)))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", "order").alias("next"), F.min("order").alias("order"))
        moves = F.col("order") < F.xxhash64("node", F.lit(turn))
        step = stored(first.select("node", F.when(moves, F.col("next")).otherwise(F.col("node")).alias("next")), "step")
        if labels is None:
            labels = step.select("node", F.col("next").alias("label"))
        else:
            moved = step.select(F.col("node").alias("label"), "next")
            labels = stored(labels.join(moved, "label", "left").select("node", F.coalesce("next", "label").alias("label")), "labels")
        ends = links.join(step.select(F.col("node").alias("a"), F.col("next").alias("x")), "a")
        ends = ends.join(step.select(F.col("node").alias("b"), F.col("next").alias("y")), "b")
        links = stored(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("label"))
