"""Similarity join of documents on word shingles, by prefix filtering.

Two documents link when the sets of their 5-word shingles have a Jaccard
similarity of at least 0.75. :func:`similar_documents` returns for each
document the size of its set and the smallest `doc_id` it reaches by links.

How it works, with `n` the size of a set:

1. Documents with equal sets form one node, whatever their number; from here
   on only nodes are compared. Equal sets collapse where they are read.
2. Screening. Linked sets share at least three quarters of the larger one. If
   the shingles of all sets are put in one order, the first `n/4 + k` of both
   hold at least `k` common ones. Nodes whose first shingles (in hash order)
   are not shared often enough with other nodes link to nothing and go.
3. The rest is ordered rare-first, by how many remaining nodes hold a shingle.
   Nodes meet on shingles of their first `n/4 + 1`. A pair is a candidate only
   if its sizes allow a link (length filter) and if, were this their first
   common shingle, enough would follow it in both (positional filter). A linked
   pair always passes both at its first common shingle.
4. In each group of nodes that share a shingle, all are first compared with the
   node that shares the most. That joins most of a large group of near copies
   with as many comparisons as it has members, not their square. Afterwards only
   pairs that are not connected yet are formed.
5. Each candidate pair is verified once: first by counts of its shingles in 128
   hash classes, which bound the overlap (suffix filter), then by the sets.

Shingles and sets are compared by 64-bit hashes. Defined cases: null, empty or
blank text has no shingles and links with nothing, itself apart; a text of
fewer than five words is one shingle; rows that repeat a `doc_id` are separate
documents; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.shared import id_and_text, stored
from crashlens.llm.words import mix, shingles, slices
from crashlens.operators.components import connected_components

WIDTH = 5
CLASSES = 128
MAP_BITS = 1 << 26


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: first row, the sorted distinct shingles of its texts, their bounds, a hash of each set."""
    for part in slices(texts):
        hashed, word = shingles(part, width)
        text = part.text[word]
        order = np.lexsort((hashed, text))
        hashed, text = hashed[order], text[order]
        new = np.ones(len(hashed), dtype=bool)
        new[1:] = (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])
        hashed, text = hashed[new], text[new]
        bounds = np.searchsorted(text, np.arange(part.texts + 1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashed ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
        nodes = mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
        yield part.first, hashed, bounds, nodes


def _pick(bounds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first `counts[i]` entries of each run, and the offsets of what is picked."""
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], counts), offsets


def _list(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # nodes whose shingles this task has sent already
        for batch in batches:
            for first, hashed, bounds, nodes in _sets(batch.column("text"), width):
                sizes = np.diff(bounds)
                fresh = np.zeros(len(nodes), dtype=bool)
                for i, node in enumerate(nodes.tolist()):
                    if sizes[i] and node not in seen:
                        seen.add(node)
                        fresh[i] = True
                counts = np.where(fresh, sizes // 4 + 1 + sizes // 16, 0)
                picked, offsets = _pick(bounds, counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(nodes)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(nodes.view(np.int64), mask=sizes == 0),
                        _list(hashed[picked].view(np.int64), offsets),
                    ],
                    ["doc_id", "n_shingles", "node", "first"],
                )

    return run


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashed, bounds, nodes in _sets(batch.column("text"), width):
                sizes = np.diff(bounds)
                cell = np.repeat(np.arange(len(nodes)), sizes) * CLASSES + (hashed & np.uint64(CLASSES - 1)).astype(np.int64)
                classes = np.bincount(cell, minlength=len(nodes) * CLASSES).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(nodes.view(np.int64)),
                        pa.array(sizes.astype(np.int64)),
                        _list(hashed.view(np.int64), bounds),
                        _list(classes, np.arange(len(nodes) + 1) * CLASSES),
                    ],
                    ["node", "n", "shingles", "classes"],
                )

    return run


def similar_documents(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """`(doc_id, n_shingles, component_id)` per document; see the module's description."""
    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    signatures = stored(
        docs.mapInArrow(_signatures(width), f"doc_id {kind}, n_shingles bigint, node bigint, first array<bigint>"), "signatures"
    )
    nodes = signatures.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    found = stored(_candidate_sets(docs, signatures, nodes, width), "sets")
    # Numbers that rise row by row take far less room in a shuffle than hashes do.
    sets = found.select(F.col("node").alias("key"), F.col("number").alias("node"), "n", "shingles", "classes")
    labels = _link(sets, stored(_postings(sets), "postings"))

    linked = stored(sets.join(labels, "node").select(F.col("key").alias("node"), "label").distinct().join(nodes, "node"), "linked")
    heads = linked.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    linked = linked.join(heads, "label").select("node", "component_id")
    heads = nodes.join(linked, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return signatures.join(stored(heads, "heads"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row of each group of similar documents, with all its columns.

    Rows are told apart by a hash of id and text, so of rows that repeat an id
    only those whose text is similar to another go. Rows that agree in id and text
    are exact copies and stay or go together.
    """
    row = F.xxhash64("doc_id", "text")
    others = similar_documents(docs.select(row.alias("doc_id"), "text"), width).where("component_id <> doc_id")
    others = others.select(F.col("doc_id").alias("similar_row")).distinct()
    return docs.join(others, row == F.col("similar_row"), "left_anti")


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose id may be among `ids`, with all that are.

    One bit per hash value in a map of `MAP_BITS` bits, kept as rows of 64 bits,
    so its size is bounded. No text is shuffled for it. The few rows that pass by
    chance are compared like all others, which costs time but changes no result.
    """
    cell = lambda column: F.pmod(F.xxhash64(column), F.lit(MAP_BITS))
    marked = ids.select(cell("id").alias("cell")).selectExpr("cell div 64 AS word", "shiftleft(1L, int(cell % 64)) AS bit")
    # At most MAP_BITS / 64 rows of two numbers.
    words = F.broadcast(marked.groupBy("word").agg(F.bit_or("bit").alias("bits")))
    found = docs.withColumn("cell", cell("doc_id")).join(words, F.expr("cell div 64 = word"))
    return found.where("getbit(bits, int(cell % 64)) = 1").select(docs.columns)


def _candidate_sets(docs: DataFrame, signatures: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Whole sets of the nodes that share enough of their first shingles with others."""
    by_shingle = Window.partitionBy("shingle").orderBy("node")
    met = signatures.select(F.explode("first").alias("shingle"), "node").select(
        "node", ((F.lag("node").over(by_shingle) != F.col("node")) | (F.lead("node").over(by_shingle) != F.col("node"))).alias("met")
    )
    # A partner has three quarters of the size at least, hence the smaller excess.
    enough = F.expr("shared >= 1 + ceil(0.75 * n) div 16")
    chosen = met.where("met").groupBy("node").agg(F.count("*").alias("shared")).join(nodes, "node").where(enough)
    texts = _likely(docs, chosen.select(F.col("doc_id").alias("id"))).select("text")
    sets = texts.mapInArrow(_whole_sets(width), "node bigint, n bigint, shingles array<bigint>, classes array<int>")
    return sets.where("n > 0").withColumn("number", F.monotonically_increasing_id())


def _postings(sets: DataFrame) -> DataFrame:
    """The first `n/4 + 1` shingles of each node, rarest first, that other nodes hold too.

    `place` counts from 0 and includes the shingles that no other node holds.
    `weight` sums how many nodes hold each; it is largest for the node that the
    others were copied from.
    """
    held = sets.select("node", F.explode("shingles").alias("shingle"))
    held = held.withColumn("held", F.count("*").over(Window.partitionBy("shingle"))).where("held > 1")
    shared = held.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("shared"))
    shared = shared.join(sets.select("node", "n"), "node")
    alone = F.col("n") - F.size("shared")
    first = shared.withColumn("alone", alone).withColumn("first", F.expr("slice(shared, 1, int(greatest(0, n div 4 + 1 - alone)))"))
    first = first.withColumn("weight", F.expr("aggregate(first, 0L, (total, x) -> total + x.held)"))
    return first.select("node", "n", "alone", "weight", F.posexplode("first").alias("i", "x")).select(
        F.col("x.shingle").alias("shingle"), "node", "n", (F.col("alone") + F.col("i")).alias("place"), "weight"
    )


#: Whether two sets, if this is their first common shingle, can still be similar enough.
_CAN_LINK = """
4 * least(x.n, y.n) >= 3 * greatest(x.n, y.n)
AND 7 * (1 + least(x.n - 1 - x.place, y.n - 1 - y.place)) >= 3 * (x.n + y.n)
"""


def _pairs(x: DataFrame, y: DataFrame, but: str) -> DataFrame:
    met = x.alias("x").join(y.alias("y"), F.expr(f"x.shingle = y.shingle AND {but} AND {_CAN_LINK}"))
    return met.select(F.expr("least(x.node, y.node)").alias("a"), F.expr("greatest(x.node, y.node)").alias("b")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough.

    Sets are looked up once for both ends of all pairs; only those of candidates move on.
    """
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    held = F.struct("node", "n", "classes", "shingles")
    both = ends.join(sets, "node").groupBy("a", "b").agg(F.min_by(held, "node").alias("u"), F.max_by(held, "node").alias("v"))
    bound = F.expr("aggregate(zip_with(u.classes, v.classes, (p, q) -> least(p, q)), 0L, (s, z) -> s + z)")
    needed = 3 * (F.col("u.n") + F.col("v.n"))
    overlap = F.when(7 * bound >= needed, F.size(F.array_intersect("u.shingles", "v.shingles"))).otherwise(0)
    return both.where(7 * overlap >= needed).select("a", "b")


def _link(sets: DataFrame, postings: DataFrame) -> DataFrame:
    """`(node, label)` of the nodes that have a link."""
    hubs = postings.groupBy("shingle").agg(F.max(F.struct("weight", "node", "n", "place")).alias("h"))
    hubs = stored(hubs.select("shingle", "h.*"), "hubs")
    tried = stored(_pairs(postings, hubs, "x.node <> y.node"), "tried")
    labels = connected_components(_verified(tried, sets))

    placed = postings.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    placed = stored(placed, "placed")
    by_label = placed.groupBy("shingle", "label").agg(F.count("*").alias("members"))
    largest = by_label.groupBy("shingle").agg(F.max(F.struct("members", "label")).alias("m"), F.count("*").alias("labels"))
    largest = stored(largest.where("labels > 1").select("shingle", F.col("m.label").alias("main")), "largest")
    open_groups = placed.join(largest, "shingle")
    outside = open_groups.where("label <> main")
    pairs = stored(_pairs(outside, open_groups, "x.label <> y.label").join(tried, ["a", "b"], "left_anti"), "pairs")
    links = _verified(pairs, sets)
    names = [labels.select(F.col("node").alias(c), F.col("label").alias(f"{c}_label")) for c in ("a", "b")]
    links = links.join(names[0], "a", "left").join(names[1], "b", "left")
    links = links.select(F.coalesce("a_label", "a").alias("a"), F.coalesce("b_label", "b").alias("b"))
    more = connected_components(links).select(F.col("node").alias("label"), F.col("label").alias("top"))
    alone = more.join(labels.select(F.col("node").alias("label")), "label", "left_anti")
    return labels.join(more, "label", "left").select("node", F.coalesce("top", "label").alias("label")).union(alone)
