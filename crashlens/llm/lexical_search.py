"""Rank documents for short queries by the words they share, with integer scores.

The score is a BM25 in whole numbers. Its length normaliser `m` is an integer
too, so many documents have the same one. The index groups documents by `m`:
within such a stratum a term's contribution depends on its frequency alone and
is worked out once for each frequency that occurs. From the largest contribution
of every term follows a bound for any query on a whole stratum. Strata are
visited from the highest bound down, and only by queries whose bound reaches the
scores they have found so far.

1. One pass over the documents counts terms and keeps, per document, how often
   each term of the queries occurs.
2. These rows are dealt out by `m`, large strata over several tasks.
3. Every task returns its best documents for each query; Spark ranks them.

Queries are taken in blocks of about `ITEMS_AT_ONCE`, one pass over the documents each,
so what the tasks receive stays bounded.

A term is a run of digits, letters A to Z in either case (taken as lower case)
and characters beyond ASCII. Terms are told apart by 64-bit hashes. Defined
cases: null and empty texts have no terms and match nothing; rows that repeat a
`doc_id` or `item_id` are documents or queries of their own; null ids come last
among equal scores; empty tables give no rows; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.shared import id_and_text, stored
from crashlens.llm.words import Slice, column_bytes, slices

ITEMS_AT_ONCE = 1000
CELLS = 1 << 22

#: Bytes outside terms become spaces.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def term_slices(texts: pa.Array) -> Iterator[Slice]:
    """The terms of a string column, as arrays."""
    data, offsets = column_bytes(texts)
    spaced = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_TERM_BYTES[data]))
    return slices(spaced)


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the values from bounds[i] to bounds[i + 1]."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
    return column.cast(pa.binary())


def _numbers(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in term_slices(batch.column("text")):
            ids = batch.column("item_id").slice(part.first, part.texts)
            yield pa.RecordBatch.from_arrays([ids, _binary(part.hash, part.word_bounds)], ["item_id", "terms"])


def _index_documents(vocabulary: np.ndarray):
    """Length of each document, and the query terms in it with their frequencies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in term_slices(batch.column("text")):
                place = np.minimum(np.searchsorted(vocabulary, part.hash), len(vocabulary) - 1)
                known = vocabulary[place] == part.hash
                pairs, often = np.unique(part.text[known] * len(vocabulary) + place[known], return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(part.texts + 1) * len(vocabulary))
                columns = [
                    batch.column("doc_id").slice(part.first, part.texts),
                    pa.array(np.diff(part.word_bounds)),
                    _binary((pairs % len(vocabulary)).astype("<i4"), bounds),
                    _binary(often.astype("<i4"), bounds),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "often"])

    return run


def _holders(size: int):
    """How many documents of a task hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column("terms"), "<i4"), minlength=size)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "holders"])

    return run


class _Queries:
    """Terms of some queries, and the best scores found for them so far."""

    def __init__(self, item: np.ndarray, term: np.ndarray, often: np.ndarray, items: int, top: int):
        self.item, self.term, self.often, self.items, self.top = item, term, often, items, top
        self.least = np.ones(items, dtype=np.int64)  # a document must reach this score

    def bounds(self, most: np.ndarray) -> np.ndarray:
        """Highest score that each query could get where `most` is the largest contribution of each term."""
        total = np.zeros(self.items, dtype=np.int64)
        np.add.at(total, self.item, self.often * most[self.term])
        return total

    def scores(self, wanted: np.ndarray, term: np.ndarray, doc: np.ndarray, value: np.ndarray, docs: int, exact: type) -> np.ndarray:
        """Scores of `docs` documents for the wanted queries, from the contribution of each term to each document."""
        row = np.full(self.items, -1)
        row[wanted] = np.arange(len(wanted))
        of_wanted = row[self.item] >= 0
        present, column = np.unique(self.term[of_wanted], return_inverse=True)
        counts = np.zeros((len(wanted), len(present)), dtype=exact)
        counts[row[self.item[of_wanted]], column] = self.often[of_wanted]
        place = np.minimum(np.searchsorted(present, term), len(present) - 1)
        used = present[place] == term
        values = np.zeros((len(present), docs), dtype=exact)
        values[place[used], doc[used]] = value[used]
        return (counts @ values).astype(np.int64)

    def best(self, found: list[np.ndarray]) -> np.ndarray:
        """The first `top` of (query, score, document) per query; raises the scores to reach."""
        rows = np.concatenate(found, axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = place == self.top - 1
        self.least[rows[0, last]] = np.maximum(self.least[rows[0, last]], rows[1, last])
        return rows[:, place < self.top]


def _search(item_ids: pa.Array, item: np.ndarray, term: np.ndarray, often: np.ndarray, weights: np.ndarray, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _Queries(item, term, often, len(item_ids), top)
        for batch in batches:
            # Documents in order of their ids, so that their numbers break ties.
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            lengths = pc.binary_length(batch.column("terms")).to_numpy() // 4
            first = np.append(0, np.cumsum(lengths))
            terms, counts = _numbers(batch.column("terms"), "<i4"), _numbers(batch.column("often"), "<i4").astype(np.int64)
            norm = batch.column("norm").to_numpy()
            strata = []
            for m in np.unique(norm):
                docs = np.flatnonzero(norm == m)
                post = np.repeat(first[docs] - np.append(0, np.cumsum(lengths[docs])[:-1]), lengths[docs]) + np.arange(lengths[docs].sum())
                frequency, which = np.unique(counts[post], return_inverse=True)
                impact = 1_000_000_000 * frequency // (1000 * frequency + 12 * m)
                value = weights[terms[post]] * impact[which]
                most = np.zeros(len(weights), dtype=np.int64)
                np.maximum.at(most, terms[post], value)
                strata.append((queries.bounds(most), docs, terms[post], np.repeat(np.arange(len(docs)), lengths[docs]), value))
            kept = np.zeros((3, 0), dtype=np.int64)
            for bounds, docs, post_term, post_doc, value in sorted(strata, key=lambda s: -int(s[0].max())):
                exact = np.float64 if bounds.max() < 1 << 53 else np.int64  # both give whole numbers, floats faster
                step = max(1, CELLS // len(weights))
                for start in range(0, len(docs), step):
                    wanted = np.flatnonzero(bounds >= queries.least)
                    if len(wanted) == 0:
                        break
                    a, b = np.searchsorted(post_doc, [start, start + step])
                    size = min(step, len(docs) - start)
                    scores = queries.scores(wanted, post_term[a:b], post_doc[a:b] - start, value[a:b], size, exact)
                    row, doc = np.nonzero(scores >= queries.least[wanted][:, None])
                    kept = queries.best([kept, np.stack([wanted[row], scores[row, doc], docs[doc + start]])])
            columns = [pa.array(kept[0]), item_ids.take(pa.array(kept[0])), batch.column("doc_id").take(pa.array(kept[2])), pa.array(kept[1])]
            yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, items: pa.Table, item_kind: str, top: int) -> DataFrame | None:
    """The best documents for the queries of one block."""
    hashes = _numbers(items["terms"].combine_chunks(), "<u8")
    if len(hashes) == 0:
        return None
    vocabulary, place = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(items)), pc.binary_length(items["terms"]).to_numpy() // 8)
    pairs, often = np.unique(owner * len(vocabulary) + place, return_counts=True)

    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    index = stored(docs.mapInArrow(_index_documents(vocabulary), f"doc_id {doc_kind}, length bigint, terms binary, often binary"), "term-index")
    total = index.where("length > 0").agg(F.count("*").alias("docs"), F.sum("length").alias("terms")).first()
    if not total.docs:
        return None
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    counted = index.select("terms").mapInArrow(_holders(len(vocabulary)), "term bigint, holders bigint")
    for row in counted.groupBy("term").agg(F.sum("holders").alias("holders")).collect():  # at most the terms of the block
        holders[row.term] = row.holders
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)

    norm = F.expr(f"75 + (25 * length * {total.docs}L) div {total.terms}L").alias("norm")
    strata = index.where("length(terms) > 0").select("doc_id", norm, "terms", "often").repartitionByRange("norm", "doc_id")
    search = _search(items["item_id"].combine_chunks(), pairs // len(vocabulary), pairs % len(vocabulary), often, weights, top)
    found = strata.mapInArrow(search, f"item bigint, item_id {item_kind}, doc_id {doc_kind}, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """`(item_id, rank, doc_id, score)`: the `top` documents with the highest scores above 0 for each row of `items`.

    `items` has `item_id` and `text`. Ranks start at 1; equal scores are in the order of `doc_id`.
    """
    spark, docs = docs.sparkSession, id_and_text(docs)
    named = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    item_kind, doc_kind = named.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    terms = stored(named.mapInArrow(_item_terms, f"item_id {item_kind}, terms binary"), "query-terms")
    blocks = -(-terms.count() // ITEMS_AT_ONCE)
    result = spark.createDataFrame([], f"item_id {item_kind}, rank int, doc_id {doc_kind}, score bigint")
    for block in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block).toArrow()
        found = _search_block(docs, part, item_kind, top)
        result = result if found is None else result.union(found)
    return result
