"""Passages that repeat across documents, exactly or with small changes.

1. Seeds. Runs of 5 words are seeds if their hash is low, whatever stands around
   them, so a passage keeps most of its seeds when words in it change. The
   smallest hash of every 12 neighbouring runs is a seed too, so any 16 words
   that two documents share hold a common one.
2. Matches. The places that have a seed are put in order of the words that
   follow, and neighbours in this order are matched. Of all places, a neighbour
   has the most following words in common, so holders of a whole passage meet
   however many excerpts of it there are, and a passage that thousands of
   documents share gives a few matches per document.
3. Chains. The matches of two documents are chained in order: a chain grows by
   matches that follow in both texts, and gaps between them cost. A Fenwick tree
   over places in the second text finds the best predecessor of each match.
4. Alignment. The words of both sides are fetched and each chain is extended
   past changed, added and missing words for as long as enough words agree; the
   passage is kept if it is long enough and enough of its words agree.
5. The rest. In texts full of common phrases, holders of other texts can lie
   between two that share a passage. So each place that is in no passage yet is
   compared with all places of its seed, and those that may align are aligned.
6. Passages. Matches of a document that overlap are one passage, whoever shares
   it, so a text with thousands of near copies gives one row.

Defined cases: null, empty and short texts have no seeds; a text that repeats
itself is no match; rows that repeat a `doc_id` are taken as one document with
either text; words are compared with A-Z lower-cased, seeds by 64-bit and single words by 32-bit
hashes; other columns are ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.shared import id_and_text, stored
from crashlens.llm.words import mix, slices

RUN = 5
WINDOW = 12
#: One in so many runs is a seed by its hash alone.
EVERY = 4
GAP_COST = 0.05
#: Numbers of following words by which places with the same seed are ordered.
AHEAD = (8, 16, 24, 32, 40, 48, 56, 64)
#: How far an extension may shift one text against the other, and how many words it may lack before it ends.
BAND = 4
LACK = 5.0
#: So many places of one seed are compared with as many others at a time.
BLOCK = 4000


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salts = mix(np.arange(1, RUN + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part in slices(batch.column("text")):
            runs = len(part.hash) - RUN + 1
            if runs < 1:
                continue
            code = mix(sum((part.hash[i : i + runs] * salts[i] for i in range(RUN)), np.zeros(runs, np.uint64)))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(code, dtype=np.uint64)])
            whole = part.text[:runs] == part.text[RUN - 1 :]
            code[~whole] = np.iinfo(np.uint64).max
            seed = code < np.uint64((1 << 64) // EVERY)
            if runs >= WINDOW:
                lowest = np.lib.stride_tricks.sliding_window_view(code, WINDOW).argmin(axis=1) + np.arange(runs - WINDOW + 1)
                seed[lowest] = True
            # One word over and over gives equal runs; the first of them will do.
            inner = np.zeros(runs, dtype=bool)
            inner[1:] |= code[1:] == code[:-1]
            opening = np.zeros(runs, dtype=bool)
            opening[:-1] = inner[1:] & ~inner[:-1]
            at = np.flatnonzero((seed & ~inner | opening) & whole)
            text = part.text[at]
            bounds = part.word_bounds
            # One byte per length: the numbers of two places agree in front as far as their texts go on alike.
            ahead = np.zeros(len(at), np.uint64)
            for words in AHEAD:
                stop = np.minimum(at + words, bounds[text + 1]) - RUN + 1
                ahead = ahead << np.uint64(8) | mix(sums[stop] - sums[at]) >> np.uint64(56)
            ids = batch.column("doc_id").slice(part.first, part.texts).take(pa.array(text))
            place = pa.array((at - bounds[text]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(code[at].view(np.int64)), pa.array(ahead.view(np.int64)), ids, place], ["seed", "ahead", "doc_id", "place"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each place with the nearest one before it that has the same seed in another document.

    If a document has a seed several times in a row, its places are matched with the one after them too.
    Places at either end of a task are given with themselves, as their neighbours may be in another task.
    """
    opening = True
    kept, done = None, 0  # the last two stretches of one seed and document, and how many of their rows were matched
    for batch in itertools.chain(batches, [None]):
        if batch is None and kept is None:
            return
        table = pa.Table.from_batches([b for b in (kept, batch) if b is not None]).combine_chunks()
        rows = table.num_rows
        if not rows:
            continue
        seed, ids = table["seed"].to_numpy(), table["doc_id"].combine_chunks()
        new = np.ones(rows, dtype=bool)
        new[1:] = (seed[1:] != seed[:-1]) | pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
        first = np.flatnonzero(new)
        # What follows the last stretch is not known yet.
        stop = rows if batch is None else int(first[-1])
        row = np.arange(done, stop)
        stretch = np.cumsum(new)[done:stop] - 1
        before, after = first[stretch] - 1, np.append(first, rows)[stretch + 1]
        back = (before >= 0) & (seed[before] == seed[row])
        on = (after < rows) & (after > row + 1)
        on[on] = seed[after[on]] == seed[row[on]]
        edge = row[(stretch == 0) & opening | (stretch == len(first) - 1) & (batch is None)]
        here, there = np.concatenate([row[back], row[on], edge]), np.concatenate([before[back], after[on], edge])
        if len(here):
            pair = [table[c].combine_chunks().take(pa.array(x)) for x in (here, there) for c in ("doc_id", "place")]
            yield pa.RecordBatch.from_arrays([pa.array(seed[here]), *pair], ["seed", "doc_id", "place", "other_id", "other_place"])
        start = int(first[-2]) if len(first) > 1 else 0
        kept, done, opening = table.slice(start).to_batches()[0], stop - start, opening and start == 0


def _around(least: int):
    """The words around each asked-for place, as 16-bit hashes; 0 stands for none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column("asked")
            counts = pc.list_value_length(asked).to_numpy()
            owner, ends = np.repeat(np.arange(len(counts)), counts), np.concatenate([[0], np.cumsum(counts)])
            seed, place, outside = asked.flatten().flatten()
            for part in slices(batch.column("text")):
                bounds, short = part.word_bounds, (part.hash >> np.uint64(48)).astype(np.uint16) | np.uint16(2)
                stop = ends[part.first + part.texts]
                for start in range(ends[part.first], stop, 4096):
                    size = min(4096, stop - start)
                    text = owner[start : start + size] - part.first
                    word = (bounds[text] + place.slice(start, size).to_numpy())[:, None] + np.arange(-least, RUN + least)
                    inside = (word >= bounds[text][:, None]) & (word < bounds[text + 1][:, None])
                    words = np.where(inside, short[np.clip(word, 0, len(short) - 1)], np.uint16(0))
                    data = pa.Array.from_buffers(pa.binary(words.shape[1] * 2), size, [None, pa.py_buffer(words.tobytes())]).cast(pa.binary())
                    ids = batch.column("doc_id").take(pa.array(owner[start : start + size]))
                    yield pa.RecordBatch.from_arrays([seed.slice(start, size), ids, place.slice(start, size), outside.slice(start, size), data], ["seed", "doc_id", "place", "outside", "words"])

    return run


def may_align(words: np.ndarray, others: np.ndarray, least: int, alike: float) -> np.ndarray:
    """Columns of `others` that may share a passage with `words` around the seed in the middle of both.

    Each word counts that the other text has up to `BAND` places away, as an
    alignment shifts the texts no further. So no pair is lost that would align.
    `others` has a text per column, with `BAND` empty places more at either end.
    """
    hits = np.zeros((len(words), others.shape[1]), dtype=bool)
    for shift in range(2 * BAND + 1):
        hits |= others[shift : shift + len(words)] == words[:, None]
    columns = np.flatnonzero(np.add.reduce(hits.view(np.uint8), axis=0, dtype=np.uint16) >= alike * least)
    if len(columns):
        sums = np.zeros((len(words) + 1, len(columns)), np.float32)
        np.cumsum(hits[:, columns] - np.float32(alike), axis=0, out=sums[1:])
        best = np.maximum.accumulate(sums[::-1], axis=0)[::-1]
        start = np.arange(least + 1)
        end = np.maximum(start + least - 2 * BAND, least + RUN)
        columns = columns[(best[end] - sums[start] > -1e-3).any(axis=0)]
    return columns


def _compared(least: int, alike: float):
    """Match every place of `mine` with all of `theirs` that may share a passage with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = RUN + 2 * least
        for whole in batches:
            for row in range(whole.num_rows):
                (ids, place, words), (other_ids, other_place, others) = (whole.column(c).slice(row, 1).flatten().flatten() for c in ("mine", "theirs"))
                a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, width) for x in (words, others))
                a, b = np.where(a == 0, np.uint16(1), a), np.ascontiguousarray(np.pad(b.T, ((BAND, BAND), (0, 0))))
                found = [may_align(x, b, least, alike) for x in a]
                here, there = pa.array(np.repeat(np.arange(len(a)), [len(x) for x in found])), pa.array(np.concatenate(found))
                pair = pa.RecordBatch.from_arrays([ids.take(here), place.take(here), other_ids.take(there), other_place.take(there)], ["doc_id", "place", "other_id", "other_place"])
                pair = pair.filter(pc.not_equal(pair.column("doc_id"), pair.column("other_id")))
                if pair.num_rows:
                    yield pair

    return run


def stretches(a: np.ndarray, b: np.ndarray, most_gap: int) -> Iterator[tuple[list[int], list[int]]]:
    """Matches that are close enough for a chain: alike in shift between the texts, without a long gap."""
    order = np.argsort(b - a, kind="stable")
    shift = np.zeros(len(a), dtype=int)
    shift[order[1:]] = np.cumsum(np.diff((b - a)[order]) > most_gap)
    order = np.lexsort((b, a, shift))
    a, b, shift = a[order], b[order], shift[order]
    cuts = np.flatnonzero((np.diff(shift) != 0) | (np.diff(a) > most_gap)) + 1
    for x, y in zip(np.split(a, cuts), np.split(b, cuts), strict=True):
        yield x.tolist(), y.tolist()


def chains(here: list[int], there: list[int], most_gap: int) -> list[tuple[int, int, int, int]]:
    """Chain matches `(here[i], there[i])`; returns first and last place of each chain in both texts.

    A match scores `RUN`; each word between two matches costs `GAP_COST`. The
    chains with the best scores are taken first and share no match.
    """
    order = sorted(range(len(here)), key=lambda i: (here[i], there[i]))
    ranks = {p: k + 1 for k, p in enumerate(sorted(set(there)))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(ranks) + 1)
    score, previous = [0.0] * len(here), [-1] * len(here)
    same: list[int] = []  # matches at the same place here must not follow each other
    for n, i in enumerate(order):
        k, best = ranks[there[i]] - 1, (-1e18, -1)
        while k > 0:
            best = max(best, tree[k])
            k &= k - 1
        gap = best[0] - GAP_COST * (here[i] + there[i])
        near = best[1] >= 0 and max(here[i] - here[best[1]], there[i] - there[best[1]]) <= most_gap
        score[i] = RUN + (gap if near and gap > 0 else 0.0)
        previous[i] = best[1] if near and gap > 0 else -1
        same.append(i)
        if n + 1 == len(order) or here[order[n + 1]] != here[i]:
            for j in same:
                k, value = ranks[there[j]], (score[j] + GAP_COST * (here[j] + there[j]), j)
                while k <= len(ranks):
                    tree[k] = max(tree[k], value)
                    k += k & -k
            same = []
    used, out = set(), []
    for last in sorted(range(len(here)), key=lambda i: -score[i]):
        if last in used:
            continue
        first = last
        used.add(last)
        while previous[first] >= 0 and previous[first] not in used:
            first = previous[first]
            used.add(first)
        out.append((here[first], here[last], there[first], there[last]))
    return out


def _chained(most_gap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans = [], []
            a, b = (x.to_numpy() for x in batch.column("matches").flatten().flatten())
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("matches")).to_numpy())])
            for row, (low, high) in enumerate(itertools.pairwise(bounds.tolist())):
                if high == low + 1:
                    rows.append(row)
                    spans.append((a[low], a[low], b[low], b[low]))
                    continue
                for here, there in stretches(a[low:high], b[low:high], most_gap):
                    for span in chains(here, there, most_gap):
                        rows.append(row)
                        spans.append(span)
            if rows:
                take = pa.array(rows)
                columns = [pa.array(c, pa.int32()) for c in zip(*spans, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(take), batch.column("other_id").take(take), *columns],
                    ["doc_id", "other_id", "first", "last", "other_first", "other_last"],
                )

    return run


def _cut(margin: int):
    """The word hashes of each asked-for stretch of a text, with a margin on both sides."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column("asked")
            counts = pc.list_value_length(asked).to_numpy()
            owner, ends = np.repeat(np.arange(len(counts)), counts), np.concatenate([[0], np.cumsum(counts)])
            span, side, first, last = (x.to_numpy() for x in asked.flatten().flatten())
            for part in slices(batch.column("text")):
                bounds = part.word_bounds
                stop = ends[part.first + part.texts]
                for start in range(ends[part.first], stop, 4096):
                    these = slice(start, min(start + 4096, stop))
                    text = owner[these] - part.first
                    size = bounds[text + 1] - bounds[text]
                    low = np.clip(first[these] - margin, 0, size)
                    length = np.maximum(np.minimum(last[these] + RUN + margin, size) - low, 0)
                    offsets = np.concatenate([[0], np.cumsum(length)])
                    word = np.arange(offsets[-1]) + np.repeat(bounds[text] + low - offsets[:-1], length)
                    words = (part.hash[word] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(span[these]), pa.array(side[these]), pa.array(low.astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(words))],
                        ["span", "side", "low", "words"],
                    )

    return run


def extend(a: np.ndarray, b: np.ndarray, alike: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How far each row of `a` and `b` runs on alike from its start: words of `a`, words of `b`, and words that agree.

    Goes by the number of changed, added and missing words: for each, how far
    every shift between the texts gets. The longest stretch counts that ends in
    words that agree and of which `alike` agree.
    """
    rows, width = a.shape
    shifts = np.arange(-BAND, BAND + 1)
    at = np.arange(rows)[:, None]
    padded = np.zeros((rows, width + 2 * BAND), b.dtype)
    padded[:, BAND : BAND + width] = b
    # For each shift and word of `a`, the next word that differs.
    differs = np.full((rows, len(shifts), width + 1), width, np.int16)
    for k in range(len(shifts)):
        differs[:, k, :width] = np.where((a == padded[:, k : k + width]) & (a != 0), width, np.arange(width))
    differs = np.minimum.accumulate(differs[:, :, ::-1], axis=2)[:, :, ::-1]
    none = -1 - width
    reach, same = np.full((rows, len(shifts)), none), np.zeros((rows, len(shifts)), int)
    reach[:, BAND] = 0
    best = np.zeros((3, rows), int)
    for _ in range(width):
        slid = np.where(reach >= 0, differs[at, np.arange(len(shifts)), np.clip(reach, 0, width)], reach)
        same, moved, reach = same + slid - reach, slid > reach, slid
        length = np.maximum(reach, reach + shifts)
        good = np.where(moved & (same >= alike * length), length, 0)
        k = good.argmax(axis=1)
        longer = good[at[:, 0], k] > best[:2].max(axis=0)
        found = np.stack([reach[at[:, 0], k], reach[at[:, 0], k] + shifts[k], same[at[:, 0], k]])
        best[:, longer] = found[:, longer]
        lost = (reach < 0) | (reach >= width) | (alike * length - same > LACK)
        if lost.all():
            break
        reach = np.where(lost, none, reach)
        # A changed word, one missing in `b`, one added in `b`.
        edge = np.full((rows, 1), none)
        ways = np.stack([reach + 1, np.hstack([reach[:, 1:], edge]) + 1, np.hstack([edge, reach[:, :-1]])])
        counts = np.stack([same, np.hstack([same[:, 1:], edge]), np.hstack([edge, same[:, :-1]])])
        way = ways.argmax(axis=0)[None]
        reach, same = np.take_along_axis(ways, way, 0)[0], np.take_along_axis(counts, way, 0)[0]
        reach[reach < 0] = none
    return best[0], best[1], best[2]


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Words of `a` that agree with `b` along the diagonals between their starts and their ends."""
    agree = np.zeros(len(a), dtype=bool)
    for shift in range(min(0, len(b) - len(a)), max(0, len(b) - len(a)) + 1):
        low, high = max(0, -shift), min(len(a), len(b) - shift)
        if high > low:
            agree[low:high] |= a[low:high] == b[low + shift : high + shift]
    return int(agree.sum())


def _aligned(least: int, alike: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                lists = [batch.column(c) for c in ("words", "other_words")]
                words = [np.split(x.values.to_numpy().view(np.uint32), x.offsets.to_numpy())[1:-1] for x in lists]
                columns = {c: batch.column(c).to_pylist() for c in ("first", "last", "other_first", "other_last", "low", "other_low")}
                cores = []  # row, start and end in both texts, words that agree
                for row, (a, b, first, last, other_first, other_last, low, other) in enumerate(zip(*words, *columns.values(), strict=True)):
                    i, k, j, m = first - low, last - low + RUN, other_first - other, other_last - other + RUN
                    agree = agreeing(a[i:k], b[j:m])
                    if agree >= alike * max(k - i, m - j):
                        cores.append((row, i, k, j, m, agree))
                    else:  # The texts differ too much in between: both ends stand for themselves.
                        cores += [(row, i, i + RUN, j, j + RUN, RUN), (row, k - RUN, k, m - RUN, m, RUN)]
                sides = np.zeros((4, len(cores), least), np.uint32)
                for n, (row, i, k, j, m, _) in enumerate(cores):
                    a, b = words[0][row], words[1][row]
                    for side, part in zip(sides, (a[max(0, i - least) : i][::-1], b[max(0, j - least) : j][::-1], a[k : k + least], b[m : m + least]), strict=True):
                        side[n, : len(part)] = part
                row, i, k, j, m, agree = np.array(cores).T
                back, on = extend(sides[0], sides[1], alike), extend(sides[2], sides[3], alike)
                i, j, k, m, agree = i - back[0], j - back[1], k + on[0], m + on[1], agree + back[2] + on[2]
                longest = np.maximum(k - i, m - j)
                good = (k - i >= least) & (agree >= alike * longest)
                if good.any():
                    take = pa.array(row[good])
                    low, other = (np.array(columns[c])[row] for c in ("low", "other_low"))
                    numbers = [pa.array(x[good].astype(np.int32)) for x in (low + i, low + k, other + j, other + m)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(take), batch.column("other_id").take(take), *numbers, pa.array((agree / longest)[good])],
                        ["doc_id", "other_id", "start", "end", "other_start", "other_end", "similarity"],
                    )

    return run


def shared_passages(docs: DataFrame, least: int = 50, alike: float = 0.8, most_gap: int = 60) -> DataFrame:
    """`(doc_id, start, end, matches, other_id, other_start, other_end, similarity)`, one row per document and passage.

    `start` and `end` count words of `doc_id`. `matches` says how many stretches of
    other documents were aligned with parts of the passage; the longest is given
    with its place in `other_id`. Stretches of `least` words or more count if
    `alike` of their words agree.
    """
    return _passages(_matches(docs, least, alike, most_gap))


def _passages(found: DataFrame) -> DataFrame:
    sides = ("doc_id", "start", "end"), ("other_id", "other_start", "other_end")
    ways = [F.struct(*[F.col(c).alias(n) for c, n in zip(x + y, sides[0] + sides[1], strict=True)], "similarity") for x, y in (sides, sides[::-1])]
    both = found.select(F.inline(F.array(*ways)))
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    both = both.withColumn("opens", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
    both = both.withColumn("passage", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    longest = F.max(F.struct((F.col("end") - F.col("start")).alias("length"), "similarity", "other_id", "other_start", "other_end")).alias("best")
    passages = both.groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("matches"), longest)
    return passages.select("doc_id", "start", "end", "matches", "best.other_id", "best.other_start", "best.other_end", "best.similarity")


def _matches(docs: DataFrame, least: int, alike: float, most_gap: int) -> DataFrame:
    """`(doc_id, other_id, start, end, other_start, other_end, similarity)`: aligned stretches of two documents."""
    docs = id_and_text(docs).where("doc_id is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    seeds = docs.mapInArrow(_seeds, f"seed bigint, ahead bigint, doc_id {kind}, place int")
    # A seed that very many documents have is dealt out over several tasks.
    in_order = seeds.repartitionByRange("seed", "ahead", "doc_id").sortWithinPartitions("seed", "ahead", "doc_id", "place")
    near = stored(in_order.mapInArrow(_neighbours, f"seed bigint, doc_id {kind}, place int, other_id {kind}, other_place int"), "near")
    found = stored(_align(docs, near.where("doc_id != other_id"), least, alike, most_gap), "found")
    others = stored(_others(docs, near, found, least, alike), "others")
    return found.union(_align(docs, others, least, alike, most_gap))


def _others(docs: DataFrame, near: DataFrame, found: DataFrame, least: int, alike: float) -> DataFrame:
    """Compare each place that is in no passage yet with all places of its seed."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    ends = F.array(F.struct("doc_id", "place"), F.struct(F.col("other_id").alias("doc_id"), F.col("other_place").alias("place")))
    places = near.select("seed", F.inline(ends)).distinct()
    known = _passages(found).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("passages"))
    inside = F.expr(f"exists(passages, x -> x.start <= place AND x.end >= place + {RUN})")
    places = places.join(known, "doc_id", "left").select("seed", "doc_id", "place", (~F.coalesce(inside, F.lit(False))).alias("outside"))
    places = stored(places, "places")
    sizes = places.groupBy("seed").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.max("outside").alias("any")).where("any").drop("any")
    sizes = stored(sizes, "sizes")
    asked = places.join(sizes, "seed", "left_semi").groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("seed", "place", "outside")).alias("asked"))
    texts = docs.join(stored(asked, "asked"), F.col("doc_id") == F.col("id")).select("doc_id", "text", "asked")
    around = texts.mapInArrow(_around(least), f"seed bigint, doc_id {kind}, place int, outside boolean, words binary")
    # Blocks of places are compared in pairs, so a seed that very many documents have is no task of its own.
    around = around.join(sizes, "seed").withColumn("block", F.pmod(F.hash("doc_id", "place"), "blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    held = F.struct("doc_id", "place", "words").alias("x")
    mine = around.where("outside").select("seed", F.col("block").alias("a"), every.alias("b"), F.lit(True).alias("own"), held)
    theirs = around.select("seed", every.alias("a"), F.col("block").alias("b"), F.lit(False).alias("own"), held)
    pairs = mine.union(theirs).groupBy("seed", "a", "b").agg(F.collect_list(F.when(F.col("own"), F.col("x"))).alias("mine"), F.collect_list(F.when(~F.col("own"), F.col("x"))).alias("theirs"))
    pairs = pairs.where("size(mine) > 0 AND size(theirs) > 0").select("mine", "theirs")
    return pairs.mapInArrow(_compared(least, alike), f"doc_id {kind}, place int, other_id {kind}, other_place int")


def _align(docs: DataFrame, met: DataFrame, least: int, alike: float, most_gap: int) -> DataFrame:
    """Chain the matched places of each two documents and align the texts around them."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    ends = [F.struct(F.col(i).alias("id"), F.col(p).alias("place")) for i, p in (("doc_id", "place"), ("other_id", "other_place"))]
    met = met.select(F.greatest(*ends).alias("d"), F.least(*ends).alias("o")).groupBy(F.col("d.id").alias("doc_id"), F.col("o.id").alias("other_id"))
    met = met.agg(F.collect_set(F.struct(F.col("d.place").alias("place"), F.col("o.place").alias("other_place"))).alias("matches"))
    schema = f"doc_id {kind}, other_id {kind}, first int, last int, other_first int, other_last int"
    spans = met.mapInArrow(_chained(most_gap), schema)
    spans = stored(spans.withColumn("span", F.monotonically_increasing_id()), "spans")

    ask = lambda who, first, last, side: spans.select(F.col(who).alias("id"), F.struct("span", F.lit(side).alias("side"), F.col(first).alias("first"), F.col(last).alias("last")).alias("x"))
    asked = ask("doc_id", "first", "last", 0).union(ask("other_id", "other_first", "other_last", 1))
    asked = stored(asked.groupBy("id").agg(F.collect_list("x").alias("asked")), "asked")
    pieces = docs.join(asked, F.col("doc_id") == F.col("id")).select("text", "asked").mapInArrow(_cut(least), "span bigint, side int, low int, words array<int>")
    held = lambda side: F.first(F.when(F.col("side") == side, F.struct("low", "words")), ignorenulls=True)
    both = pieces.groupBy("span").agg(held(0).alias("one"), held(1).alias("two")).where("one is not null and two is not null")
    both = both.select("span", "one.low", "one.words", F.col("two.low").alias("other_low"), F.col("two.words").alias("other_words"))
    result = f"doc_id {kind}, other_id {kind}, start int, end int, other_start int, other_end int, similarity double"
    aligned = spans.join(both, "span").mapInArrow(_aligned(least, alike), result)
    # Chains that lie in one passage extend to the same one, or nearly so: of those the longest stays.
    earlier = Window.partitionBy("doc_id", "other_id").orderBy("start", F.desc("end"), "other_start", F.desc("other_end")).rowsBetween(-16, -1)
    found = aligned.withColumn("earlier", F.collect_list(F.struct("end", "other_start", "other_end")).over(earlier))
    covered = F.expr(f"exists(earlier, x -> x.end >= end AND x.other_start <= other_start + {BAND} AND x.other_end >= other_end - {BAND})")
    return found.where(~covered).drop("earlier")
