"""Token counts by merging many symbol sequences at once.

The vocabulary is a byte-pair model file of the sentencepiece library. Texts
are cut between any two ASCII characters that stand side by side in no symbol
of the vocabulary, as no merge can reach across; each distinct piece is merged
once. Pieces are cut further wherever two characters stand side by side in no
symbol, which leaves short sequences in any script. All of them lie one after
another in one ragged numpy array. Each round finds the lowest-rank pair of
every sequence and merges it, in all sequences at the same time, until none has
a pair left; the surviving symbols are counted.

A sequence of more than `LONG` symbols would need as many rounds. There each
round merges every pair that is the lowest as far as a symbol can reach, since
no merge further away can change it, so the rounds do not grow with the length.
(They do in one rare case: thousands of letters that repeat one short pattern
without a space, if its merges depend on each other from left to right.)

Defined cases: null and empty texts have 0 tokens; characters outside the
vocabulary count one token per byte; texts that spell special tokens are
ordinary text; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.chunks import PieceMemory
from crashlens.llm.shared import id_and_text

LONG = 64
_NONE = np.iinfo(np.int32).max
MARK = "▁"


class MergeTable:
    """Which two neighbouring symbols merge into which, and the rank of that merge."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        skip = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        words = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not any(f(i) for f in skip)}
        scores = sorted({-model.get_score(i) for i in words.values()})
        ranks = {score: k for k, score in enumerate(scores)}
        self.symbols = words
        self.size = model.get_piece_size()
        merges = {}
        for word, i in words.items():
            for k in range(1, len(word)):
                left, right = words.get(word[:k]), words.get(word[k:])
                if left is not None and right is not None:
                    merges[left * self.size + right] = (ranks[-model.get_score(i)], i)
        keys = np.array(sorted(merges), dtype=np.int64)
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.ranks = np.array([merges[k][0] for k in keys.tolist()] + [_NONE], dtype=np.int32)
        self.merged = np.array([merges[k][1] for k in keys.tolist()] + [-1], dtype=np.int64)
        self.of_char = np.full(0x110000, -1, dtype=np.int64)
        for word, i in words.items():
            if len(word) == 1:
                self.of_char[ord(word)] = i
        beside = {ord(a) << 32 | ord(b) for word in words for a, b in zip(word, word[1:], strict=False)}
        self.beside = np.array([*sorted(beside), np.iinfo(np.int64).max], dtype=np.int64)
        self.reach = 2 * max(map(len, words), default=1)
        # Ranks whose merges never make a pair of the same or a lower rank possible.
        self.rising = np.bincount([ranks[-model.get_score(i)] for i in words.values()], minlength=len(ranks)) == 1
        for key, (rank, _) in merges.items():
            for part in divmod(key, self.size):
                of_part = ranks[-model.get_score(part)]
                self.rising[of_part] &= rank > of_part
        self.joined = np.ones((256, 256), dtype=bool)
        self.joined[:128, :128] = False
        for word in words:
            codes = [min(ord(c), 128) for c in word.replace(MARK, " ")]
            self.joined[codes[:-1], codes[1:]] = True

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark bytes that no symbol joins to the byte before."""
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = ~self.joined[data[:-1], data[1:]]
        return cut

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; symbols below 0 never merge."""
        key = left * self.size + right
        place = np.searchsorted(self.keys, key)
        hit = (self.keys[place] == key) & (left >= 0) & (right >= 0)
        return np.where(hit, self.ranks[place], _NONE), np.where(hit, self.merged[place], -1)

    def counts(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each piece."""
        codes = np.frombuffer("".join(pieces).replace(" ", MARK).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        symbol = self.of_char[codes]
        width = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        # Every symbol is one token, a character without a symbol one per byte; each merge takes one away.
        total = np.bincount(piece, weights=np.where(symbol < 0, width, 1), minlength=len(pieces)).astype(np.int64)
        apart = np.ones(len(codes), dtype=bool)
        pair = codes[:-1] << 32 | codes[1:]
        apart[1:] = (self.beside[np.searchsorted(self.beside, pair)] != pair) | (piece[1:] != piece[:-1])
        sequence = np.cumsum(apart) - 1
        lengths = np.bincount(sequence)
        for chosen, lowest in (((lengths > 1) & (lengths <= LONG), self._lowest_of_each), (lengths > LONG, self._lowest_in_reach)):
            inside = chosen[sequence]
            total -= self._merge(symbol[inside], sequence[inside], piece[inside], len(pieces), lowest)
        return total

    def _merge(self, symbol: np.ndarray, sequence: np.ndarray, piece: np.ndarray, pieces: int, lowest: Callable) -> np.ndarray:
        """Merge all sequences to the end; returns the number of merges in each piece."""
        done = np.zeros(pieces, dtype=np.int64)

        def pairs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            after = np.minimum(at + 1, len(symbol) - 1)
            rank, merged = self.look_up(symbol[at], symbol[after])
            return np.where((after > at) & (sequence[after] == sequence[at]), rank, _NONE), merged

        rank, merged = pairs(np.arange(len(symbol)))
        while len(symbol):
            best, stay = lowest(rank, sequence)
            if not len(best):
                break
            done += np.bincount(piece[best], minlength=pieces)
            symbol[best] = merged[best]
            stay[best + 1] = False
            moved = (np.cumsum(stay) - 1)[best]
            symbol, sequence, piece, rank, merged = (x[stay] for x in (symbol, sequence, piece, rank, merged))
            touched = np.concatenate([moved, moved[moved > 0] - 1])
            rank[touched], merged[touched] = pairs(touched)
        return done

    def _lowest_of_each(self, rank: np.ndarray, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first lowest-rank pair of every sequence, and which symbols belong to sequences that have one."""
        starts = np.flatnonzero(np.concatenate([[True], sequence[1:] != sequence[:-1]]))
        sizes = np.diff(np.append(starts, len(rank)))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        best = np.flatnonzero((rank == lowest) & (rank != _NONE))
        return best[np.diff(sequence[best], prepend=-1) != 0], lowest != _NONE

    def _lowest_in_reach(self, rank: np.ndarray, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs that go before any other within reach on either side, and which symbols belong to sequences that have one.

        Pairs of equal rank go from left to right. In a chain of them, where each
        shares a symbol with the next, that takes every other pair from the first on.
        """
        place = np.arange(len(rank))
        mergeable = rank != _NONE
        rising = self.rising[np.where(mergeable, rank, 0)]
        order = rank.astype(np.int64) * (len(rank) + 1) + np.where(rising, 0, place)
        lowest = np.concatenate([np.full(self.reach, np.iinfo(np.int64).max), order])
        seen, window = 1, 2 * self.reach + 1
        while seen < window:
            step = min(seen, window - seen)
            lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
            seen += step
        first = mergeable & (order == lowest[: len(rank)])
        chain = np.maximum.accumulate(np.where(np.diff(rank, prepend=-1) != 0, place, 0))
        held_up = np.maximum.accumulate(np.where(first, -1, place))
        best = np.flatnonzero(first & (held_up < chain) & ((place - chain) % 2 == 0))
        alive = np.zeros(sequence[-1] + 1, dtype=bool)
        alive[sequence[mergeable]] = True
        return best, alive[sequence]


_memories: dict[str, PieceMemory] = {}


def _memory(path: str) -> PieceMemory:
    if path not in _memories:
        table = MergeTable(path)
        # A piece's only "id" here is its number of tokens.
        _memories[path] = PieceMemory(lambda new: (table.counts(new).astype(np.int32), np.ones(len(new), np.int64)), table.cuts)
    return _memories[path]


def _count(path: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        memory = _memory(path)
        for batch in batches:
            text = batch.column("text")
            size = pc.binary_length(text).cast(pa.int64())
            # The vocabulary puts a space before every text that is not empty.
            spaced = pc.if_else(pc.equal(size, 0), "", pc.binary_join_element_wise("", text, " "))
            for first, counts, bounds in memory.texts(spaced):
                sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                tokens = sums[bounds[1:]] - sums[bounds[:-1]]
                rows = len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, rows), size.slice(first, rows), pa.array(tokens), pa.array(tokens > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return run


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """`(doc_id, n_bytes, n_tokens, over_limit)` per document; `over_limit` tells n_tokens > `limit`."""
    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_count(model, limit), f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
