"""Cut texts at spaces and work each distinct piece out once.

A tokenizer that never joins text across the cut gives the same tokens for the
pieces as for the whole text. Words repeat, so most pieces have been seen
before; a memory per Python worker keeps what they gave. It is emptied when it
holds `MOST_PIECES`, which bounds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa

from crashlens.llm.words import SLICE_BYTES, column_bytes

MOST_PIECES = 1_000_000
AT_ONCE = 4096


#: Punctuation that never belongs to the letters before it. The bar is left out, as special tokens hold it.
_MARKS = np.zeros(256, dtype=bool)
_MARKS[list(b"!\"#$%&()*+,-./:;=?@[]_{}")] = True


def at_token_bounds(data: np.ndarray) -> np.ndarray:
    """Mark places where the split patterns of byte-pair tokenizers always put a boundary.

    That is before a space that starts a word (of a run of white space only the
    last blank can belong to the word that follows) and between a letter and
    punctuation.
    """
    visible = (data > 0x20) & (data < 0x7F)
    letter = visible & (((data | 0x20) >= 97) & ((data | 0x20) <= 122))
    cut = np.zeros(len(data), dtype=bool)
    cut[1:-1] = (data[1:-1] == 0x20) & (visible[2:] | (visible[:-2] & (data[2:] >= 0x80)))
    cut[1:] |= letter[:-1] & _MARKS[data[1:]]
    return cut


class PieceMemory:
    """Token ids of each distinct piece of text.

    `encode` gives the ids of a list of new pieces and how many each has;
    `cuts` marks the bytes that start a new piece.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], cuts: Callable[[np.ndarray], np.ndarray]):
        self.encode, self.cuts = encode, cuts
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where the memory holds each of some distinct pieces; new ones are added."""
        if len(self.known) + len(pieces) > MOST_PIECES:
            self.clear()
        places = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        unseen = np.flatnonzero(places < 0)
        if len(unseen):
            new = [pieces[i] for i in unseen.tolist()]
            given = [self.encode(new[i : i + AT_ONCE]) for i in range(0, len(new), AT_ONCE)]
            joined, counts = (np.concatenate(x) for x in zip(*given, strict=True))
            used = int(self.ends[-1])
            if used + len(joined) > len(self.ids):
                self.ids = np.concatenate([self.ids[:used], np.zeros(used + 2 * len(joined), np.int32)])
            self.ids[used : used + len(joined)] = joined
            places[unseen] = len(self.known) + np.arange(len(new))
            self.known.update(zip(new, places[unseen].tolist(), strict=True))
            self.ends = np.concatenate([self.ends, used + np.cumsum(counts)])
        return places

    def texts(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per slice of the column: its first row, all token ids, and where each text's ids start and end."""
        if len(column) == 0:
            return
        data, offsets = column_bytes(column)
        row = 0
        while row < len(column):
            stop = int(np.searchsorted(offsets, offsets[row] + 4 * SLICE_BYTES, side="right")) - 1
            stop = min(max(stop, row + 1), len(column))
            part = np.ascontiguousarray(data[offsets[row] : offsets[stop]])
            bounds = offsets[row : stop + 1] - offsets[row]
            cut = self.cuts(part)
            cut[bounds[:-1][bounds[:-1] < len(part)]] = True
            starts = np.append(np.flatnonzero(cut), len(part)).astype(np.int64)
            pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(part)).dictionary_encode()
            place = self._places(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
            counts = self.ends[place + 1] - self.ends[place]
            ends = np.concatenate([[0], np.cumsum(counts)])
            ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[place] - ends[:-1], counts)]
            yield row, ids, ends[np.searchsorted(starts[:-1], bounds)]
            row = stop


_memories: dict[str, PieceMemory] = {}


def library_tokens(path: str) -> PieceMemory:
    """Ids as the tokenizers library gives them for a tokenizer file, without added special tokens.

    The file is opened where the work runs, so every executor needs it at `path`.
    """
    if path not in _memories:
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        apart = max(tokenizer.get_added_tokens_decoder().items())
        mark, text = apart[0], apart[1].content

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            """All ids, and how many each piece has; a special token between pieces keeps them apart."""
            joined = text.join(pieces)
            if joined.count(text) != len(pieces) - 1:
                ids = [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
                return np.array([i for x in ids for i in x], dtype=np.int32), np.array([len(x) for x in ids])
            ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype=np.int32)
            marks = np.concatenate([[-1], np.flatnonzero(ids == mark), [len(ids)]])
            return ids[ids != mark], np.diff(marks) - 1

        _memories[path] = PieceMemory(encode, at_token_bounds)
    return _memories[path]
