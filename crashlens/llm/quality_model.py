"""Quality classifier: a generalised additive model with pairwise interactions.

Each document becomes a dozen numbers about its form: length, word length, shares
of capitals, digits, symbols, marks and bars, repeated words and lines. Training
goes round the features again and again; each visit fits a tree of four leaves at
most to what the model still gets wrong, on that feature alone, and adds a part
of it to the feature's lookup table. Then pairs of the most useful features get
tables of their own in the same way. A score is the sum of the looked-up values,
turned into a probability, so scoring is one addition per feature and document.

The model is fitted in the program on those numbers of a bounded sample of
labelled documents (`most` per label); every document is scored where it lies.

Defined cases: null and empty texts are scored by their zero counts; if the
sample lacks one of the labels, all documents get the same score; rows that
repeat are scored alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.labelled import held_out, labelled_sample
from crashlens.llm.shared import id_and_text
from crashlens.llm.words import Slice, slices

FEATURES = (
    "words", "word_length", "capitals", "digits", "symbols", "exclamations", "bars", "stops", "line_breaks", "not_ascii",
    "same_as_last", "distinct_words", "distinct_runs",
)

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+=<>@\\^_~{}[]", b"!", b"|", b".,;:?", b"\n", bytes(range(128, 256))]


def _distinct(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return np.bincount(text[new], minlength=texts)


def describe(part: Slice) -> np.ndarray:
    """One row of `FEATURES` per text."""
    size = np.maximum(np.diff(part.bounds), 1)
    words = np.bincount(part.text, minlength=part.texts)
    some = np.maximum(words, 1)
    length = np.bincount(part.text, weights=part.end - part.start, minlength=part.texts)
    columns = [np.log1p(words), length / some]
    for members in _CLASSES:
        chosen = np.zeros(256, dtype=np.int64)
        chosen[list(members)] = 1
        sums = np.concatenate([[0], np.cumsum(chosen[part.data])])
        columns.append((sums[part.bounds[1:]] - sums[part.bounds[:-1]]) / size)
    same = (part.hash[1:] == part.hash[:-1]) & (part.text[1:] == part.text[:-1])
    columns.append(np.bincount(part.text[1:][same], minlength=part.texts) / some)
    columns.append(_distinct(part.hash, part.text, part.texts) / np.sqrt(some))
    runs = part.hash[:-1] * np.uint64(31) + part.hash[1:]
    columns.append(_distinct(runs, part.text[1:], part.texts) / some)
    return np.column_stack(columns)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Value per bin of the best tree over ordered bins, for sums of gradients and second derivatives."""
    value = np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(gradient) < 2:
        return value
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g**2 / (w + 1.0) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1.0)
    cut = int(np.argmax(gain)) + 1
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per pair of features."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)])

    def sums(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.start)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.sums(self.bins(rows))))


def fit(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, most_bins: int = 32, rounds: int = 60, pairs: int = 4, rate: float = 0.2) -> AdditiveModel:
    """Cyclic boosting of shallow trees: every feature in turn, then the pairs."""
    quantiles = np.linspace(0, 1, most_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) for column in rows.T]
    share = np.clip(np.average(labels, weights=weights), 1e-3, 1 - 1e-3)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    bins, total = model.bins(rows), np.full(len(rows), model.start)

    def wrong() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return weights * (labels - p), weights * p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = (np.bincount(bins[:, i], weights=x, minlength=len(table)) for x in wrong())
            step = rate * _tree(g, h, 2)
            table += step
            total += step[bins[:, i]]
    useful = np.argsort([-np.std(table[bins[:, i]]) for i, table in enumerate(model.tables)])[: pairs + 1]
    chosen = [(int(i), int(j)) for n, i in enumerate(useful) for j in useful[n + 1 :]][:pairs]
    for i, j in chosen:
        model.pairs[i, j] = np.zeros((len(model.tables[i]), len(model.tables[j])))
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            place = bins[:, i] * table.shape[1] + bins[:, j]
            g, h = (np.bincount(place, weights=x, minlength=table.size).reshape(table.shape) for x in wrong())
            # One cut across the first feature, then a tree over the second on either side.
            a, b = np.cumsum(g.sum(1))[:-1], np.cumsum(h.sum(1))[:-1]
            gain = a**2 / (b + 1) + (g.sum() - a) ** 2 / (h.sum() - b + 1)
            cut = int(np.argmax(gain)) + 1 if len(gain) else 0
            step = np.zeros_like(table)
            for side in (slice(0, cut), slice(cut, None)):
                step[side] = rate * _tree(g[side].sum(0), h[side].sum(0), 1)
            table += step
            total += step[bins[:, i], bins[:, j]]
    return model


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            rows = batch.slice(part.first, part.texts)
            features = pa.array(list(describe(part)), type=pa.list_(pa.float64()))
            numbers = [rows.column(name).cast(pa.float64()) for name in ("label", "weight")]
            yield pa.RecordBatch.from_arrays([rows.column("id").cast(pa.string()), *numbers, features], ["id", "label", "weight", "features"])


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 8000, threshold: float = 0.3) -> DataFrame:
    """`(doc_id, held_out, score, predicted)` per document; `score` is the probability of `quality` = 1."""
    sample = labelled_sample(docs, labels, "quality", most)
    # At most 2 * most rows, each of `FEATURES` and two numbers more.
    known = sample.mapInArrow(_described, "id string, label double, weight double, features array<double>").orderBy("id").toPandas()
    if known["label"].nunique() == 2:
        model = fit(np.stack(known["features"]), known["label"].to_numpy(), known["weight"].to_numpy() / known["weight"].mean())
    else:
        model = AdditiveModel([np.zeros(0)] * len(FEATURES), 0.0, [np.zeros(1)] * len(FEATURES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(part.first, part.texts)
                yield pa.RecordBatch.from_arrays([ids, pa.array(model.score(describe(part)))], ["doc_id", "score"])

    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
