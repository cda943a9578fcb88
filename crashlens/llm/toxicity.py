"""Toxicity by weak supervision.

Many simple voters look at the words of a document: a list of insults, words
and word beginnings that labelled documents show to be abusive, and shouting.
A generative model of the votes (a hidden class decides how often each voter
fires) estimates how accurate every voter is, and how far voters repeat each
other; repeated evidence counts once. Its posterior labels then train a linear
classifier on the votes and their numbers, which scores every document.

Abusive words are found on one half of a bounded sample of labelled documents;
the voters' accuracies come from the other half. Both halves are read where they
lie; only the abusive words and the other half's votes reach the program.

Defined cases: null and empty texts get no votes and the score of a text
without any; without labelled documents of both kinds only the list and the
shouting vote; rows that repeat are scored alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.labelled import held_out, labelled_sample
from crashlens.llm.shared import id_and_text
from crashlens.llm.words import Slice, mix, slices

#: Common English insults.
INSULTS = (
    "bastard", "clown", "coward", "creep", "cretin", "dimwit", "disgusting", "dumb", "fool", "freak", "idiot", "imbecile",
    "jerk", "liar", "loser", "lunatic", "moron", "parasite", "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin",
    "worthless",
)
#: Lengths in bytes of the word beginnings that are looked at.
BEGINNINGS = (4, 5, 6, 7, 8, 10)
VOTERS = ("insults", "words", *(f"beginning_{n}" for n in BEGINNINGS), "shouting")


def _letters(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word without the marks around it."""
    letter = ((part.data | 32) >= 97) & ((part.data | 32) <= 122) | (part.data >= 128)
    places = np.arange(len(part.data))
    after = np.minimum.accumulate(np.where(letter, places, len(places))[::-1])[::-1] if len(places) else places
    before = np.maximum.accumulate(np.where(letter, places, -1)) if len(places) else places
    start = np.minimum(after[part.start], part.end)
    return start, np.maximum(before[part.end - 1] + 1, start)


def word_marks(part: Slice) -> list[np.ndarray]:
    """Per voter on words, a hash for each word of the slice; 0 where it is too short."""
    start, end = _letters(part)
    out = []
    for n in (None, *BEGINNINGS):
        stop = end if n is None else np.minimum(start + n, end)
        code = part.range_hash(start, stop)
        code[(stop <= start) if n is None else (end - start < n)] = 0
        out.append(code if n is None else mix(code + np.uint64(n)) * (code != 0))
    return out


def _has(code: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(code), dtype=bool)
    return known[np.minimum(np.searchsorted(known, code), len(known) - 1)] == code


@dataclass
class ToxicityModel:
    known: list[np.ndarray]  # sorted hashes: insults, abusive words, abusive beginnings by length
    weights: np.ndarray
    bias: float

    def votes(self, part: Slice) -> np.ndarray:
        """How many words each voter objects to, one row per text."""
        marks = word_marks(part)
        hits = [_has(code, known) for code, known in zip([marks[0], *marks], self.known, strict=True)]
        shouted = np.bincount(part.text[part.data[part.end - 1] == 33], minlength=part.texts)
        words = np.bincount(part.text, minlength=part.texts)
        counts = [np.bincount(part.text[h], minlength=part.texts) for h in hits]
        return np.column_stack([*counts, shouted * 2 > np.maximum(words, 1)])

    def score(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features(votes) @ self.weights + self.bias)))


def features(votes: np.ndarray) -> np.ndarray:
    return np.column_stack([votes > 0, np.log1p(votes)]).astype(float)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per voter and word or beginning: how many toxic documents hold it, their weight and that of all that do."""
    for batch in batches:
        toxic, weights = (batch.column(name).to_numpy().astype(float) for name in ("label", "weight"))
        for part in slices(batch.column("text")):
            for voter, code in enumerate(word_marks(part)):
                held = np.unique(np.column_stack([code, part.text.astype(np.uint64)])[code != 0], axis=0)
                codes, place = np.unique(held[:, 0], return_inverse=True)
                row = part.first + held[:, 1].astype(int)
                sums = [np.bincount(place, weights=x[row], minlength=len(codes)).astype(float) for x in (toxic, toxic * weights, weights)]
                columns = [np.full(len(codes), voter, dtype=np.int32), codes.view(np.int64), *sums]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["voter", "code", "toxic", "inside", "total"])


def abusive(sample: DataFrame, least: int = 4, purity: float = 0.9) -> list[np.ndarray]:
    """Hashes of words and beginnings held by `least` toxic documents or more, which are `purity` of those that hold them by weight."""
    held = sample.mapInArrow(_holders, "voter int, code bigint, toxic double, inside double, total double")
    held = held.groupBy("voter", "code").agg(*[F.sum(name).alias(name) for name in ("toxic", "inside", "total")])
    # Words of a bounded sample, and of these only the abusive ones.
    found = held.where((F.col("toxic") >= least) & (F.col("inside") >= purity * F.col("total"))).select("voter", "code").toPandas()
    return [np.sort(found["code"][found["voter"] == voter].to_numpy(np.int64).view(np.uint64)) for voter in range(1 + len(BEGINNINGS))]


def label_model(fired: np.ndarray, weights: np.ndarray, share: float, rounds: int = 50) -> np.ndarray:
    """Posterior of the hidden class per row, from which voters fired.

    Expectation-maximisation over each voter's firing rate in both classes. A
    voter that repeats others within a class counts for less: its evidence is
    divided by one plus the correlations left after the class is accounted for.
    """
    posterior = np.where(fired[:, :-1].any(axis=1), 0.9, 0.1 * share)
    worth = np.ones(fired.shape[1])
    for _ in range(rounds):
        inside, outside = weights * posterior, weights * (1 - posterior)
        on = (inside @ fired + 0.5) / (inside.sum() + 1)
        off = (outside @ fired + 0.05) / (outside.sum() + 1)
        left = fired - np.outer(posterior, on) - np.outer(1 - posterior, off)
        spread = np.sqrt(np.average(left**2, axis=0, weights=weights)) + 1e-6
        repeats = np.clip((left.T * weights @ left) / weights.sum() / np.outer(spread, spread), 0, 1)
        worth = 1 / (repeats.sum(0) - np.diag(repeats) + 1)
        evidence = np.where(fired, np.log(on / off), np.log((1 - on) / (1 - off)))
        posterior = 1 / (1 + np.exp(-(np.log(share / (1 - share)) + evidence @ worth)))
    return posterior


def linear_classifier(rows: np.ndarray, target: np.ndarray, weights: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    found = np.zeros(rows.shape[1])
    keep = np.diag([ridge] * (rows.shape[1] - 1) + [1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (weights * (target - p)) - keep @ found
        found += np.linalg.solve((rows * (weights * p * (1 - p))[:, None]).T @ rows + keep, slope)
    return found[:-1], float(found[-1])


def fit(sample: DataFrame) -> ToxicityModel:
    """Learn from `(id, text, label, weight)`."""
    listed = next(slices(pa.array([" ".join(INSULTS)])))
    insults = np.unique(word_marks(listed)[0])
    half = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2))
    model = ToxicityModel([insults, *abusive(sample.where(half == 0))], np.zeros(2 * len(VOTERS)), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                rows = batch.slice(part.first, part.texts)
                votes = pa.array(list(model.votes(part).astype(float)), type=pa.list_(pa.float64()))
                numbers = [rows.column(name).cast(pa.float64()) for name in ("label", "weight")]
                yield pa.RecordBatch.from_arrays([rows.column("id").cast(pa.string()), *numbers, votes], ["id", "label", "weight", "votes"])

    # One row of a dozen numbers per document of a bounded sample.
    known = sample.where(half == 1).mapInArrow(run, "id string, label double, weight double, votes array<double>").orderBy("id").toPandas()
    if known["label"].nunique() < 2:
        model = ToxicityModel([insults] + [np.zeros(0, np.uint64)] * (1 + len(BEGINNINGS)), model.weights, -1.0)
        model.weights[: len(VOTERS) - 1] = 2.0
        return model
    votes, weights = np.stack(known["votes"]), known["weight"].to_numpy() / known["weight"].mean()
    share = float(np.clip(np.average(known["label"], weights=weights), 0.01, 0.99))
    posterior = label_model((votes > 0).astype(float), weights, share)
    model.weights, model.bias = linear_classifier(features(votes), posterior, weights)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = 4000, threshold: float = 0.5) -> DataFrame:
    """`(doc_id, held_out, score, predicted)` per document; a higher `score` means likelier toxic."""
    model = fit(labelled_sample(docs, labels, "toxic", most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(part.first, part.texts)
                yield pa.RecordBatch.from_arrays([ids, pa.array(model.score(model.votes(part)))], ["doc_id", "score"])

    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
