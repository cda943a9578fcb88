"""Vector clusters, lexical search and padding-free packing against plain versions, on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from crashlens.llm import lexical_search, vector_clusters, window_packing
from tests.llm.corpora import corpus, sentence, texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ROWS = list(enumerate(texts()))
VECTORS = "vec_id bigint, embedding array<double>, cluster string, distance string, coefficients string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "c", "d", "x") for i, v in rows], VECTORS)


def invented_vectors():
    rng = Random(3)
    rows = [(i, [rng.gauss(i % 5, 0.3) for _ in range(64)]) for i in range(120)]
    rows += [(200 + i, rows[0][1]) for i in range(60)] + [(7, rows[7][1]), (None, rows[8][1]), (300, [0.0] * 64), (301, [-250_000.5] * 64)]
    odd = [(400, None), (401, []), (402, [1.0] * 63), (403, [1.0] * 65), (404, [1.0] * 63 + [None]), (405, [math.nan] * 64), (406, [math.inf] * 64)]
    return rows, odd


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def test_clusters_equal_plain_k_means(spark):
    rows, odd = invented_vectors()
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    draw = sorted((r for r in whole if r[0] is not None), key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in draw[:16]]
    for _ in range(3):
        members = defaultdict(list)
        for _, v in whole:
            members[min(range(16), key=lambda c: (squared(v, centroids[c]), c))].append(v)
        for c, found in members.items():
            centroids[c] = [sum(x) // len(found) for x in zip(*found, strict=True)]
    want = []
    for i, v in whole:
        c = min(range(16), key=lambda c: (squared(v, centroids[c]), c))
        want.append((i, c, squared(v, centroids[c]), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()))
    got = vector_clusters.cluster_vectors(vectors(spark, rows + odd)).collect()
    assert Counter((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in got) == Counter(want)
    for r in got:
        assert r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster)
        assert r.inertia == sum(w[2] for w in want)


def test_clusters_of_few_or_no_vectors(spark):
    rows, odd = invented_vectors()
    assert vector_clusters.cluster_vectors(vectors(spark, odd)).collect() == []
    few = vector_clusters.cluster_vectors(vectors(spark, rows[:3])).collect()
    assert sorted(r.vec_id for r in few) == [0, 1, 2] and {r.inertia for r in few} == {0}
    with pytest.raises(Exception, match="a vector has a component beyond"):
        vector_clusters.cluster_vectors(vectors(spark, [(1, [1e9] * 64)])).collect()


def test_progressive_search_finds_the_nearest_centroid():
    rng = np.random.default_rng(5)
    points, centroids = rng.integers(-40, 40, (500, 64)), rng.integers(-20, 20, (16, 64))
    centroids[9] = centroids[4]
    order = vector_clusters.COARSE_FIRST
    number, distance = vector_clusters.nearest(vector_clusters.transform(points)[:, order], vector_clusters.transform(centroids)[:, order])
    plain = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (number == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()


def plain_search(docs, items, top):
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    size, total, holders = len(counted), sum(n for *_, n in counted), Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 100 - 25 + 25 * n * size // total
            score = sum(
                math.floor(1000 * math.log((2 * size + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t in TERM.findall((text or "").translate(LOWER))
                if t in c
            )
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [1000, 3])
def test_search_equals_scoring_every_document(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "CELLS", 2000)
    rng = Random(9)
    docs = ROWS + [(100 + k, sentence(rng, rng.randint(1, 60)) + " One x2 É" * (k % 4)) for k in range(150)]
    items = [(1, ROWS[8][1]), (2, "one ONE x2, é"), (3, None), (4, "..."), (5, "unheardof"), (6, " ".join(t for _, t in docs[-40:])), (7, ROWS[12][1]), (8, "a")]
    table = spark.createDataFrame([(i, t, 0, "s") for i, t in items], "item_id bigint, text string, rank int, score string")
    got = lexical_search.search_documents(corpus(spark, docs), table).collect()
    assert sorted(map(tuple, got)) == plain_search(docs, items, 20)


def test_search_of_empty_tables(spark):
    items = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert lexical_search.search_documents(corpus(spark, []), items).collect() == []
    assert lexical_search.search_documents(corpus(spark, [(1, None)]), items).collect() == []
    assert lexical_search.search_documents(corpus(spark), items.limit(0)).collect() == []


@pytest.mark.parametrize("at_once", [1 << 23, 5000])
def test_windows_hold_every_token_once_without_padding(spark, monkeypatch, at_once):
    from tokenizers import Tokenizer

    monkeypatch.setattr(window_packing, "TOKENS_AT_ONCE", at_once)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [*ROWS, (3, ROWS[3][1]), (None, "alone")]
    found = window_packing.fill_windows(corpus(spark, rows), path, window=256).collect()
    pieces = defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
    for i, text in rows:
        if i == 3:
            continue
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(ids[at : at + r.length].tobytes()), len(ids))
            at += r.length
        assert at == len(ids)
    assert sum(r.length for r in pieces[3]) == 2 * pieces[3][0].doc_tokens
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 256 and at & (at - 1) == 0
    assert window_packing.fill_windows(corpus(spark, []), path).collect() == []


def test_repeats_fit_the_counts():
    uses = window_packing.fillings()
    assert (uses.T @ np.arange(1, 65) == 64).all() and uses.sum(axis=0).max() == 4
    truth = np.zeros(uses.shape[1])
    truth[[5, 40, 700, 2000]] = [30, 12, 7, 55]
    counts = uses @ truth
    repeats = window_packing.least_squares_repeats(uses, counts)
    assert (repeats >= 0).all() and np.abs(uses @ repeats - counts).max() < 1e-6


@pytest.mark.parametrize("low, high", [(1, 2048), (1500, 2048), (1100, 1101), (1, 40)])
def test_most_windows_come_from_fitted_combinations(low, high):
    lengths = np.random.default_rng(2).integers(low, high, 4000)
    piece, start, length, sequence, offset = window_packing.pack(lengths, 2048)
    assert (np.bincount(piece, weights=length) == lengths).all()
    assert len(np.unique(sequence)) <= lengths.sum() // 2048 + 12
    assert len(piece) <= len(lengths) + len(np.unique(sequence))
