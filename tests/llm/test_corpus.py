"""Each corpus operator against a plain version of its rule, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from crashlens.llm import exact_copies, jaccard_join, packing, quality_model, quality_rules, queries, shared_passages, token_counts, token_files, toxicity
from crashlens.operators import components
from crashlens.session import scratch_path, stored
from tests.llm.corpora import corpus, sentence, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ROWS = [(i, t) for i, t in enumerate(texts())]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = {r.doc_id: r for r in token_counts.count_tokens(corpus(spark), tokenizer("piece_bpe_32k.model")).collect()}
    for i, text in ROWS:
        expected = len(model.encode(text or ""))
        assert tuple(found[i]) == (i, len((text or "").encode()), expected, expected > 4096)


def test_long_runs_without_spaces_count_as_the_library_does():
    from sentencepiece import SentencePieceProcessor

    rng, path = Random(5), tokenizer("piece_bpe_32k.model")
    runs = []
    for size in (65, 200, 900):
        for letters in ("abcdefghijklmnopqrstuvwxyz", "atio", "的一是不了人我在有他这中大来上国", "=-.a", "ab😀é"):
            runs += ["".join(rng.choice(letters) for _ in range(size)) for _ in range(10)]
        for pattern in ("a", "he", "ation", "==-", "中"):
            runs.append("x" * rng.randrange(3) + (pattern * size)[:size] + rng.choice(["", "b", "nd"]))
    model = SentencePieceProcessor(model_file=path)
    found = token_counts.MergeTable(path).counts([f" {text}" for text in runs])
    assert found.tolist() == [len(model.encode(text)) for text in runs]


def test_exact_copies(spark):
    rows = [*ROWS, (len(ROWS), ""), (7, ROWS[7][1]), (None, "alone")]
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    found = exact_copies.exact_copies(corpus(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        text, ids = next((t, ids) for t, ids in groups.items() if hashlib.sha256(t.encode()).hexdigest() == row.text_sha256 and row.doc_id in ids)
        assert (row.keep_id, row.group_size) == (max(ids, key=lambda i: -1 if i is None else i), len(ids))
    assert sum(r.kept for r in found) == len(groups)
    stay = exact_copies.drop_copies(corpus(spark, rows))
    assert stay.columns == corpus(spark, rows).columns
    assert Counter((r.text or "").translate(LOWER) for r in stay.collect()) == Counter(list(groups))


def test_buckets_split_only_where_full():
    split = exact_copies.split_buckets({0: 5, 1: 5, 9: 1}, capacity=5, bits=4)
    assert [(a, b) for a, b, _ in split] == [(0, 0), (1, 1), (2, 3), (4, 7), (8, 15)]
    assert exact_copies.split_buckets({}, 1, 4) == [(0, 15, 0)]


def test_quality_counts(spark):
    found = {r.doc_id: r for r in quality_rules.judge_documents(corpus(spark)).collect()}
    for i, text in ROWS:
        text = text or ""
        words = WORD.findall(text)
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i])[:6] == expected
        assert found[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    good = quality_rules.keep_good(corpus(spark))
    assert {r.doc_id for r in good.collect()} == {i for i, r in found.items() if r.kept}
    assert all(found[i].kept for i in range(8, 16))
    assert not any(found[len(ROWS) - k].kept for k in (1, 2, 3))


def similar_groups(rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    top = {i: i for i in sets}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                top[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_similar_documents_equal_brute_force(spark):
    found = jaccard_join.similar_documents(corpus(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == similar_groups(ROWS)
    assert len(found) == len(ROWS)


def test_similar_documents_in_a_chain(spark):
    words = sentence(Random(3), 140).split()
    rows = [(100 - k, " ".join(words[3 * k : 3 * k + 80])) for k in range(15)]
    found = jaccard_join.similar_documents(corpus(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == similar_groups(rows)


def test_long_chains_need_few_passes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(components, "stored", lambda df, name: passes.append(name) or stored(df, name))
    chain = [(i, i + 1) for i in range(300)]
    links = spark.createDataFrame([*chain, (400, 401), (401, 400), (500, 500)], "a bigint, b bigint")
    groups = defaultdict(set)
    for r in components.connected_components(links).collect():
        groups[r.label].add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(301)), [400, 401]]
    assert passes.count("step") <= 20


def test_shared_passages(spark):
    found = shared_passages.shared_passages(corpus(spark)).collect()
    by_id = dict(ROWS)
    for r in found:
        here, there = (WORD.findall(by_id[i].translate(LOWER)) for i in (r.doc_id, r.other_id))
        assert r.end - r.start >= 50 and r.similarity >= 0.8
        assert set(here[r.start : r.end]) & set(there[r.other_start : r.other_end])
    named = {r.doc_id for r in found}
    holders = defaultdict(set)
    for i, text in ROWS:
        words = WORD.findall((text or "").translate(LOWER))
        for k in range(len(words) - 50):
            holders[tuple(words[k : k + 51])].add(i)
    assert set().union(*[v for v in holders.values() if len(v) > 1]) <= named
    assert not named & {0, 1, 2, 3, 4, 7}


def test_large_groups_give_one_row_per_document(spark):
    rng = Random(6)
    base, rows = sentence(rng, 120).split(), []
    for i in range(600):
        words = list(base)
        words[rng.randrange(120)] = f"changed{i}"
        rows.append((i, " ".join(words)))
    found = shared_passages.shared_passages(corpus(spark, rows)).collect()
    assert {r.doc_id for r in found} == set(range(600))
    assert len(found) <= 610


def around(rng, passage):
    return f"{sentence(rng, 60)} {' '.join(passage)} {sentence(rng, 60)}"


@pytest.mark.parametrize(("words", "changed"), [(60, 3), (80, 4), (80, 8), (100, 10), (100, 15)])
def test_passages_with_changed_words_are_found(spark, words, changed):
    rng, rows = Random(words + changed), []
    for i in range(100):
        passage = sentence(rng, words).split()
        rows.append((2 * i, around(rng, passage)))
        for k in rng.sample(range(words), changed):
            passage[k] = f"changed{k}"
        rows.append((2 * i + 1, around(rng, passage)))
    found = shared_passages.shared_passages(corpus(spark, rows)).collect()
    assert all(r.doc_id // 2 == r.other_id // 2 for r in found)
    assert len({r.doc_id for r in found}) >= 190 if changed <= words / 10 else 180
    assert np.mean([r.end - r.start for r in found]) > 0.9 * words


def test_excerpts_do_not_keep_holders_of_a_passage_apart(spark):
    rng, rows = Random(4), []
    for i in range(50):
        passage = sentence(rng, 80).split()
        for k, part in enumerate((passage[:45], passage[35:], passage, passage[:45], passage[20:65], passage[35:], passage)):
            rows.append((10 * i + k, around(rng, part)))
    found = shared_passages.shared_passages(corpus(spark, rows)).collect()
    assert {r.doc_id for r in found if r.end - r.start >= 80} == {10 * i + k for i in range(50) for k in (2, 6)}


def test_passages_of_common_phrases_are_found(spark):
    rng = Random(1)
    phrases = [sentence(rng, 8).split() for _ in range(40)]
    rows = [(1000 + i, " ".join(f"{' '.join(rng.choice(phrases))} {sentence(rng, 8)}" for _ in range(12))) for i in range(600)]
    for i in range(30):
        passage = [word for k in rng.sample(range(40), 8) for word in phrases[k]]
        rows.append((2 * i, around(rng, passage)))
        for k in range(0, 64, 8):
            passage[k + rng.choice((0, 7))] = f"changed{k}"
        rows.append((2 * i + 1, around(rng, passage)))
    found = shared_passages.shared_passages(corpus(spark, rows)).collect()
    assert {r.doc_id for r in found if r.doc_id < 1000} == set(range(60))


def test_places_that_may_align_are_not_lost():
    rng = np.random.default_rng(2)
    for _ in range(300):
        words = rng.integers(2, 60000, 105).astype(np.uint16)
        other = words.copy()
        changed = rng.choice(np.r_[0:50, 55:105], 20, replace=False)
        other[changed] = 1
        unlike = rng.integers(2, 60000, 105).astype(np.uint16)
        others = np.pad(np.stack([other, unlike], axis=1), ((shared_passages.BAND, shared_passages.BAND), (0, 0)))
        assert shared_passages.may_align(words, others, 50, 0.8).tolist() == [0]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    packed = packing.pack_documents(corpus(spark).repartition(20), tokenizer("word_bpe_49k.json"), capacity=256).collect()
    pieces = {(r.doc_id, r.piece): r for r in packed}
    assert len(pieces) == len(packed)
    total = 0
    for i, text in ROWS:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        for k, start in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[start : start + 256], "<u4")
            row = pieces.pop((i, k))
            assert (row.start, row.length, row.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    ends = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.1 * total / 256 + 1


@pytest.mark.parametrize("seed", range(6))
def test_packing_by_length_equals_best_fit(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.choice(rng.integers(1, 257, 2 + 8 * seed), 3000)
    counts = Counter(lengths.tolist())
    fill, placed = defaultdict(int), Counter()
    for length, number, each, first, offset in packing.best_fit_by_length(counts, 256).tolist():
        assert number == placed[length]
        later = [m[1] for m in packing.best_fit_by_length(counts, 256).tolist() if m[0] == length and m[1] > number]
        pieces = min(later, default=counts[length]) - number
        for k in range(pieces):
            assert fill[first + k // each] == offset + k % each * length
            fill[first + k // each] += length
        placed[length] += pieces
    assert placed == counts and max(fill.values()) <= 256
    assert len(fill) == len(packing.best_fit(lengths, 256)[2])


def test_tasks_with_texts_of_different_length_share_sequences(spark):
    # One task has pieces that fill three fifths, the other those that fill the rest.
    rows = [(i, " ".join(["a"] * (155 if i < 600 else 99))) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartitionByRange(2, "doc_id")
    packed = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), capacity=256)
    assert packed.select("sequence_id").distinct().count() == 600


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    shards = token_files.write_token_files(corpus(spark).repartition(5), scratch_path(spark, "files"), tokenizer("byte_bpe_50k.json"), length=64)
    start = 0
    stream = []
    for row, (i, text) in zip(sorted(token_files.read_token_files(shards).collect()), ROWS, strict=True):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        stream += ids
    first = shards.orderBy("part").first()
    for i in (0, (first.n_tokens - 1) // 64):
        ids, mask = token_files.TokenFile(first.tokens).sequence(i)
        assert ids[mask].tolist() == stream[: first.n_tokens][64 * i : 64 * i + 64]


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_models_on_held_out_documents(spark, kind):
    rng = Random(7)
    rows, marks = [], []
    for i in range(900):
        flag, text = i % 3 == 0, sentence(rng, 40)
        if flag:  # made-up insults and clutter
            text = text.replace(" ", " idiot ", 2) if kind == "toxic" else text.replace(" ", "*** ")
        rows.append((i, text))
        marks.append((i, int(flag == (kind == "toxic"))))
    labels = spark.createDataFrame(marks, f"doc_id bigint, {kind} int")
    run = toxicity.score_toxicity if kind == "toxic" else quality_model.score_quality
    found = run(corpus(spark, [*rows, (900, None), (901, "")]), labels).collect()
    assert len(found) == 902 and all(0 <= r.score <= 1 for r in found)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    judged = [r.predicted == marks[r.doc_id][1] for r in found if r.held_out and r.doc_id < 900]
    assert np.mean(judged) > 0.97


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_scores_keep_the_true_share_when_labels_are_sampled(spark, kind):
    rng = Random(8)
    rows, marks = [], []
    for i in range(2000):
        flag, text = i % 10 == 0, sentence(rng, 40)
        if rng.random() < (0.7 if flag else 0.05):  # made-up insults, in some harmless texts too
            text = text.replace(" ", " idiot ", 2)
        rows.append((i, text))
        marks.append((i, int(flag)))
    labels = spark.createDataFrame(marks, f"doc_id bigint, {kind} int")
    run = toxicity.score_toxicity if kind == "toxic" else quality_model.score_quality
    every, some = (np.mean([r.score for r in run(corpus(spark, rows), labels, most=most).collect()]) for most in (4000, 120))
    assert abs(every - 0.1) < 0.05 and abs(some - 0.1) < 0.05, (every, some)
