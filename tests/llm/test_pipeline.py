"""The whole preparation of a small corpus made up for the test."""

from __future__ import annotations

from random import Random

import corpus_pipeline
from crashlens.llm import jaccard_join, quality_rules
from tests.llm.corpora import sentence

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en" if i % 3 else "de", "web", len(t or "")) for i, t in rows], SCHEMA)


def test_stages_keep_what_is_good_and_take_effect(spark, tmp_path):
    rng = Random(12)
    plain = [(i, sentence(rng, 120)) for i in range(40)]
    furniture = "Accept cookies to go on"
    rows = plain + [
        (50, f"{sentence(rng, 90)}\n{furniture}\n{sentence(rng, 60)}"),
        (51, None),
        (52, "too short"),
        (53, plain[0][1].upper().replace("A", "a")),
        (54, " ".join(plain[1][1].split()[2:])),
        (7, sentence(rng, 100)),  # another text under an id that exists
    ]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept, seen = docs, []
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        seen.append([(r.doc_id, r.text, r.n_chars) for r in kept.collect()])
    good, _, apart, mixed = seen
    assert {i for i, *_ in good} == {*range(40), 50, 53, 54}
    assert all(furniture not in text and n == len(text) for _, text, n in good)
    texts = {text for _, text, _ in apart}
    assert len(apart) == len(texts) == 42 and {r[1] for r in rows[-1:]} <= texts
    assert len(texts & {plain[0][1], rows[43][1]}) == 1 and len(texts & {plain[1][1], rows[44][1]}) == 1
    assert {r[1] for r in mixed} == texts
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == len({i for i, *_ in mixed})


def test_unrelated_text_under_a_repeated_id_stays(spark):
    rng = Random(2)
    a, other = sentence(rng, 100), sentence(rng, 100)
    near = " ".join(a.split()[1:])
    left = [r.text for r in jaccard_join.keep_one_of_each(documents(spark, [(3, a), (5, near), (5, other)])).collect()]
    assert len(left) == 2 and other in left
    assert jaccard_join.keep_one_of_each(documents(spark, [(5, a), (5, near)])).count() == 1


def test_good_documents_keep_their_text(spark):
    text = f"{sentence(Random(1), 30)}\n\n  {sentence(Random(2), 30)}\n"
    last = sentence(Random(3), 40)
    rows = [(1, text), (2, f"{text}Click here!\n{last}")]
    found = {r.doc_id: r.text for r in quality_rules.keep_good(documents(spark, rows)).collect()}
    assert found == {1: text, 2: "\n".join([*[x for x in text.split("\n") if x], last])}
