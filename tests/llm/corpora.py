"""Small corpora made up for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, words string, node string, label string, key string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words)) + "."


def texts(seed: int = 1) -> list[str | None]:
    """Invented texts: copies, near copies, a hot group, blanks, odd characters, one very long text."""
    rng = random.Random(seed)
    base = [sentence(rng, 80) for _ in range(8)]
    out: list[str | None] = [None, "", " \n\t ", "a", "one two three four", " x 　ý 😀 İ", "<|endoftext|> <s>", sentence(rng, 12_000)]
    out += base + [base[0]] * 20 + [base[1].upper(), base[2] + " more", " ".join(base[3].split()[3:])]
    for k in range(30):  # near copies of one text, each changed in a place of its own
        words = base[4].split()
        words[k * 2 + 5] = f"changed{k}"
        out.append(" ".join(words))
    out += [f"{sentence(rng, 40)} {base[5]} {sentence(rng, 30)}" for _ in range(4)]
    out += ["go " * 200, "\n".join(["Home | News | About | Contact"] * 3 + [sentence(rng, 5)]), "AND *** $$$ " * 30]
    return out


def corpus(spark: SparkSession, rows: list[tuple[int | None, str | None]] | None = None) -> DataFrame:
    """`rows` or the invented texts as documents, with further columns whose names operators may use themselves."""
    rows = list(enumerate(texts())) if rows is None else rows
    return spark.createDataFrame([(i, t, "en", None, "w", "n", "l", "k") for i, t in rows], SCHEMA)
