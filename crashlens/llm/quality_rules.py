"""Line-first cleaning: drop bad lines, then documents that lose too much text.

Lines are judged one by one. A line goes if it repeats an earlier line of its
document, is a navigation bar or is crowded with symbols, is written in
capitals throughout, carries a boilerplate phrase, or is long and has no
punctuation at all. A document is rejected if more than `most_lost` of its text
is lost that way. Independently, a document fails the base rules with fewer
than 10 words, or if more than a fifth of its words lie in passages of five
words that occur twice or more in it.

Everything is an expression over one row: no shuffle, no Python.

Defined cases: null and blank texts have no words and fail the base rules; long
texts are read whole; repeated rows are judged alike; other columns are
ignored. Runs of five words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases of page furniture, matched in lower-cased lines.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "skip to content",
    "click here",
    "lorem ipsum",
)
SYMBOLS = "[#*$%&|<>]"
SPACES = r"[\x20\x09-\x0D]+"
RUN = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once."""
    return F.transform(F.array(value), body)[0]


def _bad_line(line: Column) -> Column:
    letters = F.char_length(line)
    crowded = F.regexp_count(line, F.lit(SYMBOLS)) * 20 > letters
    capitals = (letters >= 20) & (line == F.upper(line)) & (line != F.lower(line))
    furniture = _let(F.lower(line), lambda x: reduce(or_, [x.contains(phrase) for phrase in BOILERPLATE]))
    unpunctuated = (letters >= 200) & ~line.rlike(r"[.!?;:,。！？]")
    return crowded | capitals | furniture | unpunctuated


def _covered(runs: Column) -> Column:
    """How many words lie in runs whose hash occurs twice or more."""
    placed = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        twin = lambda e, i: (e.x == F.get(s, i - 1).x) | (e.x == F.get(s, i + 1).x)
        return F.transform(F.filter(s, twin), lambda e: e.i)

    start = F.struct(F.lit(0).alias("words"), F.lit(-RUN).alias("last"))
    add = lambda a, i: F.struct((a.words + F.least(F.lit(RUN), i - a.last)).alias("words"), i.alias("last"))
    return F.aggregate(F.sort_array(_let(placed, repeated)), start, add, lambda a: a.words)


def judge_documents(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Per document its counts, verdicts and `clean_text`: the lines that stay, or the text as it is if all do.

    Columns: `doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, clean_text`.
    """
    return _judged(docs, most_lost).drop("row")


def keep_good(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """The rows of `docs` that are not rejected, with all their columns and without their bad lines."""
    clean = [F.col("clean_text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return _judged(docs, most_lost).where("kept").select(*clean)


def _judged(docs: DataFrame, most_lost: float) -> DataFrame:
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    rows = rows.withColumn("once", F.array_distinct("lines"))
    last = F.size("hashes") - RUN
    run = lambda i: F.xxhash64(*[F.get(F.col("hashes"), i + k) for k in range(RUN)])
    rows = rows.withColumn("runs", F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), run)).otherwise(F.array().cast("array<bigint>")))
    rows = rows.withColumn("good", F.filter("once", lambda x: ~_bad_line(x)))
    repeats = F.when(F.size(F.array_distinct("runs")) == F.size("runs"), 0).otherwise(_covered(F.col("runs")))
    counted = rows.select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size("once")).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"),
        F.char_length(F.array_join("lines", "")).alias("before"),
        F.char_length(F.array_join("good", "")).alias("after"),
        F.when(F.size("good") == F.size("lines"), F.col("text")).otherwise(F.array_join("good", "\n")).alias("clean_text"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (F.col("after") >= (1 - most_lost) * F.col("before"))
    names = ["row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text"]
    # The optimizer would move a filter on these columns below and repeat their whole computation inside it; it stops here.
    return counted.withColumn("kept", kept).select(F.explode_outer(F.array(F.struct(*names))).alias("judged")).select("judged.*")
