"""Number of tokens of every text, worked out by joins with the merges of a tokenizer file.

It is for byte-pair tokenizers that cut texts into words and mark where a word
ends. A word starts as single bytes; two neighbours are joined if the file lists
them, those listed first before others. Every token is made by one merge, which
is listed after the merges of its parts. So it is enough to look up all parts of
a word once and to go through the merges found in their order.

Each distinct word is worked out once. Frequent words are looked up where the
text is; only the others are sent to the task that has their number of tokens.
Which words count as frequent changes what is sent, not the result.

Words and their parts are looked up by 64-bit hashes.

Defined cases: special tokens inside texts count as one; null and empty texts
have no words; characters are composed and lower-cased as the file asks for.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.shared import id_and_text, stored

#: Most words that are looked up where the text is, and the share of documents (one in so many) they are taken from.
FREQUENT = 100_000
LOOKED_AT = 32
#: Java's names for the classes of characters in the split pattern.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{IsWhite_Space}\p{L}\p{N}]+"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_END = "</w>"


def _read(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    split = found["pre_tokenizer"].get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
    steps = [x["type"] for x in (found["normalizer"] or {}).get("normalizers", [])]
    if split != _SPLIT or steps != ["NFC", "Replace", "Lowercase"] or found["model"]["end_of_word_suffix"] != _END:
        raise ValueError(f"{path} does not cut texts into lower-case words with a mark at their end")
    return found


def _bytes_of_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level tokenizer file stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


def _merges(spark: SparkSession, pairs: list) -> tuple[DataFrame, int]:
    """`(code, rank, cut, shape)` per merge, with a hash of the token it makes, and the length of the longest.

    The end of a word is written as byte 255, which UTF-8 never has. `shape` has a 1
    where a token must start for the merge to take place.
    """
    letters = _bytes_of_letters()

    def written(token: str) -> bytes:
        return bytes(letters[c] for c in token.removesuffix(_END)) + (b"\xff" if token.endswith(_END) else b"")

    rows = []
    for rank, pair in enumerate(pairs):
        left, right = map(written, pair.split(" ") if isinstance(pair, str) else pair)
        shape = "1" + "0" * (len(left) - 1) + "1" + "0" * (len(right) - 1) + "1"
        rows.append((bytearray(left + right), rank, len(left), shape))
    table = spark.createDataFrame(rows, "part binary, rank int, cut int, shape string")
    table = stored(table.select(F.xxhash64("part").alias("code"), "rank", "cut", "shape"), "merges")
    return table, max((len(r[0]) for r in rows), default=0)


def _sizes(words: DataFrame, merges: DataFrame, longest: int) -> DataFrame:
    """`(word, n)`: the tokens of each of some distinct words; those in which nothing is joined may be left out."""
    size = F.octet_length("word")
    starts = words.select("word", F.explode(F.sequence(F.lit(1), size)).alias("at"))
    lengths = F.sequence(F.lit(2), F.least(F.lit(longest), size + 2 - F.col("at")))
    parts = starts.select("word", "at", F.explode(lengths).alias("length"))
    marked = F.concat(F.col("word").cast("binary"), F.lit(b"\xff"))
    parts = parts.select("word", "at", F.xxhash64(F.substring(marked, F.col("at"), F.col("length"))).alias("code"))
    found = parts.join(F.broadcast(merges), "code").groupBy("word").agg(F.sort_array(F.collect_list(F.struct("rank", "at", "cut", "shape"))).alias("steps"))

    def step(starts: Column, x: Column) -> Column:
        fits = F.substring(starts, x["at"], F.length(x["shape"])) == x["shape"]
        return F.when(fits, F.overlay(starts, F.lit("0"), x["at"] + x["cut"], F.lit(1))).otherwise(starts)

    # A 1 for each byte of the word, a 0 for the mark at its end, and a 1 for what follows.
    single = F.concat(F.repeat(F.lit("1"), size), F.lit("01"))
    left = F.aggregate("steps", single, step)
    return found.select("word", (F.length(F.replace(left, F.lit("0"), F.lit(""))) - 1).alias("n"))


def _words(docs: DataFrame, special: str) -> DataFrame:
    """`(doc_id, word)`: the words of every text as the tokenizer cuts them."""
    docs = docs.select("doc_id", F.regexp_replace("text", special, " ").alias("text"))
    composed = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.col("text"), F.lit(False))
    # The tokenizer lower-cases letter by letter, so a sigma at the end of a word is like any other.
    text = F.when(F.octet_length("text") == F.char_length("text"), F.col("text")).otherwise(F.translate(composed, "Σ", "σ"))
    docs = docs.select("doc_id", F.lower(text).alias("text"))
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`(doc_id, n_tokens)`: the tokens of every text with an end token; rows that repeat a `doc_id` are added up."""
    file = _read(tokenizer)
    merges, longest = _merges(docs.sparkSession, file["model"]["merges"])
    special = "|".join(re.escape(x["content"]) for x in file["added_tokens"]) or "(?!)"
    docs = id_and_text(docs)
    # Adaptive execution would put all words into a few tasks, as they are small; looking up their parts is the work.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    some = _words(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(LOOKED_AT)) == 0), special).groupBy("word").count()
    some = stored(some.orderBy(F.desc("count"), "word").limit(FREQUENT).select("word").repartition(tasks, "word"), "frequent-words")
    frequent = some.join(_sizes(some, merges, longest), "word", "left").select(F.xxhash64("word").alias("code"), F.coalesce("n", F.octet_length("word")).alias("n"))
    frequent = stored(frequent, "frequent-sizes")
    known = _words(docs, special).withColumn("code", F.xxhash64("word")).join(F.broadcast(frequent), "code", "left")
    rare = stored(known.where("n is null").select("doc_id", "word"), "rare-words")
    sizes = stored(_sizes(rare.select("word").repartition(tasks, "word").distinct(), merges, longest), "rare-sizes")
    looked_up = rare.join(sizes, "word", "left").select("doc_id", F.coalesce("n", F.octet_length("word")).alias("n"))
    # The end token and the special ones.
    others = docs.select("doc_id", (F.regexp_count("text", F.lit(special)) + 1).alias("n"))
    every = others.union(known.where("n is not null").select("doc_id", "n")).union(looked_up)
    return every.groupBy("doc_id").agg(F.sum("n").alias("n_tokens"))
