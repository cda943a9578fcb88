"""Prepare a corpus for training: filter, remove duplicates, mix languages, pack.

`run` applies the stages to the `documents` table of a folder. Each stage is
written to the shared folder and read back before the next one, so a lost
executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import queries
from crashlens.llm.exact_copies import drop_copies
from crashlens.llm.jaccard_join import keep_one_of_each
from crashlens.llm.mixing import apply_mix, mix_documents, token_lengths
from crashlens.llm.packing import pack_documents
from crashlens.llm.quality_rules import keep_good
from crashlens.llm.shared import read_documents, stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their bad lines; empty ones go."""
    good = keep_good(docs)
    return good.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text; a text that differs only in the case of A-Z is the same."""
    return drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones; rows that repeat an id are judged by their text."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rarer languages are repeated up to their target share; no document is dropped."""
    labels = queries.language_labels(docs, queries.read_labels(spark, folder))
    lengths = token_lengths(docs, queries.tokenizer_file("word_bpe_49k.json"))
    return apply_mix(docs, mix_documents(docs, labels, queries.LANGUAGE_WEIGHTS, least=1.0, lengths=lengths))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenized documents placed in sequences of 4096 tokens."""
    return pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("language mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
