"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes a session and a folder with `documents` (and `labels` where
a model learns) and covers every row and whole texts. Tokenizer files lie in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import exact_copies as copies
from crashlens.llm import jaccard_join, lexical_search, packing, quality_model, quality_rules, token_counts, token_files, toxicity
from crashlens.llm import shared_passages as passages
from crashlens.llm import vector_clusters as clusters
from crashlens.llm import window_packing
from crashlens.llm.shared import read_documents, scratch_path

#: Share of the tokens that each language should have.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of the documents that reviewers have seen, which is known for certain."""
    seen = labels.select(F.col("doc_id").alias("seen_id"))
    return docs.join(seen, docs["doc_id"] == F.col("seen_id"), "left_semi").select("doc_id", F.col("lang").alias("domain"))


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 4096."""
    return token_counts.count_tokens(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a reviewer would mark each document as good."""
    return quality_model.score_quality(read_documents(spark, folder), read_labels(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all equal texts."""
    return copies.exact_copies(read_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with others, each once."""
    return passages.shared_passages(read_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return quality_rules.judge_documents(read_documents(spark, folder)).drop("clean_text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack_documents(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    return toxicity.score_toxicity(read_documents(spark, folder), read_labels(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by similar word shingles."""
    return jaccard_join.similar_documents(read_documents(spark, folder))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list every document as read back from them."""
    docs = read_documents(spark, folder)
    shards = token_files.write_token_files(docs, scratch_path(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(shards, docs.schema["doc_id"].dataType.simpleString())


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding, after three rounds of moving them."""
    return clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents most like each benchmark item, to review for leaked test questions."""
    return lexical_search.search_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def filled_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in windows of 2048 tokens without padding."""
    return window_packing.fill_windows(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
