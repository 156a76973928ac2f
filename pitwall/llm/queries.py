"""The text operators applied to the tables of a folder.

Each function takes a session and the folder that holds the tables, and returns
its whole result. Vocabularies are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import (byte_bpe, lm_scoring, near_copies, private_data, quality_rules,
                         ranked_search, secret_scan, similar_vectors, source_mixing,
                         token_alignment, token_counts, toxicity, word_bpe)

# Wanted shares of words by language and quality label (1: good).
TARGET_WEIGHTS = {"en-1": 0.50, "de-1": 0.15, "fr-1": 0.15, "es-1": 0.12,
                  "en-0": 0.04, "de-0": 0.015, "fr-0": 0.015, "es-0": 0.01}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan_documents(_table(spark, folder, "documents"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document under a unigram vocabulary."""
    pieces = token_counts.read_pieces(vocabulary("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, folder, "documents"), pieces)


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learnt from six sevenths of them."""
    return lm_scoring.score_documents(_table(spark, folder, "documents"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE of every document and back, as digests."""
    return byte_bpe.encode_documents(_table(spark, folder, "documents"),
                                     vocabulary("byte_bpe_multi_50k.tiktoken"))


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies by shingles of two words."""
    return near_copies.near_copies(_table(spark, folder, "documents"), width=2)


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among embeddings of one label."""
    return similar_vectors.near_vectors(_table(spark, folder, "embeddings"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge_documents(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_documents(_table(spark, folder, "documents"),
                                    _table(spark, folder, "labels"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every document towards the target weights."""
    return source_mixing.rate_documents(_table(spark, folder, "documents"),
                                        _table(spark, folder, "labels"), TARGET_WEIGHTS)


def private_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data.

    The key comes from the setting ``pitwall.surrogates.key``; without it a fixed
    public one serves, which keeps results repeatable but not secret.
    """
    key = spark.conf.get("pitwall.surrogates.key", "public")
    return private_data.replace_private_data(_table(spark, folder, "documents"), key)


def item_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return ranked_search.search(_table(spark, folder, "documents"),
                                _table(spark, folder, "benchmark"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """BPE with word ends of every document and back, as digests."""
    return word_bpe.encode_documents(_table(spark, folder, "documents"),
                                     vocabulary("word_bpe_49k.json"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of two tokenizers over every document."""
    tokenizers = token_alignment.read_tokenizers(vocabulary("byte_bpe_50k.json"),
                                                 vocabulary("piece_bpe_32k.model"))
    return token_alignment.align_documents(_table(spark, folder, "documents"), tokenizers)
