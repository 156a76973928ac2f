"""From raw documents to token ids in five steps.

Each stage takes (spark, docs, folder), does its work on all documents that the
stage before it kept, and returns a DataFrame. ``run`` writes every stage's result
to the cluster's shared folder and reads it back for the next one, so that a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import byte_bpe, near_copies, queries, secret_scan, source_mixing, toxicity
from pitwall.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learnt from the labelled ones does not call toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train(toxicity.labelled_sample(docs, labels))
    return docs.filter(toxicity.toxicity("text", model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    spans = secret_scan.secret_spans("text", secret_scan.train(docs))
    return docs.withColumn("text", secret_scan.redact("text", spans)).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated until all domains reach their target weights; each is kept at
    least once."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return source_mixing.mix_documents(docs, labels, queries.TARGET_WEIGHTS)


def encode_bytes(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and token ids of every document."""
    ranks = byte_bpe.read_ranks(queries.vocabulary("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_table(docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_bytes),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
