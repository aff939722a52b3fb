"""A training corpus from raw documents, in stages that each read what the one before has kept.

Toxic documents go first, then exact copies, then all but one of each group of near
duplicates; benchmark passages are cut out; what is left is packed into training
sequences. Every stage is written as Parquet in the cluster's shared folder and read
again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.llm import decontaminate, exact_dedup, near_dedup, packing, toxicity
from pitchlake.llm.queries import tokenizer_path
from pitchlake.sources.tables import fresh_path, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, the document with the smallest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return decontaminate.remove_passages(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path()).checkpoint())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = fresh_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
