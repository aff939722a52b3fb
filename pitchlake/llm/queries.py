"""The corpus jobs over the tables of a data folder, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import alignment, decontaminate, exact_dedup, language_id, licenses, near_dedup, packing, quality, repeated_spans, toxicity, warc
from pitchlake.sources.tables import fresh_path, read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row each document is an exact copy of."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that benchmark items hold, and which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.match_items(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = decontaminate.hit_count()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
        decontaminate.digest_of().alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_path()).checkpoint())


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of each document."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of a new web archive of all pages, as read back from its files."""
    path = fresh_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).drop("payload")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's id puts it into the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out(4, 2)))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit(docs.filter(~held_out(3, 1)), tokenizer_path(PIECE_TOKENIZER))
    return language_id.predict(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labels."""
    described = quality.describe(read_table(spark, data_dir, "documents")).checkpoint()
    model = quality.Discriminant(described, read_table(spark, data_dir, "labels").filter(~held_out(3, 1)))
    return quality.score(described, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    found = near_dedup.find_groups(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "group_id", "group_size", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere too."""
    return repeated_spans.cut_repeated(read_table(spark, data_dir, "documents")).drop("kept")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer correspond in each document."""
    found = alignment.align(read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
