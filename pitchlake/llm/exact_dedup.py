"""Exact duplicates by sorting the content.

Texts are equal when they are the same after each run of white space has become
one space. Rows are dealt out by value ranges whose splitters Spark samples from
a short prefix of the normalised text and its SHA-256; each range is sorted on
disk as needed, which puts equal texts next to each other, and neighbours are
compared in full. Only built-in column functions run.

A text that very many rows share would fill one range. Such texts are looked for
in a sample of bounded size and their rows are dealt over many ranges; the
smallest id and the number of all their rows come from one more aggregate, which
each task begins on its own rows. The sample decides only where rows are worked
on, never the result.

Defined cases: a null text counts as empty; empty texts equal each other; null ids
sort after all others; of equal rows exactly one is kept; columns of the input
named like an output column are replaced by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE_RUN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"  # a single space already is what it would become
SAMPLE_ROWS = 100_000
HOT_SHARE = 0.002
SPLITS = 64

OUTPUT = ("keep_id", "group_size", "kept", "text_sha256")


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def frequent_texts(docs: DataFrame, text_col: str) -> list[str]:
    """SHA-256 of the texts that hold more than HOT_SHARE of a bounded sample (at most 1 / HOT_SHARE of them)."""
    rows = docs.count()
    sample = docs.select(text_col)
    if rows > SAMPLE_ROWS:
        sample = sample.sample(SAMPLE_ROWS / rows, seed=7)
    least = max(50, int(HOT_SHARE * min(rows, SAMPLE_ROWS)))
    digest = F.sha2(normalised(F.col(text_col)), 256)
    return [r[0] for r in sample.groupBy(digest.alias("d")).count().filter(F.col("count") > least).collect()]


def _compared(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with _keep, _rows, _first and _sha; no other column may begin with an underscore."""
    hot = frequent_texts(docs, text)
    norm = normalised(F.col(text))
    salt = F.pmod(F.xxhash64(key), F.lit(SPLITS)).cast("int")
    dealt = (
        docs.withColumn("_sha", F.sha2(norm, 256))
        .withColumn("_prefix", F.substring(norm, 1, 24))
        .withColumn("_salt", F.when(F.col("_sha").isin(hot), salt).otherwise(0) if hot else F.lit(0))
        .repartitionByRange("_prefix", "_sha", "_salt")
        .withColumn("_norm", norm)
    )
    equal = Window.partitionBy("_prefix", "_sha", "_salt", "_norm")
    by_id = equal.orderBy(F.col(key).asc_nulls_last())
    marked = dealt.select(
        *docs.columns,
        "_sha",
        F.first(key).over(by_id).alias("_keep"),
        (F.row_number().over(by_id) == 1).alias("_first"),
        F.count(F.lit(1)).over(equal).alias("_rows"),
    )
    if not hot:
        return marked
    whole = (
        docs.select(F.col(key).alias("_id"), F.sha2(norm, 256).alias("_sha"))
        .filter(F.col("_sha").isin(hot))
        .groupBy("_sha")
        .agg(F.min("_id").alias("_least"), F.count(F.lit(1)).alias("_all"))
    )
    split = F.col("_all").isNotNull()
    return marked.join(F.broadcast(whole), "_sha", "left").select(  # at most 1 / HOT_SHARE rows
        *docs.columns,
        "_sha",
        F.when(split, F.col("_least")).otherwise(F.col("_keep")).alias("_keep"),
        (F.col("_first") & (~split | F.col("_keep").eqNullSafe(F.col("_least")))).alias("_first"),
        F.when(split, F.col("_all")).otherwise(F.col("_rows")).alias("_rows"),
    )


def _numbered(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str, str]:
    """Columns by position, so that no name in the input can clash; and which are the id and the text."""
    at = [f"c{i}" for i in range(len(docs.columns))]
    return docs.toDF(*at), at[docs.columns.index(id_col)], at[docs.columns.index(text_col)]


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with keep_id, group_size, kept and text_sha256 for every row."""
    docs = docs.drop(*OUTPUT)
    found = _compared(*_numbered(docs, id_col, text_col))
    return found.select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)),
        F.col("_keep").alias("keep_id"),
        F.col("_rows").alias("group_size"),
        F.col("_first").alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with its own columns."""
    found = _compared(*_numbered(docs, id_col, text_col))
    return found.filter("_first").select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)))
