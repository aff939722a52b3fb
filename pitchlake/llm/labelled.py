"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_of_each_label(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> DataFrame:
    """About ``most`` labelled texts of each label at most, as (text, label, share), chosen by a hash of the id.

    A rare label keeps its texts however many others there are; ``share`` is the part of the label's texts that is
    chosen. Rows with a null id or label are left out; an id with several labels has its largest. Which
    rows are chosen depends on ids alone. Only the chosen ids, whose number is bounded, are sent to all tasks.
    """
    known = _known_labels(labels, id_col, label_col)
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("_id", F.lit(11)), F.lit(1 << 50)) / F.lit(float(1 << 50))
    chosen = known.join(F.broadcast(sizes), "label").filter(place * F.col("n") < most).select("_id", "label", F.least(F.lit(1.0), most / F.col("n")).alias("share"))
    return _with_texts(docs, chosen, id_col, text_col)


def _known_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    return labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("label"))


def _with_texts(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id").select("text", "label", "share")
