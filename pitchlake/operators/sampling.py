"""Sampling and train/validation/test splits.

The keyed forms hash each row's key with a salt and seed
(``functions.columns.unit_hash``), so the same rows are chosen on any
cluster layout, after any task retry and on every rerun; they are the
default. The random forms are Spark's seeded ``sample`` and
``randomSplit``, whose choice depends on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.columns import unit_hash

SPLIT_NAMES = ("train", "validation", "test")


def sample_rows(
    df: DataFrame, fraction: float, seed: int, keys: Sequence[str] | None = None, salt: str = "sample"
) -> DataFrame:
    """Keep about ``fraction`` of the rows: by keyed hash when ``keys`` are given, else ``df.sample``."""
    if keys:
        return df.filter(unit_hash(f"{salt}:{seed}", *keys) < fraction)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def split_rows(
    df: DataFrame,
    weights: Sequence[float] = (0.6, 0.2, 0.2),
    seed: int = 3407,
    keys: Sequence[str] | None = None,
    names: Sequence[str] = SPLIT_NAMES,
    split_col: str = "split",
) -> DataFrame:
    """Label every row with its split by cumulative weight bands.

    With ``keys`` the band comes from the keyed hash 'split:<seed>:key...';
    without, from ``randomSplit`` with the seed, whose parts are unioned
    back with their names.
    """
    total = float(sum(weights))
    if keys:
        u = unit_hash(f"split:{seed}", *keys)
        edge, expr = 0.0, None
        for w, name in zip(weights[:-1], names[:-1]):
            edge += w / total
            expr = F.when(u < edge, name) if expr is None else expr.when(u < edge, name)
        return df.withColumn(split_col, expr.otherwise(names[-1]))
    parts = df.randomSplit([w / total for w in weights], seed)
    out = None
    for part, name in zip(parts, names):
        labelled = part.withColumn(split_col, F.lit(name))
        out = labelled if out is None else out.unionByName(labelled)
    return out
