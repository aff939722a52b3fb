"""Pearson correlations of every pair of numeric columns, each pair over the rows that have both.

Thousands of pairs would be thousands of separate aggregates. Instead each task adds up
the pairs' sums as a few matrix products, and Spark adds the tasks' sums per pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ("n", "sum_a", "sum_b", "square_a", "square_b", "product")
# A variance below this share of the mean square is rounding: the column is constant there.
ROUNDING = 1e-12


def _pair_sums(names: Sequence[str], centres: np.ndarray):
    first, second = np.triu_indices(len(names), k=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(SUMS), len(first)))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - centres
            has = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x)
            sums, squares = x.T @ has, (x * x).T @ has
            total += [
                (has.T @ has)[first, second], sums[first, second], sums[second, first],
                squares[first, second], squares[second, first], (x.T @ x)[first, second],
            ]
        labels = [pa.array([names[i] for i in side], pa.string()) for side in (first, second)]
        yield pa.RecordBatch.from_arrays([*labels, *map(pa.array, total)], names=["column_a", "column_b", *SUMS])

    return run


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_a, column_b, n_rows, correlation) per unordered pair of ``columns``, column_a the smaller name.

    Null and NaN count as missing. The correlation is null for fewer than two common
    rows and where either column is constant in them.
    """
    names = sorted(columns)
    values = df.select(*[F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))), F.lit(float("nan"))).alias(c)
                         for c in names])
    # Sums of values near zero lose no digits; whole numbers stay whole.
    means = values.agg(*[F.round(F.avg(F.nanvl(c, F.lit(None)))).alias(c) for c in names]).first()
    centres = np.array([m or 0.0 for m in means])
    schema = "column_a string, column_b string, " + ", ".join(f"{s} double" for s in SUMS)
    pairs = values.mapInArrow(_pair_sums(names, centres), schema).groupBy("column_a", "column_b").agg(
        *[F.sum(s).alias(s) for s in SUMS]
    )
    n = F.col("n")

    def spread(side: str):
        square = n * F.col(f"square_{side}")
        variance = square - F.col(f"sum_{side}") ** 2
        return F.when(variance > ROUNDING * square, variance)

    r = (n * F.col("product") - F.col("sum_a") * F.col("sum_b")) / (F.sqrt(spread("a")) * F.sqrt(spread("b")))
    bounded = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return pairs.select("column_a", "column_b", n.cast("bigint").alias("n_rows"), bounded.alias("correlation"))
