"""Distances between yearly snapshots, against pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchlake.operators import drift as compare


def distance(new: pd.Series, old: pd.Series, text: bool):
    new, old = new.dropna(), old.dropna()
    if new.empty or old.empty:
        return None
    if text:
        a, b = (x.value_counts(normalize=True) for x in (new, old))
        return a.sub(b, fill_value=0).abs().sum() / 2
    at = np.union1d(new, old)
    return max(abs((new.to_numpy()[:, None] <= at).mean(axis=0) - (old.to_numpy()[:, None] <= at).mean(axis=0)))


def test_emptied_columns_and_skipped_years(spark):
    rows = [(1, 1.0, "a"), (1, float("nan"), "A"), (1, 2.0, None), (4, None, "a"), (4, None, "a"), (6, 2.0, "b")]
    table = spark.createDataFrame(rows, "y int, number double, words string")
    counts = compare.value_counts(table, "y", {"number": F.col("number")}, {"words": F.col("words")})
    got = {(r.y, r.column_name): tuple(r[2:]) for r in compare.compare_periods(counts, "y").collect()}
    assert got == {
        (4, "number"): (1.0, pytest.approx(1 / 3), None), (6, "number"): (0.0, 1.0, None),
        (4, "words"): (0.0, pytest.approx(1 / 3), 0.5), (6, "words"): (0.0, 0.0, 1.0),
    }
    assert compare.compare_periods(counts.filter("y IS NULL"), "y").collect() == []
