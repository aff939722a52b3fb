"""Pairwise correlations against pandas."""

import numpy as np
import pytest

from pitchlake.operators.correlation import pairwise_correlations


def test_missing_and_constant_values(spark):
    nan = float("nan")
    rows = [(1.0, 2, 5.0, None), (2.0, 4, 5.0, None), (nan, 9, 5.0, 1.0), (3.0, None, 5.0, None), (4.0, 7, 5.0, None)]
    df = spark.createDataFrame(rows, "b double, a int, c double, d double")
    got = {(r.column_a, r.column_b): (r.n_rows, r.correlation) for r in pairwise_correlations(df, df.columns).collect()}
    assert len(got) == 6
    assert got["a", "b"] == (3, pytest.approx(np.corrcoef([2, 4, 7], [1, 2, 4])[0, 1]))
    assert got["a", "c"] == (4, None) and got["a", "d"] == (1, None) and got["b", "d"] == (0, None)


def test_empty_table_has_no_correlation(spark):
    df = spark.createDataFrame([], "a double, b double")
    assert all(r.correlation is None and r.n_rows == 0 for r in pairwise_correlations(df, ["a", "b"]).collect())
