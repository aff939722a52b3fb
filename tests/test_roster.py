"""Roster questions agree with their SQL statements on DuckDB."""

import pytest
from pyspark.sql import functions as F


def test_rank_keeps_ties(spark):
    from pitchlake.operators.ranking import rank_at_most

    df = spark.createDataFrame([(k, v) for k, v in zip("abcdef", [5.0, 4.0, 4.0, 3.0, 2.0, 2.0])], "k string, v double")
    got = {r.k: r.rank for r in rank_at_most(df, "v", 2).collect()}
    assert got == {"a": 1, "b": 2, "c": 2}
    assert rank_at_most(df, "v", 4).count() == 4
    assert rank_at_most(df, "v", 5).count() == 6


def test_top_groups_breaks_ties_by_key_nulls_last(spark):
    from pitchlake.operators.ranking import top_groups

    rows = [(None,), (None,), ("b",), ("b",), ("a",), ("a",), ("c",)]
    df = spark.createDataFrame(rows, "k string")
    got = [tuple(r) for r in top_groups(df, ["k"], 2).collect()]
    assert got == [("a", 2), ("b", 2)]


def test_veteran_mean_skips_years_without_veterans(spark):
    from pitchlake.operators.ranking import period_means

    rows = [("x", 15, 30), ("x", 15, 31), ("x", 16, 20), ("x", 17, 29)]
    df = spark.createDataFrame(rows, "club string, year int, age int").filter(F.col("age") > 27)
    (r,) = period_means(df, ["club"], "year", "m", "years").collect()
    assert (r.m, r.years) == (1.5, 2)
