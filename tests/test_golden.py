"""Small hand-made cases with known answers (all rows are made up for the tests)."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from pitchlake.operators import cleaning, features, profiling

ROWS = [
    (1, 21, 10.0, "Alder", 30, 2023.0, "GK"),
    (2, 21, 10.0, "Alder", 29, 2023.0, "SUB"),
    (3, 21, 10.0, "Alder", 28, 2024.0, "SUB"),
    (1, 22, 10.0, "Alder", 31, 2023.0, "GK"),
    (4, 22, 10.0, "Alder", 27, 2023.0, "SUB"),
    (5, 21, 20.0, "Birch", 27, 2023.0, None),
    (5, 22, 20.0, "Birch", 28, 2023.0, None),
    (6, 22, 20.0, "Birch", 33, 2023.0, None),
    (7, 22, 30.0, "Birch", 35, 2023.0, None),
    (8, 22, None, None, 34, None, None),
    (9, 22, 40.0, "Cedar", 22, 2025.0, None),
    (10, 20, 40.0, "Cedar", 20, 2022.0, None),
]


@pytest.fixture(scope="module")
def roster_dir(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    rows = [(p, f"players_{y}.csv", dt.datetime(2000 + y, 9, 1), cid, name, age, until, pos)
            for p, y, cid, name, age, until, pos in ROWS]
    schema = ("player_id long, source_file string, loaded_at timestamp, club_team_id double, club_name string, "
              "age int, club_contract_valid_until double, nation_position string")
    spark.createDataFrame(rows, schema).write.parquet(str(d / "player_snapshots.parquet"))
    return str(d)


def rows_of(xs):
    return sorted(xs, key=str)


def test_position_indicators_match_whole_tokens(spark):
    df = spark.createDataFrame([("LWB, ST",), ("ST, LW",), (None,)], "p string")
    out = cleaning.position_indicators(df, "p", ["LW", "LWB", "ST"])
    assert [tuple(r)[1:] for r in out.collect()] == [(0, 1, 1), (1, 0, 1), (0, 0, 0)]


def test_mode_imputer_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", None, None, None]], "c string")
    model = features.ModeImputer(inputCols=["c"]).fit(df)
    assert model.fills() == {"c": "a"}
    assert [r.c for r in model.transform(df).collect()] == ["b", "a", "b", "a", "a", "a", "a"]


def test_mean_imputer_truncates_integers_and_rejects_empty_columns(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "c int")
    out = features.Imputer(strategy="mean", inputCols=["c"], outputCols=["c"]).fit(df).transform(df)
    assert [r.c for r in out.collect()] == [1, 2, 2, 1]
    empty = spark.createDataFrame([(None,), (None,)], "c int")
    with pytest.raises(Exception):
        features.Imputer(strategy="mean", inputCols=["c"], outputCols=["c"]).fit(empty)


def test_fill_constants_by_type(spark):
    df = spark.createDataFrame([(None, float("nan"), None, None)], "i int, d double, t date, s string")
    assert tuple(cleaning.fill_constants(df).first()) == (0, 0.0, None, "NA")


def test_drop_sparse_columns(spark):
    df = spark.createDataFrame([(1, 1), (None, None), (None, None), (4, None)], "a int, b int")
    assert cleaning.drop_sparse_columns(df).columns == ["a"]


def test_indexer_and_one_hot(spark):
    df = spark.createDataFrame([(v,) for v in "ccba"], "c string")
    idx = StringIndexer(inputCol="c", outputCol="i", stringOrderType="frequencyDesc").fit(df).transform(df)
    got = {r.c: r.i for r in idx.collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}
    enc = OneHotEncoder(inputCol="i", outputCol="v", dropLast=True).fit(idx).transform(idx)
    vecs = {r.c: list(r.a) for r in enc.select("c", vector_to_array("v").alias("a")).collect()}
    assert vecs == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}


def test_scaler_divides_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (5.0, 5.0)], "x double, y double")
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="f").transform(df)
    out = StandardScaler(inputCol="f", outputCol="s", withMean=False, withStd=True).fit(vec).transform(vec)
    got = [list(r.a) for r in out.select(vector_to_array("s").alias("a")).collect()]
    assert got == [[0.5, 0.0], [1.5, 0.0], [2.5, 0.0]]


def test_narrow_types_by_range(spark):
    df = spark.createDataFrame([(-128, 0, -40000, 0), (127, 128, 5, 2**31)], "a int, b int, c int, d long")
    got = {r.column_name: r.narrow_type for r in profiling.narrow_numeric_types(df).collect()}
    assert got == {"a": "tinyint", "b": "smallint", "c": "int", "d": "bigint"}
