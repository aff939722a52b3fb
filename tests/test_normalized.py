"""Columns placed by the keys that determine them."""

import math

import pytest
from pyspark.sql import functions as F

from pitchlake.operators import normalization
from pitchlake.plans import normalized
from tests.conftest import odd_dir


def plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def test_null_and_nan_are_values_of_their_own(spark):
    nan = float("nan")
    rows = [(None, nan, None, 1.0, "a"), (None, nan, 2.0, 1.0, "a"), (1.0, None, nan, nan, "b"), (1.0, None, nan, nan, "b ")]
    table = spark.createDataFrame(rows, "k double, a double, b double, c double, d string")
    assert normalization.determined_columns(table, ["k"], ["a", "b", "c", "d"]) == ["a", "c"]
    assert normalization.determined_columns(table.limit(0), ["k"], ["a"]) == ["a"]


@pytest.mark.parametrize("changed, differing", [((2, None), 0), ((2, 5), 1), ((3, None), 2)])
def test_differences_are_counted(spark, changed, differing):
    table = spark.createDataFrame([(1, 1), (2, None)], "k int, v int")
    other = spark.createDataFrame([(1, 1), changed], "k int, v int")
    assert normalization.count_differences(table, other, ["k"]) == differing


def test_fingerprints_stand_for_the_values(spark):
    nan = float("nan")
    rows = [(None, 1, nan), (1, None, nan), (1, None, None), (None, 1, nan), (1, 1, 0.0), (1, 1, -0.0)]
    table = spark.createDataFrame(rows, "a int, b int, c double")
    marks = [tuple(r[0]) for r in table.select(normalization.fingerprint(["a", "b", "c"])).collect()]
    assert len(set(marks)) == 4 and marks[0] == marks[3] and marks[4] == marks[5]


def test_a_lost_value_is_found(spark):
    """Each stored table with one value changed no longer joins back to the rows."""
    rows = spark.createDataFrame(
        [(p, f"players_{y}.csv", float(p % 2), 7, f"c{p % 2}{y}", "land", f"p{p}", y * p) for p in (1, 2, 3) for y in (21, 22)],
        "player_id long, source_file string, club_team_id double, nationality_id int, club string, nation string, name string, v int",
    )
    assigned = {"nation": ["nation"], "club_year": ["club"], "player": ["name"], "player_year": ["v"]}
    foreign = ["nationality_id", "club_team_id"]
    stored = {
        name: rows.select(*dict.fromkeys([*key, *(foreign if name == "player_year" else ()), *assigned[name]])).dropDuplicates(list(key))
        for name, key in normalized.TABLE_KEYS.items()
    }
    assert normalized._count_lost(rows, stored, assigned, foreign) == 0
    for name, lost in {"nation": 6, "club_year": 1, "player": 2, "player_year": 1}.items():
        (column,) = assigned[name]
        least = stored[name].agg({column: "min"}).first()[0]
        changed = stored[name].withColumn(column, F.when(F.col(column) != least, F.col(column)))
        assert normalized._count_lost(rows, {**stored, name: changed}, assigned, foreign) == lost


def test_tables_are_compared_without_their_wide_rows(spark, monkeypatch):
    compared, count = [], normalization.count_differences

    def recorded(left, right, key):
        compared.extend([left.columns, right.columns])
        return count(left, right, key)

    monkeypatch.setattr(normalization, "count_differences", recorded)
    normalized.normalized_tables(spark, odd_dir())
    assert compared == [["player_id", "source_file", "values"]] * 2
