"""Yearly files without a given schema, and files whose columns differ, made up for the test."""

import pytest
from pyspark.sql import types as T

from pitchlake.sources import landing

FILES = {
    "players_21.csv": 'id,name,rate,born,seen,only,none\n1,"a, b\nc",3.0,2001-02-03,2020-01-01T00:00:00.5Z,07,\n2," x ",,2001-02-04,2020-01-01,"",\n',
    "players_22.csv": "name,id,rate,big,none\né,3,4,3000000000,\n89+3,4,1.0E7,1,\n",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    return str(tmp_path)


def test_types_are_found_from_all_files(spark, folder, tmp_path):
    found = landing.load_untyped_snapshots(spark, folder, f"{tmp_path}/stored").collect()
    assert {r.column_name: (r.data_type, r.n_values) for r in found} == {
        "id": ("int", 4), "name": ("string", 4), "rate": ("double", 3), "born": ("date", 2), "seen": ("timestamp", 2),
        "only": ("string", 1), "none": ("string", 0), "big": ("bigint", 2),
    }
    rows = {r.id: r for r in spark.read.parquet(f"{tmp_path}/stored").collect()}
    assert (rows[1].name, rows[2].name, rows[3].name, rows[4].rate, rows[3].year, rows[1].big) == ("a, b\nc", " x ", "é", 1e7, 22, None)


def test_differing_columns_are_the_callers_choice(spark, folder):
    schema = T.StructType.fromDDL("id int, name string, rate double, none string, big long")
    with pytest.raises(ValueError, match=r"players_21.csv: missing columns \['big'\], unexpected columns \['born', 'only', 'seen'\]"):
        landing.read_snapshot_csvs(spark, folder, schema, multi_line=True)
    rows = {r.id: r for r in landing.read_snapshot_csvs(spark, folder, schema, multi_line=True, allow_changes=True).collect()}
    assert rows[1].born == "2001-02-03" and rows[3].born is None and rows[3].big == 3_000_000_000 and rows[2].big is None


@pytest.fixture
def folder_in_parts(tmp_path):
    """Two years in parts, the older one without the column ``foot``."""
    for name, text in {"players_20.csv/part-0.csv": "id\n1\n", "players_20.csv/part-1.csv": "id\n2\n", "players_21.csv/part-0.csv": "id,foot\n3,Left\n"}.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    return str(tmp_path / "landing")


def test_years_in_parts_may_differ_in_columns(spark, folder_in_parts):
    schema = T.StructType.fromDDL("id int, foot string")
    rows = landing.read_snapshot_csvs(spark, folder_in_parts, schema, multi_line=True, allow_changes=True).collect()
    assert sorted((r.id, r.foot, r.year) for r in rows) == [(1, None, 20), (2, None, 20), (3, "Left", 21)]


def test_types_are_found_from_years_in_parts(spark, folder_in_parts, tmp_path):
    found = landing.load_untyped_snapshots(spark, folder_in_parts, f"{tmp_path}/stored").collect()
    assert {r.column_name: (r.data_type, r.n_values) for r in found} == {"id": ("int", 3), "foot": ("string", 1)}
