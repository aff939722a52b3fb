"""Landing-folder checks, loads and exports."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from pitchlake.plans import ingest
from pitchlake.sources import landing
from tests.conftest import assert_same_bag, duck_rows, odd_dir, sf_dir

SQL_CASES = [
    (ingest.snapshot_file_listing, ingest.SNAPSHOT_FILE_LISTING_SQL),
    (ingest.snapshot_header_check, ingest.SNAPSHOT_HEADER_CHECK_SQL),
    (ingest.export_snapshot_csv, ingest.EXPORT_SNAPSHOT_CSV_SQL),
    (ingest.export_narrowed_snapshot, ingest.NARROW_EXPORT_SQL),
    (ingest.roster_questions_report, ingest.ROSTER_QUESTIONS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = sf_dir("0.01") if where == "sf" else odd_dir()
    assert_same_bag(job(spark, d).collect(), duck_rows(sql, d), digits=9)


SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("long_name", T.StringType()),
    T.StructField("height_cm", T.IntegerType()),
    T.StructField("weight_kg", T.IntegerType()),
    T.StructField("value_eur", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Made-up rows with text that stresses CSV quoting.
ROWS = [
    (1, 'Ana "Pé" Ortiz, Jr.', 180, 75, 1.0000000000000002, dt.datetime(2021, 1, 1, 0, 0, 0, 123456)),
    (2, "line one\nline two ", 170, 65, None, dt.datetime(2020, 5, 5, 5, 5, 5, 1)),
    (3, "", 190, 90, 1e-300, dt.datetime(2019, 1, 1)),
    (4, None, None, 80, -0.0, dt.datetime(2018, 12, 31, 23, 59, 59, 999999)),
]


def _landing(spark, root):
    df = spark.createDataFrame(ROWS, SCHEMA)
    folder = f"{root}/landing"
    for year, order in [(15, SCHEMA.fieldNames()), (19, ["player_id", "long_name", "weight_kg", "height_cm", "value_eur", "loaded_at"])]:
        landing.write_csv(df.select(*order).coalesce(1), f"{root}/staging{year}")
        fs, _ = landing._fs(spark, root)
        jvm = spark.sparkContext._jvm
        part = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/staging{year}"))
                if s.getPath().getName().startswith("part-")][0]
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
        fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{folder}/players_{year}.csv"))
    return folder


def test_load_aligns_columns_by_name(spark, tmp_path):
    folder = _landing(spark, str(tmp_path))
    (tmp_path / "landing" / "notes.txt").write_text("not a snapshot\n")
    out = landing.load_snapshots(spark, folder, SCHEMA, str(tmp_path / "store"), multi_line=True)
    got = sorted((r.year, r.player_id, r.long_name, r.height_cm, r.weight_kg, r.value_eur, r.loaded_at)
                 for r in out.collect())
    want = sorted((y, *r[:5], r[5]) for y in (15, 19) for r in ROWS)
    assert got == want
    assert out.select("id").distinct().count() == len(want)
    assert set(out.select("source_file").distinct().toPandas().source_file) == {"players_15.csv", "players_19.csv"}


def test_a_year_in_parts_is_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "ROWS_PER_FILE", 1)
    landing.write_csv(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), str(tmp_path / "landing" / "players_17.csv"))
    assert len(list(tmp_path.glob("landing/players_17.csv/part-*"))) == len(ROWS)
    got = landing.read_snapshot_csvs(spark, str(tmp_path / "landing"), SCHEMA, multi_line=True)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((*r, "players_17.csv", 17) for r in ROWS), key=str)


def test_bad_snapshot_name_is_an_error(spark, tmp_path):
    folder = _landing(spark, str(tmp_path))
    (tmp_path / "landing" / "players_2021.csv").write_text("x\n")
    with pytest.raises(ValueError):
        landing.read_snapshot_csvs(spark, folder, SCHEMA, multi_line=True)


def test_materialize_reuses_complete_copy_and_rebuilds_incomplete(spark, tmp_path):
    folder = _landing(spark, str(tmp_path))
    store = str(tmp_path / "store")
    first = sorted(map(tuple, landing.materialize_snapshots(spark, folder, SCHEMA, store, multi_line=True).collect()))
    again = sorted(map(tuple, landing.materialize_snapshots(spark, folder, SCHEMA, store, multi_line=True).collect()))
    assert first == again
    (tmp_path / "store" / "_SUCCESS").unlink()  # as if a run had stopped before committing
    rebuilt = landing.materialize_snapshots(spark, folder, SCHEMA, store, multi_line=True)
    assert rebuilt.count() == len(first)
    assert (tmp_path / "store" / "_SUCCESS").exists()


def test_materialize_takes_a_year_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "ROWS_PER_FILE", 2)
    landing.write_csv(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), str(tmp_path / "landing" / "players_18.csv"))
    for _ in range(2):
        stored = landing.materialize_snapshots(spark, str(tmp_path / "landing"), SCHEMA, str(tmp_path / "store"), multi_line=True)
        assert sorted((r.player_id, r.source_file, r.year) for r in stored.collect()) == [(i, "players_18.csv", 18) for i in (1, 2, 3, 4)]


def test_csv_round_trip_keeps_odd_text(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    monkeypatch.setattr(landing, "ROWS_PER_FILE", 2)
    landing.write_csv(df.coalesce(1), str(tmp_path / "csv"))
    assert len(list(tmp_path.glob("csv/part-*"))) == 2  # a task reads whole files, so these stay small
    back = landing.read_csv(spark, str(tmp_path / "csv"), SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_header_check_verdicts(spark):
    files = spark.createDataFrame(
        [("a", "x,y,z"), ("b", "y,x,z"), ("c", "x,y"), ("d", "x,y,z,w"), ("e", None)], "file_path string, header_line string"
    )
    got = {r.file_path: (r.n_columns, r.missing, r.extra, r.verdict) for r in landing.header_check(files, ["x", "y", "z"]).collect()}
    assert got == {"a": (3, 0, 0, "exact"), "b": (3, 0, 0, "reordered"), "c": (2, 1, 0, "mismatch"), "d": (4, 0, 1, "mismatch")}


def test_split_reads_of_single_line_files(spark, tmp_path):
    single_line = [r for r in ROWS if r[1] is None or "\n" not in r[1]]
    df = spark.createDataFrame(single_line, SCHEMA)
    folder = str(tmp_path / "landing")
    landing.write_csv(df.coalesce(1), str(tmp_path / "staging"))
    fs, _ = landing._fs(spark, str(tmp_path))
    jvm = spark.sparkContext._jvm
    part = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(str(tmp_path / "staging")))
            if s.getPath().getName().startswith("part-")][0]
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
    fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{folder}/players_16.csv"))
    got = landing.read_snapshot_csvs(spark, folder, SCHEMA).drop("source_file", "year")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(single_line, key=str)
