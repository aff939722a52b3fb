"""Streaming jobs on small made-up landings: corrections, repeats, restarts."""

import datetime as dt

import pytest

from pitchlake.plans import streams
from pitchlake.sources.current_table import CurrentTable
from tests.conftest import assert_same_bag, odd_dir

SCHEMA = (
    "player_id long, overall int, value_eur double, wage_eur double, club_team_id double, club_name string, "
    "club_contract_valid_until double, long_name string, source_file string, loaded_at timestamp"
)


def t(day):
    return dt.datetime(2021, 1, day, 12, 0, 0, 123456)


# Made-up landed rows: player 1 moves club in a later correction, player 2 arrives twice
# (an identical repeat), player 3's correction lands before its original version.
FILES = [
    [(1, 70, 1.0, 1.0, 10.0, "A", 2023.0, "One", "players_22.csv", t(1)),
     (2, 60, 2.0, 2.0, 20.0, "B", 2023.0, "Two", "players_22.csv", t(1)),
     (3, 65, 3.0, 3.0, None, None, None, "Three", "players_21.csv", t(5))],
    [(2, 60, 2.0, 2.0, 20.0, "B", 2023.0, "Two", "players_22.csv", t(1)),
     (1, 71, 1.5, 1.5, 20.0, "B", 2024.0, "One", "players_22.csv", t(3)),
     (3, 64, 3.0, 3.0, 30.0, "C", 2022.0, "Three", "players_21.csv", t(2))],
]


def _land(spark, folder, i):
    spark.createDataFrame(FILES[i], SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/f{i}")


def _run_in_two_phases(spark, tmp_path, run):
    landed, work = str(tmp_path / "landed"), str(tmp_path / "work")
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landed, 0)
    run(spark, f"{landed}/*", schema, work)
    _land(spark, landed, 1)
    run(spark, f"{landed}/*", schema, work)
    return work


def test_current_table_stream(spark, tmp_path):
    work = _run_in_two_phases(spark, tmp_path, streams.run_current_table)
    got = {(r.player_id, r.year): (r.overall, r.loaded_at) for r in streams.current_table_result(spark, work).collect()}
    assert got == {(1, 22): (71, t(3)), (2, 22): (60, t(1)), (3, 21): (65, t(5))}


def test_club_counts_retract_superseded_versions(spark, tmp_path):
    work = _run_in_two_phases(spark, tmp_path, streams.run_club_counts)
    got = {(r.year, r.club_team_id, r.club_name): r.players for r in streams.club_counts_result(spark, work).collect()}
    assert got == {(22, 20.0, "B"): 2, (21, None, None): 1}


def test_expiring_counts_follow_corrections(spark, tmp_path):
    work = _run_in_two_phases(spark, tmp_path, streams.run_expiring_counts)
    got = [tuple(r) for r in streams.expiring_contracts_result(spark, work).collect()]
    assert got == [(20.0, "B", 1)]


def test_merging_again_changes_nothing(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "table"))
    first, second = (spark.createDataFrame(f, SCHEMA) for f in FILES)
    table.merge(first)
    merged = table.merge(second)
    assert table.merge(second) == merged and table.merge(first) == merged
    assert {(r.player_id, r.year): r.overall for r in table.read().collect()} == {(1, 22): 71, (2, 22): 60, (3, 21): 65}
    stored = sum(spark.read.parquet(f"{table.path}/{f}").count() for f in merged.folders.values())
    assert stored == 3  # superseded rows are gone


def test_readers_keep_their_version_during_a_merge(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "table"), buckets=2)
    table.merge(spark.createDataFrame(FILES[0], SCHEMA))
    old = table.read()  # planned before the merge, run after it
    table.merge(spark.createDataFrame(FILES[1], SCHEMA))
    assert {r.player_id: r.overall for r in old.collect()} == {1: 70, 2: 60, 3: 65}
    assert {r.player_id: r.overall for r in table.read().collect()} == {1: 71, 2: 60, 3: 65}
    assert table.superseded_folders(keep=2) == [] and len(table.superseded_folders(keep=1)) == 1


def test_a_repeated_batch_sees_the_table_before_it(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "table"))
    table.merge(spark.createDataFrame(FILES[0], SCHEMA), 0)
    for _ in range(2):
        changed = table.changes(spark.createDataFrame(FILES[1], SCHEMA), 1, carry=["club_name"]).collect()
        assert [(r.player_id, r.club_name, r.previous.club_name) for r in changed] == [(1, "B", "A")]
        table.merge(spark.createDataFrame(FILES[1], SCHEMA), 1)
    with pytest.raises(ValueError, match="already holds"):
        table.merge(spark.createDataFrame(FILES[1], SCHEMA), 0)


def test_keys_and_versions_can_be_null_and_columns_can_join(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "table"))
    table.merge(spark.createDataFrame([], "player_id long, source_file string, loaded_at timestamp, overall int"))
    assert table.read().count() == 0
    made = "player_id long, source_file string, loaded_at timestamp, overall int"
    table.merge(spark.createDataFrame([(None, None, None, 1), (7, "a b/c.csv", t(1), 2)], made))
    table.merge(spark.createDataFrame([(None, None, t(2), 3, "x")], f"{made}, note string"))
    assert {(r.player_id, r.overall, r.note) for r in table.read().collect()} == {(None, 3, "x"), (7, 2, None)}


@pytest.mark.parametrize("cut", ["1990-01-01 00:00:00", "2021-01-01 00:00:00", "2100-01-01 00:00:00"])
def test_merge_gives_the_current_rows_for_any_cut(spark, cut):
    from pitchlake.plans.profiles import latest_snapshot_rows

    merged = streams.merge_snapshot_updates(spark, odd_dir(), cut)
    assert_same_bag(merged.collect(), [tuple(r) for r in latest_snapshot_rows(spark, odd_dir()).drop("versions").collect()])


def test_a_merge_moves_the_rows_once(spark, tmp_path):
    rows = spark.createDataFrame(FILES[0], SCHEMA)
    plan = CurrentTable(spark, str(tmp_path))._current_by_part(rows, 16)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
