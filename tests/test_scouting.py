"""Similar players against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake.operators.neighbours import nearest_rows
from pitchlake.plans import scouting
from tests.conftest import odd_dir, sf_dir


def true_distances(ids, x, count):
    """{id: rising distances of the nearest others}, from all pairs."""
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    return dict(zip(ids, np.sort(d, axis=1)[:, :count]))


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_similar_players_are_the_nearest(spark, where):
    d = sf_dir("0.01") if where == "sf" else odd_dir()
    profiles = scouting.player_profiles(spark, d).filter("year = 21").toPandas()
    want = true_distances(profiles.player_id, np.stack(profiles.profile), 10)
    got = scouting.similar_players(spark, d).filter("year = 21").toPandas().sort_values("position")
    assert set(got.player_id) == set(want)
    for player, near in got.groupby("player_id"):
        assert list(near.position) == list(range(1, 11)) and near.similar_player_id.is_unique
        assert player not in set(near.similar_player_id)
        assert np.allclose(near.distance, want[player])


def test_many_leaves_stay_close_to_the_truth(spark):
    profiles = scouting.player_profiles(spark, sf_dir("0.01"))
    rows = profiles.select(F.concat_ws("-", "player_id", "year").alias("id"), "profile").checkpoint()
    got = nearest_rows(rows, F.lit(0), "id", "profile", leaf_rows=800)
    found = {r.position: r.d for r in got.groupBy("position").agg(F.avg("distance").alias("d")).collect()}
    table = rows.toPandas()
    x = np.stack(table.profile)
    norms = (x * x).sum(axis=1)
    d = np.maximum(norms[:, None] + norms[None, :] - 2 * x @ x.T, 0)
    np.fill_diagonal(d, np.inf)
    want = np.sqrt(np.sort(np.partition(d, 10, axis=1)[:, :10], axis=1)).mean(axis=0)
    assert got.count() == 10 * len(table)
    assert all(found[i + 1] <= 1.1 * want[i] for i in range(10))


def test_only_the_small_table_of_leaves_is_broadcast(spark):
    plan = scouting.similar_players(spark, sf_dir("0.01"))._jdf.queryExecution().executedPlan().toString()
    join = next(line for line in plan.splitlines() if "BroadcastHashJoin" in line)
    assert "BuildRight" in join


def test_equal_rows_small_groups_and_none(spark):
    made = "team string, id long, v array<double>"
    rows = [("many", i, [1.0, 1.0]) for i in range(300)] + [("many", 300 + i, [float(i), 9.0]) for i in range(5)]
    rows += [("two", 1, [0.0, 0.0]), ("two", 2, [3.0, 4.0]), ("one", 1, [0.0, 0.0]), (None, 1, [0.0, 1.0]), (None, 2, [0.0, 0.0])]
    got = nearest_rows(spark.createDataFrame(rows, made), F.col("team"), "id", "v", count=3, leaf_rows=20).collect()
    assert sum(r.group == "many" for r in got) == 3 * 305
    assert all(r.distance == 0 for r in got if r.group == "many" and r.id < 300)
    assert sorted((r.group or "", r.id, r.other, r.distance) for r in got if r.group != "many") == [
        ("", 1, 2, 1.0), ("", 2, 1, 1.0), ("two", 1, 2, 5.0), ("two", 2, 1, 5.0)]
    assert nearest_rows(spark.createDataFrame([], made), F.col("team"), "id", "v").count() == 0
