"""The best line-ups, against all possible ones."""

from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from pitchlake.operators.lineup import best_lineups, best_places
from pitchlake.plans import scouting
from tests.conftest import sf_dir


def highest_sum(values: np.ndarray):
    people, places = values.shape
    sums = [values[list(p), range(places)].sum() for p in permutations(range(people), places)]
    known = [s for s in sums if not np.isnan(s)]
    return max(known) if known else None


def test_places_against_all_assignments():
    made = np.random.default_rng(5)
    impossible = 0
    for _ in range(300):
        values = made.integers(0, 6, (made.integers(1, 7), 4)).astype(float)
        values[made.random(values.shape) < 0.35] = np.nan
        chosen, best = best_places(values), highest_sum(values)
        impossible += best is None
        assert (chosen is None) == (best is None)
        if chosen is not None:
            assert len(set(chosen)) == 4 and values[chosen, range(4)].sum() == best
    assert 0 < impossible < 300


def test_line_ups_of_large_and_small_teams(spark):
    made = np.random.default_rng(6)
    rows = [(team, p, *(int(v) if v < 90 else None for v in made.integers(0, 100, 3))) for team, n in ((1, 40), (2, 3), (3, 2)) for p in range(n)]
    rows += [(None, p, p, p, p) for p in range(3)]
    table = spark.createDataFrame(rows, "team int, p long, a int, b int, c int")
    got = best_lineups(table, ["team"], "p", {c: F.col(c) for c in "abc"}).toPandas()
    for team, size in ((1, 40), (2, 3), (3, 2)):
        values = np.array([[np.nan if v is None else v for v in r[2:]] for r in rows if r[0] == team], dtype=float)
        mine, best = got[got.team == team], highest_sum(values)
        assert len(mine) == (0 if best is None else 3)
        if best is not None:
            assert set(mine.total) == {best} and mine.rating.sum() == best and mine.p.nunique() == 3
    assert set(got[got.team.isna()].total) == {3}


def test_national_elevens_are_whole(spark):
    got = scouting.national_best_eleven(spark, sf_dir("0.01")).toPandas()
    teams = got.groupby(["nationality_id", "year"])
    assert len(got) and (teams.player_id.nunique() == 11).all() and (teams.position.nunique() == 11).all()
    assert (teams.rating.sum() == teams.total.first()).all()
