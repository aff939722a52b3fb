"""Rating trends agree with SQL."""

import pytest

from pitchlake.plans import trends
from tests.conftest import assert_same_bag, duck_rows, odd_dir, sf_dir

CASES = [
    (trends.rating_progression, trends.RATING_PROGRESSION_SQL),
    (trends.league_year_summary, trends.LEAGUE_YEAR_SUMMARY_SQL),
    (trends.club_transfers, trends.CLUB_TRANSFERS_SQL),
    (trends.nation_squad_strength, trends.NATION_SQUAD_STRENGTH_SQL),
    (trends.position_rating_profile, trends.POSITION_RATING_PROFILE_SQL),
    (trends.loan_network, trends.LOAN_NETWORK_SQL),
    (trends.age_curve, trends.AGE_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = sf_dir("0.01") if where == "sf" else odd_dir()
    assert_same_bag(job(spark, d).collect(), duck_rows(sql, d), digits=6)


def test_rating_potential_gap_against_pandas(spark):
    import pandas as pd

    d = sf_dir("0.01")
    cur = pd.read_parquet(f"{d}/player_snapshots.parquet").sort_values("loaded_at", ascending=False, kind="stable")
    cur = cur.drop_duplicates(["player_id", "source_file"])
    cur["year"] = cur["source_file"].str.extract(r"players_(\d{2})\.csv$")[0].astype(int)
    young = cur[cur.age < 23].assign(gap=lambda t: t.potential - t.overall, league=lambda t: t.league_name.fillna("<none>"))
    groups = {k: g.gap.to_numpy() for k, g in young.groupby(["year", "league"])}
    got = trends.rating_potential_gap(spark, d).collect()
    assert len(got) == len(groups)
    for r in got:
        v = groups[(r.year, r.league_name if r.league_name is not None else "<none>")]
        assert r.players == len(v) and abs(r.mean_gap - v.mean()) < 1e-9
        for q, val in ((0.25, r.q1_gap), (0.5, r.median_gap), (0.75, r.q3_gap)):
            lo, hi = (v < val).sum(), (v <= val).sum()
            assert val in set(v) and lo - 0.01 * len(v) <= q * len(v) <= hi + 0.01 * len(v) + 1


def test_wage_value_outliers_against_pandas(spark):
    import pandas as pd

    d = sf_dir("0.01")
    cur = pd.read_parquet(f"{d}/player_snapshots.parquet").sort_values("loaded_at", ascending=False, kind="stable")
    cur = cur.drop_duplicates(["player_id", "source_file"])
    cur["year"] = cur["source_file"].str.extract(r"players_(\d{2})\.csv$")[0].astype(int)
    cur = cur[(cur.value_eur > 0) & cur.wage_eur.notna()]
    cur = cur.assign(ratio=cur.wage_eur / cur.value_eur, league=cur.league_name.fillna("<none>"))
    got = trends.wage_value_outliers(spark, d).collect()
    assert got
    by_group = {}
    for r in got:
        assert r.ratio < r.low_ratio or r.ratio > r.high_ratio
        by_group.setdefault((r.year, r.league_name if r.league_name is not None else "<none>"), []).append(r)
    for (year, league), rows in by_group.items():
        v = cur[(cur.year == year) & (cur.league == league)].ratio.to_numpy()
        lo, hi = rows[0].low_ratio, rows[0].high_ratio
        assert lo in set(v) and hi in set(v)
        assert len(rows) == ((v < lo) | (v > hi)).sum()
        for q, val in ((0.01, lo), (0.99, hi)):
            assert (v < val).sum() - 0.01 * len(v) - 1 <= q * len(v) <= (v <= val).sum() + 0.01 * len(v) + 1
