"""Profiles agree with SQL on DuckDB, or with a brute-force pandas computation."""


import numpy as np
import pandas as pd
import pytest

from pitchlake.plans import profiles
from pitchlake.presets import RATING_COLUMNS
from tests.conftest import assert_same_bag, duck_rows, odd_dir, sf_dir

SQL_CASES = [
    (profiles.null_profile, profiles.NULL_PROFILE_SQL),
    (profiles.null_profile_by_year, profiles.NULL_PROFILE_BY_YEAR_SQL),
    (profiles.sparse_columns, profiles.SPARSE_COLUMNS_SQL),
    (profiles.column_modes, profiles.COLUMN_MODES_SQL),
    (profiles.position_vocabulary, profiles.POSITION_VOCABULARY_SQL),
    (profiles.snapshot_year_counts, profiles.SNAPSHOT_YEAR_COUNTS_SQL),
    (profiles.duplicate_key_report, profiles.DUPLICATE_KEY_REPORT_SQL),
    (profiles.latest_snapshot_rows, profiles.LATEST_SNAPSHOT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = sf_dir("0.01") if where == "sf" else odd_dir()
    assert_same_bag(job(spark, d).collect(), duck_rows(sql, d))


def landed(d):
    return pd.read_parquet(f"{d}/player_snapshots.parquet")


def current(d):
    df = landed(d).sort_values("loaded_at", ascending=False, kind="stable")
    df = df.drop_duplicates(["player_id", "source_file"])
    df["year"] = df["source_file"].str.extract(r"players_(\d{2})\.csv$")[0].astype(int)
    return df


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_numeric_ranges_brute_force(spark, where):
    d = sf_dir("0.01") if where == "sf" else odd_dir()
    raw = landed(d)
    got = {r.column_name: (r.min_value, r.max_value, r.n_values) for r in profiles.numeric_ranges(spark, d).collect()}
    numeric = [c for c in raw.columns if pd.api.types.is_numeric_dtype(raw[c]) and not pd.api.types.is_bool_dtype(raw[c])]
    assert set(got) == set(numeric)
    for c in numeric:
        v = raw[c].dropna()
        v = v[~np.isnan(v.astype(float))]
        exp = (float(v.min()), float(v.max()), len(v)) if len(v) else (None, None, 0)
        assert got[c] == exp, c


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_narrow_types_brute_force(spark, where):
    d = sf_dir("0.01") if where == "sf" else odd_dir()
    raw = landed(d)
    got = {r.column_name: (r.source_type, r.narrow_type) for r in profiles.narrow_numeric_types(spark, d).collect()}
    import pyarrow.parquet as pq

    arrow_types = {f.name: str(f.type) for f in pq.read_schema(f"{d}/player_snapshots.parquet")}
    names = {"int64": "bigint", "int32": "int", "double": "double"}
    for c, (src, narrow) in got.items():
        assert src == names[arrow_types[c]]
        v = raw[c].dropna().astype(float)
        if len(v) == 0:
            assert narrow == src
            continue
        if np.all(np.isfinite(v)) and np.all(v == np.floor(v)):
            lo, hi = v.min(), v.max()
            exp = next(n for n, b in [("tinyint", 7), ("smallint", 15), ("int", 31), ("bigint", 63)]
                       if lo >= -(2**b) and hi <= 2**b - 1)
        else:
            finite = v[~np.isnan(v)]
            exp = "float" if np.all(finite.astype(np.float32).astype(np.float64) == finite) else "double"
        assert narrow == exp, c


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_constraint_report_brute_force(spark, where):
    d = sf_dir("0.01") if where == "sf" else odd_dir()
    raw = landed(d)
    specs = pd.read_parquet(f"{d}/column_specs.parquet")
    got = {(r.rule, r.column_name): r.violations for r in profiles.constraint_report(spark, d).collect()}
    exp = {}
    for s in specs.itertuples():
        if s.column_name not in raw.columns:
            continue
        if s.required:
            exp[("required", s.column_name)] = int(raw[s.column_name].isna().sum())
        if not pd.isna(s.max_length):
            lengths = raw[s.column_name].dropna().astype(str).str.len()
            exp[("max_length", s.column_name)] = int((lengths > s.max_length).sum())
    exp[("natural_key", "player_id, year")] = len(raw) - len(raw.drop_duplicates(["player_id", "source_file"]))
    assert got == exp


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_columns_with_nulls_brute_force(spark, where):
    d = sf_dir("0.01") if where == "sf" else odd_dir()
    cur = current(d)
    specs = pd.read_parquet(f"{d}/column_specs.parquet")
    cols = [c for c in specs[specs.role == "continuous"].column_name if c != "year"]
    exp = {}
    for c in cols:
        if c in RATING_COLUMNS:
            base = cur[c].str.split(r"[+-]", regex=True).str[0]
            ok = base.str.fullmatch(r"[0-9]+").eq(True)
            n = int((~ok).sum())
        else:
            n = int(cur[c].isna().sum())
        if n:
            exp[c] = n
    got = {r.column_name: r.n_missing for r in profiles.columns_with_nulls(spark, d).collect()}
    assert got == exp


def test_approximate_profiles_within_bounds(spark):
    d = sf_dir("0.01")
    raw = landed(d)
    raw["year"] = raw["source_file"].str.extract(r"players_(\d{2})\.csv$")[0].astype(int)
    raw["league"] = raw.league_name.fillna("<none>")
    exact = raw.groupby(["year", "league"]).agg(p=("player_id", "nunique"), n=("player_id", "size"))
    for r in profiles.approx_distinct_players(spark, d).collect():
        e = exact.loc[(r.year, r.league_name if r.league_name is not None else "<none>")]
        assert r.n_rows == e.n
        assert abs(r.distinct_players - e.p) <= 0.05 * e.p
    cur = current(d)
    for r in profiles.approx_value_quantiles(spark, d).collect():
        v = cur.loc[cur.year == r.year, r.column_name].dropna().to_numpy()
        assert r.n_values == len(v)
        assert r.value in set(v)
        # With repeated values a value spans the ranks (count below it, count at most it].
        lo, hi = (v < r.value).sum(), (v <= r.value).sum()
        target, slack = r.quantile * len(v), 0.01 * len(v)
        assert lo - slack <= target <= hi + slack
