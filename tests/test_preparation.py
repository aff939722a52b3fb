"""Cleaning and feature preparation agree with SQL or with a pandas re-computation."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from pitchlake.plans import preparation as prep
from pitchlake.presets import POSITION_TOKENS, RATING_COLUMNS
from tests.conftest import assert_same_bag, duck_rows, odd_dir, sf_dir

SQL_CASES = [
    (prep.parse_ratings, prep.PARSE_RATINGS_SQL),
    (prep.position_indicators, prep.POSITION_INDICATORS_SQL),
    (prep.impute_mode, prep.IMPUTE_MODE_SQL),
    (prep.fill_constants, prep.FILL_CONSTANTS_SQL),
    (prep.clean_table, prep.CLEAN_TABLE_SQL),
    (prep.sample_players, prep.SAMPLE_PLAYERS_SQL),
    (prep.split_assignments, prep.SPLIT_ASSIGNMENTS_SQL),
    (prep.nominal_indexes, prep.NOMINAL_INDEXES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = sf_dir("0.01") if where == "sf" else odd_dir()
    assert_same_bag(job(spark, d).collect(), duck_rows(sql, d))


def test_rating_parser_edge_cases(spark):
    from pitchlake.functions.columns import parse_rating

    texts = ["89+3", "60-1", "75.0", "NA", "", "-5", "+5", None, "007", "88"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_rating("t").alias("v")).collect()]
    assert got == [89, 60, None, None, None, None, None, None, 7, 88]
    plus_only = [r.v for r in df.select(parse_rating("t", "[+]").alias("v")).collect()]
    assert plus_only[:2] == [89, None]
    assert "split(" not in str(parse_rating("t"))  # a regex split took most of the time of feature preparation


def test_splits_are_disjoint_complete_and_layout_free(spark):
    d = sf_dir("0.01")
    a = prep.split_assignments(spark, d)
    b = prep.split_assignments(spark, d).repartition(3)
    assert a.count() == a.select("player_id", "year").distinct().count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    shares = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    n = sum(shares.values())
    assert abs(shares["train"] / n - 0.6) < 0.03 and abs(shares["test"] / n - 0.2) < 0.03


# ------------------------------------------------------------------ pandas re-computation


def current_pdf(d):
    df = pd.read_parquet(f"{d}/player_snapshots.parquet")
    df = df.sort_values("loaded_at", ascending=False, kind="stable").drop_duplicates(["player_id", "source_file"])
    df["year"] = df["source_file"].str.extract(r"players_(\d{2})\.csv$")[0].astype("int32")
    return df.reset_index(drop=True)


def expected_unscaled(d):
    cur = current_pdf(d)
    specs = pd.read_parquet(f"{d}/column_specs.parquet")
    cont = specs[specs.role == "continuous"].sort_values("header_position", na_position="last").column_name.tolist()
    ints = {f.name for f in pq.read_schema(f"{d}/player_snapshots.parquet") if str(f.type) in ("int32", "int64")}
    cols = {}
    for c in cont:
        if c in RATING_COLUMNS:
            base = cur[c].str.split(r"[+-]", regex=True).str[0]
            v = pd.to_numeric(base.where(base.str.fullmatch(r"[0-9]+").eq(True)), errors="coerce")
            is_int = True
        else:
            v = cur[c].astype(float)
            is_int = c in ints or c == "year"
        mean = v.mean()
        fill = math.trunc(mean) if is_int else mean
        cols[c] = v.fillna(fill).astype(float).to_numpy()
    parts = [np.column_stack([cols[c] for c in cont])]
    lists = cur.player_positions.fillna("").str.split(", ")
    parts.append(np.column_stack([lists.apply(lambda xs, t=t: float(t in xs)).to_numpy() for t in POSITION_TOKENS]))

    def index_of(series):
        counts = series.value_counts()
        order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        return {k: i for i, (k, _) in enumerate(order)}

    def mode_fill(series):
        counts = series.value_counts()
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0][0]
        return series.fillna(best)

    idx = index_of(cur.preferred_foot)
    parts.append(cur.preferred_foot.map(idx).fillna(len(idx)).astype(float).to_numpy()[:, None])
    for c in ("league_name", "club_position", "work_rate"):
        s = cur[c] if c == "work_rate" else mode_fill(cur[c])
        idx = index_of(s)
        k = len(idx)
        block = np.zeros((len(s), k - 1))
        for row, val in enumerate(s):
            i = idx.get(val, k)  # a missing work rate is no category
            if i < k - 1:
                block[row, i] = 1.0
        parts.append(block)
    return cur[["player_id", "year", "overall"]], np.hstack(parts)


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_assemble_and_scale_match_pandas(spark, where):
    d = sf_dir("0.01") if where == "sf" else odd_dir()
    keys, matrix = expected_unscaled(d)
    expected = {(int(p), int(y)): (int(o), matrix[i]) for i, (p, y, o) in enumerate(keys.itertuples(index=False))}
    got = prep.assemble_features(spark, d).collect()
    assert len(got) == len(expected)
    for r in got:
        o, vec = expected[(r.player_id, r.year)]
        assert r.outcome == o
        np.testing.assert_allclose(np.array(r.features), vec, rtol=1e-9, atol=1e-9)
    std = matrix.std(axis=0, ddof=1)
    scaled = prep.feature_table(spark, d).collect()
    for r in scaled:
        _, vec = expected[(r.player_id, r.year)]
        want = np.where(std > 0, vec / np.where(std > 0, std, 1), 0.0)
        np.testing.assert_allclose(np.array(r.features), want, rtol=1e-7, atol=1e-9)


def test_missing_work_rate_has_no_category(spark):
    missing = current_pdf(odd_dir()).set_index(["player_id", "year"]).work_rate.isna()
    assert missing.any()
    rows = prep.one_hot_encoding(spark, odd_dir()).collect()
    assert len({len(r.work_rate_onehot) for r in rows}) == 1
    zeros = {(r.player_id, r.year) for r in rows if not any(r.work_rate_onehot)}
    assert zeros >= set(missing[missing].index)


def test_feature_scales_and_roundtrip(spark, tmp_path):
    d = sf_dir("0.01")
    _, matrix = expected_unscaled(d)
    scales = prep.feature_scales(spark, d).orderBy("feature_index").collect()
    assert len(scales) == matrix.shape[1]
    np.testing.assert_allclose([r["std"] for r in scales], matrix.std(axis=0, ddof=1), rtol=1e-7)
    assert scales[0].feature_name == "potential" and scales[79].feature_name == "year"
    assert scales[80].feature_name == "Position_CF" and scales[95].feature_name == "preferred_foot_index"
    assert scales[96].feature_name.startswith("league_name_onehot=")
    before = {(r.player_id, r.year): r.features for r in prep.feature_table(spark, d).collect()}
    after = {(r.player_id, r.year): r.features for r in prep.saved_features_roundtrip(spark, d, str(tmp_path / "m")).collect()}
    assert before.keys() == after.keys()
    for k in before:
        np.testing.assert_allclose(before[k], after[k], rtol=1e-12)


def test_train_fitted_features(spark):
    d = sf_dir("0.01")
    rows = prep.train_fitted_feature_table(spark, d).collect()
    widths = {len(r.features) for r in rows}
    cats = {c: n for c, n in [("league_name", 0), ("club_position", 0), ("work_rate", 0)]}
    cur = current_pdf(d)
    splits = {(r.player_id, r.year): r.split for r in prep.split_assignments(spark, d).collect()}
    cur["split"] = [splits[(p, y)] for p, y in zip(cur.player_id, cur.year)]
    train = cur[cur.split == "train"]
    for c in cats:
        cats[c] = train[c].dropna().nunique()
    assert widths == {96 + sum(cats.values())}
    assert {r.split for r in rows} == {"train", "validation", "test"}


def test_random_forms_partition_the_rows(spark):
    from pitchlake.operators import sampling

    df = spark.range(2000).withColumnRenamed("id", "player_id")
    split = sampling.split_rows(df, seed=5)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert sum(counts.values()) == 2000 and set(counts) == {"train", "validation", "test"}
    assert split.select("player_id").distinct().count() == 2000
    assert 100 < sampling.sample_rows(df, 0.1, seed=5).count() < 300
    keyed = sampling.sample_rows(df, 0.1, seed=5, keys=["player_id"])
    assert sorted(r.player_id for r in keyed.collect()) == sorted(r.player_id for r in keyed.repartition(7).collect())


def test_impute_mean_job_fills_with_truncated_means(spark):
    filled = prep.impute_mean(spark, odd_dir()).toPandas().pivot(index=list(prep.KEYS), columns="column_name", values="value")
    parsed = prep.cleaning.parse_ratings(prep.current(spark, odd_dir()), RATING_COLUMNS).select(*prep.KEYS, *filled.columns)
    given = parsed.toPandas().set_index(list(prep.KEYS)).astype(float)
    whole = {f.name for f in parsed.schema.fields if f.dataType.simpleString() in ("int", "bigint")}
    assert len(filled) == len(given) and given.isna().any().any() and len(whole) > 30
    for c in filled.columns:
        mean = given[c].mean()
        want = given[c].fillna(int(mean) if c in whole else mean)
        assert (filled[c] - want).abs().max() < 1e-6 * max(1, abs(mean)), c
