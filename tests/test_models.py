"""Rating models: closed forms against SQL, learned models against the mean-predictor bar."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pitchlake.plans import models
from tests.conftest import assert_same_bag, duck_rows, odd_dir, sf_dir

SQL_CASES = [
    (models.ridge_single_feature, models.RIDGE_SINGLE_FEATURE_SQL),
    (models.prediction_residuals, models.PREDICTION_RESIDUALS_SQL),
    (models.residual_trend, models.RESIDUAL_TREND_SQL),
    (models.rmse_by_split, models.RMSE_BY_SPLIT_SQL),
    (models.saved_model_scoring, models.SAVED_MODEL_SCORING_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = sf_dir("0.01") if where == "sf" else odd_dir()
    assert_same_bag(job(spark, d).collect(), duck_rows(sql, d), digits=5)


def _baseline(spark, d):
    rows = models.feature_rows_with_splits(spark, d)
    mean = rows.filter("split = 'train'").agg(F.avg("outcome")).first()[0]
    err = (F.col("outcome") - F.lit(mean)) ** 2
    return {r.split: r.rmse for r in rows.groupBy("split").agg(F.sqrt(F.avg(err)).alias("rmse")).collect()}


def test_learned_models_beat_the_mean(spark):
    d = sf_dir("0.01")
    base = _baseline(spark, d)
    lin = {r.split: r for r in models.ridge_train_evaluate(spark, d).collect()}
    tree = {r.split: r for r in models.tree_train_evaluate(spark, d).collect()}
    assert set(lin) == set(tree) == {"validation", "test"}
    for s in ("validation", "test"):
        assert lin[s].rmse <= 0.5 * base[s]
        assert tree[s].rmse < 0.7 * base[s]
        assert lin[s].model == "linear" and tree[s].model == "decision_tree"


def test_tree_importances(spark):
    rows = models.tree_feature_importances(spark, sf_dir("0.01")).collect()
    imp = np.array([r.importance for r in rows])
    assert np.all(imp >= 0) and abs(imp.sum() - 1) < 1e-9 and (imp > 0).sum() <= 31
    assert rows[0].feature_name == "potential"


def test_score_latest_year(spark):
    d = sf_dir("0.01")
    scored = models.score_snapshot_year(spark, d)
    assert scored.filter("year <> 22").count() == 0
    cur = models.prep.current(spark, d)
    joined = scored.join(cur.select("player_id", "year", "overall"), ["player_id", "year"])
    assert joined.count() == cur.filter("year = 22").count() == scored.count()
    train_mean = cur.filter("year < 22").agg(F.avg("overall")).first()[0]
    got = joined.agg(
        F.sqrt(F.avg((F.col("overall") - F.col("prediction")) ** 2)).alias("m"),
        F.sqrt(F.avg((F.col("overall") - F.lit(train_mean)) ** 2)).alias("b"),
    ).first()
    assert got.m <= 0.5 * got.b


def plain_lowess(x, y):
    """LOWESS row by row, with span 2/3 and three robust passes."""
    k, trust = 2 * len(x) // 3, np.ones(len(x))
    for _ in range(4):
        fit = np.empty(len(x))
        for i, x0 in enumerate(x):
            away = np.abs(x - x0)
            h = np.sort(away)[k - 1]
            w = trust * (np.where(away < h, (1 - (away / h) ** 3) ** 3, 0) if h else away == 0)
            a = np.stack([np.ones(len(x)), x - x0], axis=1) * np.sqrt(w)[:, None]
            fit[i] = np.linalg.lstsq(a, y * np.sqrt(w), rcond=None)[0][0]
        e = np.abs(y - fit)
        trust = np.where(e < 6 * np.median(e), (1 - (e / (6 * np.median(e))) ** 2) ** 2, 0)
    return fit


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_residual_curve_equals_lowess_row_by_row(spark, where):
    d = sf_dir("0.001") if where == "sf" else odd_dir()
    rows = models.prediction_residuals(spark, d).filter("split = 'validation' and residual is not null").toPandas()
    want = dict(zip(rows.prediction.round(9), plain_lowess(rows.prediction.to_numpy(), rows.residual.to_numpy())))
    got = models.residual_curve(spark, d).collect()
    assert sum(r.n_rows for r in got) == len(rows) and len(got) == len(want)
    assert all(abs(r.smoothed - want[round(r.prediction, 9)]) < 1e-6 for r in got)
