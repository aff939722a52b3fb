"""Rating-model jobs: fit on the training split, score held-out splits, diagnose.

Splits come from the keyed hash of ``preparation.assign_splits``, so they
are the same on every cluster layout. Every fitted model is saved under
the shared folder (or a caller-given path) together with what it needs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators import features, regression
from pitchlake.plans import preparation as prep
from pitchlake.plans.roster import CURRENT_ROWS_SQL
from pitchlake.presets import SEED
from pitchlake.session import small_methods
from pitchlake.sources.tables import fresh_path

REG_PARAM = 0.001
TREE_DEPTH = 5
TREE_BINS = 32
HELD_OUT = ("validation", "test")

# ------------------------------------------------------------ single-feature ridge (potential -> overall)


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.assign_splits(prep.current(spark, data_dir)).select(*prep.KEYS, "split", "potential", "overall")


def fit_single_feature(rows: DataFrame, reg_param: float = REG_PARAM) -> regression.SingleFeatureRidgeModel:
    return regression.SingleFeatureRidge(featuresCol="potential", labelCol="overall", regParam=reg_param).fit(rows)


def ridge_single_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form ridge of overall on potential over all current rows (no split)."""
    model = fit_single_feature(prep.current(spark, data_dir))
    row = (
        model.getOrDefault(model.slope), model.getOrDefault(model.intercept),
        model.getOrDefault(model.numRows), REG_PARAM,
    )
    return spark.createDataFrame([row], "slope double, intercept double, n_rows bigint, reg_param double")


_RIDGE_STATS = """
SELECT covar_pop(potential, overall) / (var_pop(potential) * (1 + {lam} / stddev_pop(overall))) AS slope,
       AVG(overall) - covar_pop(potential, overall) / (var_pop(potential) * (1 + {lam} / stddev_pop(overall)))
         * AVG(potential) AS intercept,
       COUNT(*) AS n_rows
FROM {rows} WHERE potential IS NOT NULL AND overall IS NOT NULL
"""

RIDGE_SINGLE_FEATURE_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}), fit AS ({_RIDGE_STATS.format(lam=REG_PARAM, rows="cur")})
SELECT slope, intercept, n_rows, CAST({REG_PARAM} AS DOUBLE) AS reg_param FROM fit
"""

_SCORED_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
s AS (SELECT *, {prep.SPLIT_CASE_SQL} AS split FROM cur),
train AS (SELECT * FROM s WHERE split = 'train'),
fit AS ({_RIDGE_STATS.format(lam=REG_PARAM, rows="train")}),
scored AS (SELECT s.player_id, s.year, s.split, s.overall, fit.intercept + fit.slope * s.potential AS prediction
           FROM s, fit)
"""


def _scored(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    rows = _split_rows(spark, data_dir)
    model = fit_single_feature(rows.filter(F.col("split") == "train"))
    if model_path:
        model.write().overwrite().save(model_path)
        model = regression.SingleFeatureRidgeModel.load(model_path)
    return regression.with_residuals(model.transform(rows), "overall")


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and residual of every current row under the training-split single-feature model."""
    return _scored(spark, data_dir).select(*prep.KEYS, "split", "overall", "prediction", "residual")


PREDICTION_RESIDUALS_SQL = f"""{_SCORED_SQL}
SELECT player_id, year, split, overall, prediction, overall - prediction AS residual FROM scored
"""


def residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of validation residuals per unit bin of the prediction."""
    val = _scored(spark, data_dir).filter(F.col("split") == "validation")
    return regression.binned_residuals(val)


RESIDUAL_TREND_SQL = f"""{_SCORED_SQL}
SELECT CAST(floor(prediction) AS INTEGER) AS bin, COUNT(*) AS n_rows, AVG(overall - prediction) AS mean_residual,
       stddev_samp(overall - prediction) AS std_residual
FROM scored WHERE split = 'validation' GROUP BY 1
"""


def residual_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth curve through the validation residuals, one point per distinct potential.

    Prediction and residual follow from two whole ratings, so the rows are first
    counted by these: the curve is fitted to at most a few thousand counted
    pairs, however many rows there are.
    """
    rows = _scored(spark, data_dir).filter((F.col("split") == "validation") & F.col("residual").isNotNull())
    pairs = rows.groupBy("potential", "prediction", "residual").agg(F.count(F.lit(1)).alias("n")).toPandas()
    if pairs.empty:
        return spark.createDataFrame([], CURVE_SCHEMA)
    x, curve = regression.smooth_curve(*(pairs[c].to_numpy() for c in ("prediction", "residual", "n")))
    smoothed = dict(zip(x, curve))
    points = pairs.groupby(["potential", "prediction"], as_index=False)["n"].sum()
    return spark.createDataFrame(
        [(int(r.potential), float(r.prediction), int(r.n), float(smoothed[r.prediction])) for r in points.itertuples()], CURVE_SCHEMA
    )


CURVE_SCHEMA = "potential int, prediction double, n_rows bigint, smoothed double"


def rmse_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the single-feature model on train, validation and test."""
    return regression.rmse_by_group(_scored(spark, data_dir), "overall", ["split"])


RMSE_BY_SPLIT_SQL = f"""{_SCORED_SQL}
SELECT split, COUNT(*) AS n_rows, sqrt(AVG((overall - prediction) * (overall - prediction))) AS rmse
FROM scored GROUP BY split
"""


def saved_model_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the fitted single-feature model, load it back and score the test split."""
    path = model_path or fresh_path(spark, "rating_model")
    scored = _scored(spark, data_dir, model_path=path)
    return scored.filter(F.col("split") == "test").select(*prep.KEYS, "prediction")


SAVED_MODEL_SCORING_SQL = f"""{_SCORED_SQL}
SELECT player_id, year, prediction FROM scored WHERE split = 'test'
"""

# ------------------------------------------------------------ models on the full feature table


def feature_rows_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """feature_table rows (fitted on all current rows) with their split, checkpointed."""
    return named_feature_rows(spark, data_dir)[0]


def named_feature_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The rows of :func:`feature_rows_with_splits` and the name of every feature position."""
    spec, model, table = prep.fitted_feature_table(spark, data_dir, split=True)
    with small_methods(spark):
        rows = table.select(*prep.KEYS, "split", "outcome", features.FEATURES).checkpoint(eager=True)
    return rows, features.feature_names(model, spec)


def train_evaluate(rows: DataFrame, estimator, name: str, model_path: str) -> tuple[object, DataFrame]:
    """Fit ``estimator`` on the training split, save it, and report RMSE on validation and test."""
    model = estimator.fit(rows.filter(F.col("split") == "train"))
    model.write().overwrite().save(model_path)
    scored = model.transform(rows.filter(F.col("split").isin(*HELD_OUT)))
    report = regression.rmse_by_group(scored, "outcome", ["split"]).select(
        F.lit(name).alias("model"), "split", "n_rows", "rmse"
    )
    return model, report


def linear_estimator() -> LinearRegression:
    return LinearRegression(featuresCol=features.FEATURES, labelCol="outcome", regParam=REG_PARAM, elasticNetParam=0.0)


def tree_estimator() -> DecisionTreeRegressor:
    return DecisionTreeRegressor(
        featuresCol=features.FEATURES, labelCol="outcome", maxDepth=TREE_DEPTH, maxBins=TREE_BINS,
        impurity="variance", seed=SEED,
    )


def ridge_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-penalised linear model on the training split; RMSE on validation and test."""
    rows = feature_rows_with_splits(spark, data_dir)
    _, report = train_evaluate(rows, linear_estimator(), "linear", fresh_path(spark, "linear_model"))
    return report


def tree_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree (depth 5, 32 bins, variance) on the training split; RMSE on validation and test."""
    rows = feature_rows_with_splits(spark, data_dir)
    _, report = train_evaluate(rows, tree_estimator(), "decision_tree", fresh_path(spark, "tree_model"))
    return report


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance-reduction importance of every named feature position in the fitted tree."""
    rows, names = named_feature_rows(spark, data_dir)
    model = tree_estimator().fit(rows.filter(F.col("split") == "train"))
    return spark.createDataFrame(
        regression.named_importances(model.featureImportances, names),
        "feature_index int, feature_name string, importance double",
    )


def score_snapshot_year(
    spark: SparkSession, data_dir: str, train_years=range(15, 22), score_year: int = 22, model_path: str | None = None
) -> DataFrame:
    """Fit features and a linear model on earlier snapshot years; score every player of the latest year.

    Feature preparation and regressor form one saved ``PipelineModel``.
    Categories first seen in the scored year take an extra index.
    """
    spec = prep.player_spec(spark, data_dir)
    rows = prep.parsed_inputs(prep.current(spark, data_dir), spec)
    train = rows.filter(F.col("year").isin(*list(train_years)))
    path = model_path or fresh_path(spark, "year_model")
    with small_methods(spark):
        prepare = features.fit_parsed(train, spec, unseen_as_extra=True)
        table = features.transform_parsed(prepare, train).select("outcome", features.FEATURES).checkpoint(eager=True)
    PipelineModel([*prepare.stages, linear_estimator().fit(table)]).write().overwrite().save(path)
    scored = features.transform_parsed(PipelineModel.load(path), rows.filter(F.col("year") == score_year))
    return scored.select(*prep.KEYS, "prediction")
