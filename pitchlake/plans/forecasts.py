"""Forecasts of the next yearly rating, learned from how players changed before.

A pair is one player's current rows of two consecutive years. Gradient-boosted trees
learn the change of ``overall`` from the earlier row. The same model type is first
fitted without the latest year and scored on it, so every forecast comes with a backtest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.plans.roster import current_players
from pitchlake.presets import SEED
from pitchlake.sources.tables import fresh_path

INPUTS = ("overall", "potential", "age", "value_eur", "wage_eur", "international_reputation", "movement_reactions")
MISSING = -1.0  # below every real value, so a tree can tell missing values apart


def _known(column: str):
    value = F.col(column).cast("double")
    return F.when(value.isNull() | F.isnan(value), MISSING).otherwise(value).alias(f"in_{column}")


def rating_pairs(rows: DataFrame) -> DataFrame:
    """Rows with the player's change of overall until the following year."""
    later = rows.select("player_id", (F.col("year") - 1).alias("year"), F.col("overall").alias("next_overall"))
    pairs = rows.join(later, ["player_id", "year"])
    return pairs.withColumn("change", (F.col("next_overall") - F.col("overall")).cast("double")).filter("change IS NOT NULL")


def fit_change(pairs: DataFrame) -> PipelineModel:
    names = [f"in_{c}" for c in INPUTS]
    trees = GBTRegressor(labelCol="change", predictionCol="predicted_change", maxDepth=4, maxIter=15, seed=SEED)
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), trees]).fit(pairs)


def forecast_next_ratings(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per player the forecast for the year after the latest snapshot, and the backtest of the latest one.

    The model fitted on all pairs is stored. With too few years to learn from, a
    rating is forecast to stay as it is.
    """
    cur = current_players(spark, data_dir)
    rows = cur.select("player_id", "year", "overall", *[_known(c) for c in INPUTS]).checkpoint()
    latest = rows.agg(F.max("year")).first()[0]
    pairs = rating_pairs(rows).checkpoint()

    def forecast(known: DataFrame, year: int, store: str | None = None) -> DataFrame:
        current = rows.filter(F.col("year") == year - 1)
        if known.isEmpty():
            scored = current.withColumn("predicted_change", F.lit(0.0))
        else:
            model = fit_change(known)
            if store:
                model.write().overwrite().save(store)
            scored = model.transform(current)
        return scored.select(
            "player_id", F.lit(year).alias("forecast_year"), "overall",
            (F.col("overall") + F.col("predicted_change")).alias("prediction"),
        )

    if latest is None:
        return forecast(pairs, 0)
    backtest = forecast(pairs.filter(F.col("year") < latest - 1), latest)
    return backtest.unionByName(forecast(pairs, latest + 1, model_path or fresh_path(spark, "rating_forecast")))
