"""Market values estimated from everything else that is known about a player."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.plans.roster import current_players
from pitchlake.plans.selection import FOLDS, player_fold
from pitchlake.presets import SEED
from pitchlake.sources.tables import fresh_path

# What the value is estimated from. The release clause is left out, since it is derived from the value.
INPUTS = (
    "overall", "potential", "age", "wage_eur", "year", "league_level", "international_reputation", "skill_moves",
    "weak_foot", "pace", "shooting", "passing", "dribbling", "defending", "physic", "movement_reactions",
)
MISSING = -1.0  # below every real value, so a tree can tell missing values apart


def value_pipeline() -> Pipeline:
    """Boosted trees for the logarithm of the value, with the preparation of current rows as their first stages."""
    known = [f"COALESCE(NANVL(CAST({c} AS DOUBLE), NULL), {MISSING}D) AS in_{c}" for c in INPUTS]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(known)} FROM __THIS__"),
        VectorAssembler(inputCols=[f"in_{c}" for c in INPUTS], outputCol="features"),
        GBTRegressor(labelCol="log_value", predictionCol="log_estimate", maxDepth=5, maxIter=20, stepSize=0.3, seed=SEED),
    ])


def market_value_estimates(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Estimated beside actual market value of every current row, each by a model that knows no year of that player.

    Players are dealt into folds, and a fold is estimated by the model fitted on the other
    folds' rows of a value above 0. The models are saved with their preparation, one folder
    each. Where no other player's value is known, the estimate is one euro.
    """
    out = (model_path or fresh_path(spark, "market_values")).rstrip("/")
    rows = current_players(spark, data_dir).select("player_id", "value_eur", *INPUTS, player_fold().alias("fold")).checkpoint()
    priced = (F.col("value_eur") > 0) & (F.col("value_eur") < float("inf"))  # false for NaN
    known = rows.filter(priced).withColumn("log_value", F.log("value_eur"))

    def estimate(fold: int) -> DataFrame:
        others, own = known.filter(F.col("fold") != fold), rows.filter(F.col("fold") == fold)
        if others.isEmpty():
            return own.withColumn("log_estimate", F.lit(0.0))
        model: PipelineModel = value_pipeline().fit(others)
        model.write().save(f"{out}/fold_{fold}")
        return model.transform(own).select(*own.columns, "log_estimate")

    with ThreadPoolExecutor(FOLDS) as side_by_side:
        first, *more = side_by_side.map(estimate, range(FOLDS))
    for part in more:
        first = first.unionByName(part)
    value, estimated = F.nanvl(F.col("value_eur").cast("double"), F.lit(None).cast("double")), F.exp("log_estimate")
    return first.select(
        "player_id", "year", F.col("value_eur").cast("double").alias("value_eur"),
        estimated.alias("estimate"), (value / estimated).alias("ratio"),
    )
