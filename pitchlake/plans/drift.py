"""Yearly snapshots compared with the one before, to catch swapped, shifted or emptied columns before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pitchlake.functions.columns import parse_rating
from pitchlake.operators.drift import compare_periods, value_counts
from pitchlake.plans.profiles import columns_with_role
from pitchlake.plans.roster import current_players
from pitchlake.presets import RATING_COLUMNS

MODEL_ROLES = ("label", "continuous", "nominal", "ordinal", "multi_valued")


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and model column, the share of missing values and the distance from the values of the year before.

    Position ratings are compared as numbers. A rating that can't be parsed counts as missing.
    """
    cur = current_players(spark, data_dir).filter(F.col("year").isNotNull())
    modelled = set(columns_with_role(spark, data_dir, *MODEL_ROLES)) - {"year"}
    numbers, texts = {}, {}
    for field in cur.schema.fields:
        if field.name not in modelled:
            continue
        if field.name in RATING_COLUMNS:
            numbers[field.name] = parse_rating(field.name)
        elif isinstance(field.dataType, NumericType):
            numbers[field.name] = F.col(field.name)
        else:
            texts[field.name] = F.col(field.name)
    return compare_periods(value_counts(cur, "year", numbers, texts), "year")
