"""Comparing players with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.columns import parse_rating
from pitchlake.operators.dedup import current_rows
from pitchlake.operators.lineup import best_lineups
from pitchlake.operators.neighbours import nearest_rows
from pitchlake.plans.roster import current_players
from pitchlake.sources.tables import player_snapshots

# The places of a 4-4-2 formation, named as the rating columns of players.
FOUR_FOUR_TWO = ("gk", "lb", "lcb", "rcb", "rb", "lm", "lcm", "rcm", "rm", "ls", "rs")

FIRST_DETAIL, LAST_DETAIL = "attacking_crossing", "goalkeeping_reflexes"


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(player_id, year, profile): the detailed ratings of every current row, gaps filled with the truncated mean."""
    raw = player_snapshots(spark, data_dir)
    details = raw.columns[raw.columns.index(FIRST_DETAIL) : raw.columns.index(LAST_DETAIL) + 1]
    current = current_rows(raw).select("player_id", "year", *details).checkpoint(eager=True)
    means = current.agg(*[F.avg(c).alias(c) for c in details]).first()
    profile = [F.coalesce(F.col(c), F.lit(int(means[c] or 0))).cast("double") for c in details]
    return current.select("player_id", "year", F.array(*profile).alias("profile"))


def similar_players(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """The ten players of the same snapshot year whose detailed ratings are closest, for every player: possible replacements."""
    near = nearest_rows(player_profiles(spark, data_dir), F.col("year"), "player_id", "profile", count)
    return near.select(
        "player_id", F.col("group").alias("year"), "position", F.col("other").alias("similar_player_id"), "distance"
    )


def national_best_eleven(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every nation and year, the eleven with the highest sum of ratings at the places of a 4-4-2.

    A player can fill a place where their rating is known. A nation that can't fill all places in a
    year has no rows for it.
    """
    cur = current_players(spark, data_dir).filter(F.col("nationality_id").isNotNull() & F.col("year").isNotNull())
    ratings = {p: parse_rating(p) for p in FOUR_FOUR_TWO}
    return best_lineups(cur, ["nationality_id", "year"], "player_id", ratings)
