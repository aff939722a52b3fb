"""Landed rows checked against the documented column rules before anyone uses them.

Rows that keep every rule are stored as accepted, the others are set aside with the
rules they break, so that a feed can be mended without stopping the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.plans.profiles import spec_rows
from pitchlake.sources.tables import fresh_path, player_snapshots


def column_rules(specs: list[tuple], columns: list[str]) -> dict[str, Column]:
    """{rule: condition that breaks it} in header order, for the rules about ``columns``."""
    rules = {}
    for name, _, _, _, max_length, required in sorted(specs, key=lambda s: (s[1] is None, s[1] or 0)):
        if name not in columns:
            continue
        if required:
            rules[f"required:{name}"] = F.col(name).isNull()
        if max_length is not None:
            rules[f"max_length:{name}"] = F.char_length(F.col(name).cast("string")) > int(max_length)
    return rules


def split_by_rules(spark: SparkSession, rows: DataFrame, rules: dict[str, Column], path: str, within: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with their ``violations``, stored in one pass as ``status`` accepted and rejected.

    With ``within``, the folders of each status lie in those of these columns' values.
    """
    broken = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))
    checked = rows.withColumn("violations", broken.cast("array<string>"))
    checked = checked.withColumn("status", F.when(F.size("violations") == 0, "accepted").otherwise("rejected"))
    checked.write.mode("overwrite").partitionBy(*within, "status").parquet(path)
    return spark.read.schema(checked.schema).parquet(path)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store accepted and rejected rows apart; report each rejected row once with its copies and broken rules."""
    landed = player_snapshots(spark, data_dir)
    rules = column_rules(spec_rows(spark, data_dir), landed.columns)
    stored = split_by_rules(spark, landed, rules, out_path or fresh_path(spark, "quarantine"))
    rejected = stored.filter(F.col("status") == "rejected").groupBy("player_id", "source_file", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"), F.flatten(F.collect_set("violations")).alias("broken")
    )
    in_order = F.array(*[F.lit(rule) for rule in rules])
    return rejected.select(
        "player_id", "source_file", "loaded_at", "copies",
        F.array_intersect(in_order, F.col("broken")).alias("violations"),
    )
