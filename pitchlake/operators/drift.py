"""How far the values of columns moved between consecutive periods.

All columns are compared together from one table of value counts per period, so the
rows are read once however many columns there are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBER, TEXT = "number", "text"


def value_counts(rows: DataFrame, period: str, numbers: Mapping[str, Column], texts: Mapping[str, Column]) -> DataFrame:
    """Rows per (``period``, column_name, number, text); missing values and NaN are both null."""

    def entry(name: str, value: Column, kind: str) -> Column:
        number = F.nanvl(value.cast("double"), F.lit(None).cast("double")) if kind == NUMBER else F.lit(None).cast("double")
        text = value.cast("string") if kind == TEXT else F.lit(None).cast("string")
        return F.struct(F.lit(name).alias("column_name"), number.alias(NUMBER), text.alias(TEXT))

    entries = [entry(n, v, NUMBER) for n, v in numbers.items()] + [entry(n, v, TEXT) for n, v in texts.items()]
    return rows.select(period, F.inline(F.array(*entries))).groupBy(period, "column_name", NUMBER, TEXT).agg(
        F.count(F.lit(1)).alias("n")
    )


def compare_periods(counts: DataFrame, period: str) -> DataFrame:
    """Each period's columns against the latest earlier period: null shares and ``distance``.

    The distance of numbers is the largest gap between the two cumulative distributions,
    that of texts half the summed difference of the shares. It is null where one of the
    periods has no value.

    Cumulative sums run in ranges of neighbouring values that Spark balances, and each range
    starts from the sum of those before it, so a column of very many distinct values is not
    summed by one task.
    """
    counts = counts.checkpoint()
    columns = counts.groupBy(period, "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(_has_value(), F.col("n"))), F.lit(0)).alias("valued")
    )
    in_order = Window.partitionBy("column_name").orderBy(period)
    columns = columns.withColumns({
        f"{name}_before": F.lag(name).over(in_order) for name in ("rows", "valued")
    } | {"following": F.lead(period).over(in_order)}).checkpoint()

    # A value's share counts for its own period, and against it for the period that follows.
    share = F.col("n") / F.col("valued")
    signed = F.array(
        F.struct(F.col(period).alias("pair"), share.alias("change")),
        F.struct(F.col("following").alias("pair"), (-share).alias("change")),
    )
    changes = counts.filter(_has_value()).join(columns, [period, "column_name"])
    changes = changes.select("column_name", NUMBER, TEXT, F.inline(signed)).filter("pair IS NOT NULL")
    changes = changes.groupBy("column_name", "pair", NUMBER, TEXT).agg(F.sum("change").alias("change"))

    ranges = changes.filter(F.col(NUMBER).isNotNull()).repartitionByRange("column_name", "pair", NUMBER)
    ranges = ranges.withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("column_name", "pair").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("column_name", "pair", "range").agg(F.sum("change").alias("change"))
    starts = starts.select("column_name", "pair", "range", F.coalesce(F.sum("change").over(before), F.lit(0.0)).alias("start"))
    upto = Window.partitionBy("column_name", "pair", "range").orderBy(NUMBER)
    gaps = ranges.withColumn("upto", F.sum("change").over(upto)).join(starts, ["column_name", "pair", "range"])
    gaps = gaps.groupBy("column_name", "pair").agg(F.max(F.abs(F.col("start") + F.col("upto"))).alias("distance"))
    moved = changes.filter(F.col(TEXT).isNotNull()).groupBy("column_name", "pair").agg((F.sum(F.abs("change")) / 2).alias("distance"))

    distances = gaps.unionByName(moved).withColumnRenamed("pair", period)
    both = (F.col("valued") > 0) & (F.col("valued_before") > 0)
    return columns.filter("rows_before IS NOT NULL").join(distances, [period, "column_name"], "left").select(
        period, "column_name",
        (1 - F.col("valued") / F.col("rows")).alias("null_share"),
        (1 - F.col("valued_before") / F.col("rows_before")).alias("null_share_before"),
        F.when(both, F.col("distance")).alias("distance"),
    )


def _has_value() -> Column:
    return F.col(NUMBER).isNotNull() | F.col(TEXT).isNotNull()
