"""Tie-aware ranking of counted groups.

These three shapes answer the roster questions: the top groups by a count,
groups ranked by the mean of a per-period count, and the most frequent value
within each group. All counting is a partial + final hash aggregate, so a hot
group (one club or nation holding a large share of rows) is combined on the
map side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_order(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_last() for k in keys]


def group_counts(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def top_groups(df: DataFrame, keys: Sequence[str], n: int, count_col: str = "n") -> DataFrame:
    """The ``n`` largest groups by row count.

    Ties at the cut are broken by the keys ascending with NULLs last, so the
    answer is deterministic and never longer than ``n``. Spark plans this as
    ``TakeOrderedAndProject``: each partition keeps its own top ``n`` and only
    those reach the final task.
    """
    counts = group_counts(df, keys, count_col)
    return counts.orderBy(F.col(count_col).desc(), *_key_order(keys)).limit(n)


def top_groups_per_period(
    df: DataFrame,
    period: str,
    keys: Sequence[str],
    n: int,
    count_col: str = "n",
    position_col: str = "position",
) -> DataFrame:
    """The ``n`` largest groups within every period, numbered from 1.

    A ``row_number() <= n`` filter over the period window lets Spark keep at
    most ``n`` rows per period in each map task before the shuffle.
    """
    counts = group_counts(df, [period, *keys], count_col)
    w = Window.partitionBy(period).orderBy(F.col(count_col).desc(), *_key_order(keys))
    ranked = counts.withColumn(position_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(position_col) <= n)


def period_means(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    mean_col: str = "avg_count",
    periods_col: str | None = None,
    max_col: str | None = None,
) -> DataFrame:
    """Mean per group of its per-period row counts.

    Only periods in which the group has rows take part, so a missing period
    is left out of the mean rather than counted as zero.
    """
    per_period = group_counts(df, [*keys, period], "_n")
    aggs = [F.avg("_n").alias(mean_col)]
    if periods_col:
        aggs.append(F.count(F.lit(1)).alias(periods_col))
    if max_col:
        aggs.append(F.max("_n").alias(max_col))
    return per_period.groupBy(*keys).agg(*aggs)


def rank_at_most(df: DataFrame, value_col: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``value_col`` descending is at most ``n``.

    The rank is 1 plus the number of rows with a strictly greater value, so
    ties share a rank and the answer can hold more than ``n`` rows. This is
    the same set as "fewer than n rows are strictly greater", computed with a
    window instead of a quadratic self-join. The global window runs in one
    task, but a partial ``WindowGroupLimit`` first keeps only each
    partition's top ranks, so only about ``n`` rows per partition move.
    """
    w = Window.orderBy(F.col(value_col).desc())
    ranked = df.withColumn(rank_col, F.rank().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= n)


def most_frequent_per_group(
    df: DataFrame, group: str, value: str, count_col: str = "max_count"
) -> DataFrame:
    """Per group, every non-null value whose count equals the group's largest.

    Ties are all kept, which a single-winner mode would not do.
    """
    counts = group_counts(df.filter(F.col(value).isNotNull()), [group, value], count_col)
    w = Window.partitionBy(group).orderBy(F.col(count_col).desc())
    return counts.withColumn("_r", F.rank().over(w)).filter("_r = 1").drop("_r")
