"""Splitting a wide table into smaller ones by the keys that determine its columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_LOOK = 16  # one in so many keys shows most columns that a key doesn't determine


def determined_columns(rows: DataFrame, key: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Those of ``columns`` in which no two rows with an equal ``key`` differ.

    Null equals only null and NaN only NaN. The smallest and largest value of each key
    are compared, which Spark combines before the shuffle, so a key that holds a large part of
    the rows is no burden. The values are wrapped in structs because these order nulls too.

    A column that differs within one of a few keys is settled, so only the columns that pass there are compared for all keys.
    """
    few = rows.filter(F.pmod(F.xxhash64(*key), F.lit(FIRST_LOOK)) == 0)
    return _equal_within(rows, key, _equal_within(few, key, columns))


def _equal_within(rows: DataFrame, key: Sequence[str], columns: Sequence[str]) -> list[str]:
    if not columns:
        return []
    ends = [end(F.struct(F.col(c))).alias(f"{end.__name__}_{i}") for i, c in enumerate(columns) for end in (F.min, F.max)]
    same = [F.min(F.col(f"min_{i}").eqNullSafe(F.col(f"max_{i}"))).alias(f"c{i}") for i in range(len(columns))]
    found = rows.groupBy(*key).agg(*ends).agg(*same).first()
    return [c for c, fits in zip(columns, found, strict=True) if fits is not False]


def assign_columns(rows: DataFrame, keys: Mapping[str, Sequence[str]], rest: str) -> dict[str, list[str]]:
    """{table: its columns besides the key}: each column goes to the first key that determines it, else to ``rest``."""
    left = [c for c in rows.columns if c not in {k for key in keys.values() for k in key}]
    tables = {}
    for name, key in keys.items():
        if name != rest:
            tables[name] = determined_columns(rows, key, left)
            left = [c for c in left if c not in tables[name]]
    return tables | {rest: left}


def same_key(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def join_tables(fact: DataFrame, tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """``fact`` with the columns of every other table, joined on its key with null equal to null."""
    for name, table in tables.items():
        fact = fact.join(table, same_key(fact, table, keys[name]), "left").drop(*[table[k] for k in keys[name]])
    return fact


def fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that stand for a row's values in ``columns``; nulls count with their place.

    Two different rows share them about once in 10^38 comparisons, and they cross the network in place of wide rows.
    """
    values = [*map(F.col, columns), *[F.col(c).isNull() for c in columns]]
    return F.struct(*[F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (0, 1)])


def count_differences(left: DataFrame, right: DataFrame, key: Sequence[str]) -> int:
    """Rows of two tables with unique ``key`` that the other one lacks or holds with another value."""
    a, b = (df.select(*key, F.struct(*[F.col(c) for c in left.columns]).alias("row")) for df in (left, right))
    return a.join(b, same_key(a, b, key), "full").filter(~a["row"].eqNullSafe(b["row"])).count()
