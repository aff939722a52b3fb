"""Current-row selection: one valid row per player and snapshot.

Landed rows repeat (identical copies) and are corrected later (the same key
again with a later ``loaded_at``). Every analytical job works on the current
rows: per key the row with the greatest version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.columns import snapshot_year
from pitchlake.presets import KEY, VERSION_COLUMN


def with_year(df: DataFrame, file_col: str = "source_file", year_col: str = "year") -> DataFrame:
    """Add the int snapshot year parsed from the snapshot file name."""
    return df.withColumn(year_col, snapshot_year(file_col))


def current_rows(
    df: DataFrame,
    key: Sequence[str] = KEY,
    version: str = VERSION_COLUMN,
    add_year: bool = True,
) -> DataFrame:
    """Keep per ``key`` the row with the greatest ``version``.

    Written as ``row_number() = 1`` over a window partitioned by the key, so
    Spark plans a partial ``WindowGroupLimit`` before the shuffle: each map
    task keeps one row per key before anything crosses the network. A key
    with very many copies therefore never piles up in one reduce task.
    Only the columns that later steps use are read (pruning passes through
    the window). Rows that tie on the version are identical copies, so the
    choice among them does not matter.
    """
    w = Window.partitionBy(*key).orderBy(F.col(version).desc())
    out = df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")
    return with_year(out) if add_year else out


def current_rows_with_versions(
    df: DataFrame,
    key: Sequence[str] = KEY,
    version: str = VERSION_COLUMN,
    versions_col: str = "versions",
) -> DataFrame:
    """``current_rows`` plus the number of landed rows per key.

    One hash aggregate: ``count`` and ``max_by(struct(row), version)`` both
    combine map-side, so copies of a hot key collapse before the shuffle.
    """
    others = [c for c in df.columns if c not in key]
    agg = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias(versions_col),
        F.max_by(F.struct(*others), F.col(version)).alias("_row"),
    )
    out = agg.select(*key, "_row.*", versions_col)
    return with_year(out)
