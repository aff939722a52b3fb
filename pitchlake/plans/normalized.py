"""The wide snapshot table as player, club, nation and player-year tables for a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators import normalization
from pitchlake.operators.dedup import current_rows
from pitchlake.presets import KEY
from pitchlake.session import small_methods
from pitchlake.sources.tables import fresh_path, player_snapshots, scratch_folder

PLAYER_YEAR = "player_year"
# Key of every table. A column goes to the first table whose key determines it.
TABLE_KEYS = {
    "nation": ("nationality_id",),
    "club_year": ("club_team_id", "source_file"),
    "player": ("player_id",),
    PLAYER_YEAR: KEY,
}


def normalized_tables(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the four tables below ``out_path``; return each column's table and that table's number of rows.

    The stored tables are joined again and compared with the current rows, a fingerprint of each table's values standing
    for the values. The job fails if they differ.
    """
    out = (out_path or fresh_path(spark, "normalized")).rstrip("/")
    with scratch_folder(spark, "current_rows") as path, small_methods(spark):
        current = current_rows(player_snapshots(spark, data_dir), add_year=False)
        current.write.parquet(path)
        rows = spark.read.schema(current.schema).parquet(path)
        assigned = normalization.assign_columns(rows, TABLE_KEYS, PLAYER_YEAR)
        foreign = [k for other in TABLE_KEYS.values() for k in other if k not in KEY]
        stored = {}
        for name, key in TABLE_KEYS.items():
            if name == PLAYER_YEAR:
                table = rows.select(*key, *foreign, *assigned[name])
            else:
                table = rows.select(*key, *assigned[name]).dropDuplicates(list(key))
            table.write.mode("errorifexists").parquet(f"{out}/{name}")
            stored[name] = spark.read.schema(table.schema).parquet(f"{out}/{name}")

        differing = _count_lost(rows, stored, assigned, foreign)
        if differing:
            raise RuntimeError(f"the tables at {out} don't join back to the current rows: {differing} rows differ")
        sizes = {name: table.count() for name, table in stored.items()}
    return spark.createDataFrame(
        [(c, name, sizes[name]) for name, columns in assigned.items() for c in columns],
        "column_name string, table_name string, n_rows bigint",
    )


def _count_lost(rows: DataFrame, stored: dict[str, DataFrame], assigned: dict[str, list[str]], foreign: list[str]) -> int:
    """Current rows that the stored tables, joined on their keys, don't give back."""
    marks = {name: normalization.fingerprint(columns).alias(f"in_{name}") for name, columns in assigned.items()}
    fact = stored[PLAYER_YEAR].select(*KEY, *foreign, marks[PLAYER_YEAR])
    others = {name: table.select(*TABLE_KEYS[name], marks[name]) for name, table in stored.items() if name != PLAYER_YEAR}
    joined = normalization.join_tables(fact, others, TABLE_KEYS)
    whole = normalization.fingerprint([*foreign, *[f"in_{name}" for name in assigned]]).alias("values")
    return normalization.count_differences(rows.select(*KEY, *foreign, *marks.values()).select(*KEY, whole), joined.select(*KEY, whole), KEY)
