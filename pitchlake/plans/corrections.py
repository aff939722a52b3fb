"""What late corrections changed, to audit the source and to trace changed results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pitchlake.presets import KEY, VERSION_COLUMN
from pitchlake.sources.tables import player_snapshots

VALUES = {"old_number": "double", "new_number": "double", "old_text": "string", "new_text": "string"}


def changed_values(rows: DataFrame, key=KEY, version: str = VERSION_COLUMN) -> DataFrame:
    """One row per value that differs between a version of a key and the one before it.

    Numbers are in ``old_number`` and ``new_number``, everything else in
    ``old_text`` and ``new_text``. Null equals only null, NaN only NaN. Copies of a
    version count once. Most keys have a single version: a first, narrow pass finds
    the others, and only their rows are compared in full.
    """
    corrected = rows.groupBy(*key).agg(F.min(version).alias("first"), F.max(version).alias("last"))
    corrected = corrected.filter(F.col("first") < F.col("last")).select(*key)
    versions = rows.join(corrected, list(key), "left_semi").dropDuplicates([*key, version])
    compared = [f for f in rows.schema.fields if f.name not in (*key, version)]
    before = F.lag(F.struct(*[f.name for f in compared])).over(Window.partitionBy(*key).orderBy(version))
    pairs = versions.withColumn("before", before).filter(F.col("before").isNotNull())

    def change(field):
        old, new = F.col("before").getField(field.name), F.col(field.name)
        number = isinstance(field.dataType, NumericType)
        shown = {"old_number": old, "new_number": new} if number else {"old_text": old, "new_text": new}
        values = [shown.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in VALUES.items()]
        entry = F.struct(F.lit(field.name).alias("column_name"), *values)
        return F.when(~old.eqNullSafe(new), entry)

    changes = F.array_compact(F.array(*[change(f) for f in compared]))
    return pairs.select(*key, version, F.inline(changes))


def correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of a player's snapshot that a later version changed, old beside new."""
    return changed_values(player_snapshots(spark, data_dir))
