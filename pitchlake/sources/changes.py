"""Results of a stream kept as numbered change sets.

A writer stores each batch of new or replaced rows in its own folder,
``<path>/changes/batch=<n>``, with overwrite, so writing the same batch
number again (a retried task, a replayed micro-batch) replaces that batch
instead of adding to it. Readers combine all change sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

CHANGES = "changes"


def write_change_set(df: DataFrame, path: str, batch: int, partition_by: Sequence[str] = ()) -> None:
    """Store one batch; ``partition_by`` lays it out in folders so readers can skip whole parts."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{CHANGES}/batch={batch}")


def read_change_sets(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All change sets under ``path``, with their ``batch`` number.

    With ``schema`` a table whose batches have been empty so far can be read too.
    """
    reader = spark.read.option("basePath", f"{path}/{CHANGES}")
    if schema:
        reader = reader.schema(StructType([*schema.fields, StructField("batch", IntegerType())]))
    return reader.parquet(f"{path}/{CHANGES}/batch=*")
