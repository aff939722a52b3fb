"""Relational database copies of a table over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller; nothing is stored here. Writes replace the table's content and run
one connection per partition in batches; reads split an integer column
into ranges read over parallel connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str], num_partitions: int = 8, batch_size: int = 10_000
) -> None:
    """Replace the database table's content with ``df``.

    ``truncate`` keeps the table definition when it exists, so repeated
    runs hold only the latest write. ``numPartitions`` caps the number of
    concurrent connections.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(num_partitions))
        .jdbc(url, table, properties=properties)
    )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str = "id",
    num_partitions: int = 8,
) -> DataFrame:
    """Read a table over ``num_partitions`` parallel connections split by ranges of an integer column.

    Only the column's bounds are fetched first (one small query); every row
    then flows straight from the database to the executors.
    """
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds"
    lo, hi = spark.read.jdbc(url, bounds_query, properties=properties).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )
