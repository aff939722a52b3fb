"""Structured Streaming jobs over snapshot rows as they land.

Rows arrive as Parquet files in a landing folder, oldest first. Every job
records its progress in a checkpoint folder, so a stopped job restarts where
it left off, and a batch that is replayed after a failure replaces its own
output instead of doubling it.

* ``current_table_stream``: the current row per (player, file), late
  corrections replacing earlier versions, repeats changing nothing.
* ``club_count_stream``: players per (year, club), a correction retracting
  the player from the earlier version's club.
* ``null_count_stream``: per-year null counts of every column, every
  arriving row counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.functions.columns import snapshot_year
from pitchlake.operators.dedup import current_rows, with_year
from pitchlake.sources.changes import read_change_sets, write_change_set
from pitchlake.sources.current_table import CurrentTable


def snapshot_stream(spark: SparkSession, folder: str, schema: T.StructType, bytes_per_batch: int = 64 << 30) -> DataFrame:
    """Landed Parquet files of ``folder`` as a stream, oldest file first.

    A batch takes as many files as ``bytes_per_batch`` allows, however small they are.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def _batch_sink(path: str, prepare: Callable[[DataFrame], DataFrame]):
    """foreachBatch writer: one change set per batch id, overwritten on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_change_set(prepare(batch), path, batch_id)

    return write


def _drain(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ current table


def current_table_stream(stream: DataFrame, table: CurrentTable, checkpoint: str) -> None:
    """Keep the stored current rows up to date from ``stream``; run until the landed files are drained.

    Each micro-batch is one merge. Versions may arrive in any order, and a
    batch that is repeated after a failure changes nothing.
    """
    _drain(stream.writeStream.foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id)), checkpoint)


# ------------------------------------------------------------------ club counts with retraction

CLUB_YEAR = ("year", "club_team_id", "club_name")


def club_count_stream(stream: DataFrame, out_path: str, checkpoint: str, counts: Column | None = None) -> None:
    """Keep player counts per (year, club) from ``stream``; corrections move players between clubs.

    The version of each (player, file) that counts so far is kept in a
    ``CurrentTable`` of a few columns. A newer version takes one player from
    the club it replaces and adds one to its own; older and repeated versions
    change nothing. The sums per club are stored per batch before the table
    moves on, so a batch repeated after a failure finds the table as it was
    and stores the same sums again. ``counts`` is a condition on a version's
    row (with its ``year``) that decides whether it counts; by default all do.
    """
    table = CurrentTable(stream.sparkSession, f"{out_path}/counted")
    condition = F.lit(True) if counts is None else F.coalesce(counts, F.lit(False))
    rows = with_year(stream).select(*table.key, table.version_column, *CLUB_YEAR, condition.alias("counted"))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = table.changes(batch, batch_id, carry=[*CLUB_YEAR, "counted"])
        left = F.struct(*[F.col(f"previous.{c}").alias(c) for c in (*CLUB_YEAR, "counted")], F.lit(-1).alias("delta"))
        joined = F.struct(*CLUB_YEAR, "counted", F.lit(1).alias("delta"))
        deltas = changed.select(F.inline(F.array(left, joined))).filter("counted")
        write_change_set(deltas.groupBy(*CLUB_YEAR).agg(F.sum("delta").alias("delta")), out_path, batch_id)
        table.merge(batch, batch_id)

    _drain(rows.writeStream.foreachBatch(write), checkpoint)


def read_club_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """(year, club_team_id, club_name, players) from the stored deltas; empty clubs are left out."""
    deltas = read_change_sets(spark, out_path)
    counts = deltas.groupBy(*CLUB_YEAR).agg(F.sum("delta").cast("bigint").alias("players"))
    return counts.filter(F.col("players") != 0)


# ------------------------------------------------------------------ null counts


def null_count_stream(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Per-year row and null counts of every column, every arriving row counted.

    One streaming aggregate per year (a few rows of state); each batch
    stores the updated years' counts, and the newest stored row per year is
    the answer.
    """
    columns = [c for c in stream.columns]
    with_year = stream.withColumn("year", snapshot_year("source_file"))
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)]
    per_year = with_year.groupBy("year").agg(*aggs)
    _drain(per_year.writeStream.outputMode("update").foreachBatch(_batch_sink(out_path, lambda b: b)), checkpoint)


def read_null_counts(spark: SparkSession, out_path: str, columns: Sequence[str]) -> DataFrame:
    """(year, column_name, n_rows, n_null) from the newest stored counts of each year."""
    stored = read_change_sets(spark, out_path)
    latest = current_rows(stored, ["year"], "batch", add_year=False)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("n_rows"), F.col(f"_null_{i}").alias("n_null"))
        for i, c in enumerate(columns)
    ]
    return latest.select("year", F.inline(F.array(*entries)))
