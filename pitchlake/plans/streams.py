"""Continuous jobs over a landing folder that fills with snapshot rows.

Each ``run_*`` drains the files landed so far and stops; calling it again
with the same work folder resumes from its checkpoint and picks up only
new files. Each ``*_result`` reads what the job has stored so far. The
batch job ``merge_snapshot_updates`` keeps the same kind of stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.operators import ranking
from pitchlake.plans.roster import CLUB
from pitchlake.presets import VERSION_COLUMN
from pitchlake.sources.current_table import CurrentTable
from pitchlake.sources.tables import fresh_path, player_snapshots
from pitchlake.streaming import snapshots as stream_jobs

CURRENT_COLUMNS = (
    "player_id", "year", "source_file", "loaded_at", "overall", "value_eur", "wage_eur",
    "club_contract_valid_until", "long_name",
)


def run_current_table(spark: SparkSession, folder: str, schema: T.StructType, work: str) -> None:
    """Bring the current table under ``work`` up to date with the files in ``folder``."""
    stream = stream_jobs.snapshot_stream(spark, folder, schema)
    stream_jobs.current_table_stream(stream, CurrentTable(spark, f"{work}/current"), f"{work}/checkpoints/current")


def current_table_result(spark: SparkSession, work: str) -> DataFrame:
    return CurrentTable(spark, f"{work}/current").read().select(*CURRENT_COLUMNS)


def run_club_counts(spark: SparkSession, folder: str, schema: T.StructType, work: str) -> None:
    """Bring per-club player counts under ``work`` up to date with the files in ``folder``."""
    stream = stream_jobs.snapshot_stream(spark, folder, schema)
    stream_jobs.club_count_stream(stream, f"{work}/clubs", f"{work}/checkpoints/clubs")


def club_counts_result(spark: SparkSession, work: str) -> DataFrame:
    return stream_jobs.read_club_counts(spark, f"{work}/clubs")


def run_expiring_counts(spark: SparkSession, folder: str, schema: T.StructType, work: str) -> None:
    """Keep counts of snapshot-22 players whose contract ends in 2023, per club."""
    stream = stream_jobs.snapshot_stream(spark, folder, schema)
    expiring = (F.col("year") == 22) & (F.col("club_contract_valid_until") == 2023)
    stream_jobs.club_count_stream(stream, f"{work}/expiring", f"{work}/checkpoints/expiring", counts=expiring)


def expiring_contracts_result(spark: SparkSession, work: str, n: int = 10) -> DataFrame:
    """The current top ``n`` clubs by expiring contracts, ties cut by club id then name."""
    counts = stream_jobs.read_club_counts(spark, f"{work}/expiring").withColumnRenamed("players", "num_players")
    ordered = counts.orderBy(F.col("num_players").desc(), *[F.col(k).asc_nulls_last() for k in CLUB])
    return ordered.limit(n).select("club_team_id", "club_name", "num_players")


def run_null_counts(spark: SparkSession, folder: str, schema: T.StructType, work: str) -> None:
    """Keep per-year null counts of every column under ``work``."""
    stream = stream_jobs.snapshot_stream(spark, folder, schema)
    stream_jobs.null_count_stream(stream, f"{work}/nulls", f"{work}/checkpoints/nulls")


def null_profile_result(spark: SparkSession, work: str, columns) -> DataFrame:
    return stream_jobs.read_null_counts(spark, f"{work}/nulls", columns)


def merge_snapshot_updates(
    spark: SparkSession, data_dir: str, cut: str = "2021-01-01 00:00:00", table_path: str | None = None
) -> DataFrame:
    """Build the current table from rows loaded before ``cut``, then upsert the rows loaded since.

    A later version replaces the stored one, a new player-year is
    inserted, and merging the same rows a second time changes nothing. The
    table (``sources.current_table``) holds only current rows, with every column
    and ``year``; a merge reads and rewrites only the parts it touches.
    """
    raw = player_snapshots(spark, data_dir)
    table = CurrentTable(spark, table_path or fresh_path(spark, "current_table"))
    before = raw.filter(F.col(VERSION_COLUMN) < F.lit(cut).cast("timestamp"))
    since = raw.filter(F.col(VERSION_COLUMN) >= F.lit(cut).cast("timestamp"))
    for rows in (before, since, since):
        table.merge(rows)
    return table.read().select(*CURRENT_COLUMNS)


def club_year_players(cur: DataFrame) -> DataFrame:
    """Players per (year, club) over current rows: what the club-count stream must equal."""
    return ranking.group_counts(cur, ["year", *CLUB], "players")
