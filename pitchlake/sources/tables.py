"""Readers for the landed tables and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PLAYER_SNAPSHOTS = "player_snapshots"
SNAPSHOT_FILES = "snapshot_files"
COLUMN_SPECS = "column_specs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def player_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAYER_SNAPSHOTS)


def column_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COLUMN_SPECS)


def snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOT_FILES)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Jobs never fall back to a machine-local temporary folder:
    on a cluster that would not be visible to every executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/pitchlake/{job}/{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder below the shared folder, removed again when the block ends."""
    path = fresh_path(spark, job)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
