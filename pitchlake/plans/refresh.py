"""The regular load: every month's landed rows are checked, merged and answered from, run by run.

Below one work folder lie the current table (``current``), each run's checked rows and
roster answers, and the log of finished runs. A run's log row is written last and names
the folders of that run. A run that stopped before has no log row and is done again, with
the same result: the table knows which version each run made, and folders that no log row
names are never read. While a run answers from its version of the table, the next month is
merged already.
"""

from __future__ import annotations

import uuid
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.dedup import current_rows
from pitchlake.plans.ingest import roster_report_of
from pitchlake.plans.profiles import spec_rows
from pitchlake.plans.quarantine import column_rules, split_by_rules
from pitchlake.presets import KEY, VERSION_COLUMN
from pitchlake.sources.current_table import PREVIOUS, CurrentTable
from pitchlake.sources.tables import fresh_path, player_snapshots

MONTH = "run_month"
COUNTS = ("n_landed", "n_repeated", "n_rejected", "n_inserted", "n_replaced", "n_superseded", "n_current")
LOG_SCHEMA = ", ".join([f"{MONTH} string", *(f"{c} bigint" for c in COUNTS), "checked_path string", "answers_path string"])


class MonthlyRefresh:
    """Runs of one work folder. One process at a time may use it."""

    def __init__(self, spark: SparkSession, work: str, rules: dict):
        self.spark, self.work, self.rules = spark, work.rstrip("/"), rules
        self.table = CurrentTable(spark, f"{self.work}/current")

    def log(self) -> DataFrame:
        """One row per finished run."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.work}/log")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path.toString())

    def run_open_months(self, landed: DataFrame) -> None:
        """Run every month that has landed rows and no finished run, oldest first.

        All open months are read and checked in one pass, so catching up on years of rows
        doesn't read them once a month.
        """
        in_utc = F.to_utc_timestamp(VERSION_COLUMN, F.current_timezone())
        rows = landed.withColumn(MONTH, F.date_format(in_utc, "yyyy-MM")).filter(F.col(MONTH).isNotNull())
        finished = [r[0] for r in self.log().select(MONTH).collect()]
        rows = rows.filter(~F.col(MONTH).isin(finished)) if finished else rows
        n_landed = {r[0]: r[1] for r in rows.groupBy(MONTH).count().collect()}
        if not n_landed:
            return
        folder = f"{self.work}/checked/{uuid.uuid4().hex}"
        versions = current_rows(rows, [*KEY, VERSION_COLUMN], add_year=False).hint("rebalance", MONTH)
        checked = split_by_rules(self.spark, versions, self.rules, folder, (MONTH,))
        n_checked = {(r[0], r[1]): r[2] for r in checked.groupBy(MONTH, "status").count().collect()}
        with ThreadPoolExecutor(1) as beside:
            before: Future | None = None
            for month in sorted(n_landed):
                accepted = checked.filter((F.col(MONTH) == month) & (F.col("status") == "accepted")).drop(MONTH, "status", "violations")
                n_accepted, n_rejected = (n_checked.get((month, status), 0) for status in ("accepted", "rejected"))
                version, n_changed, n_inserted = self.merge(month, accepted)
                counts = (n_landed[month], n_landed[month] - n_accepted - n_rejected, n_rejected, n_inserted, n_changed - n_inserted, n_accepted - n_changed)
                if before:
                    before.result()  # a run that fails ends the later ones
                before = beside.submit(self.finish, month, version, counts, f"{folder}/{MONTH}={month}")
            before.result()

    def merge(self, month: str, accepted: DataFrame) -> tuple[int, int, int]:
        """Merge a month's accepted versions; return the table's version after it and how many rows it changed and inserted."""
        year, number = map(int, month.split("-"))
        version = year * 12 + number
        per_part = self.table.changes(accepted, version).groupBy(self.table.part().alias("part")).agg(
            F.count(F.lit(1)), F.count_if(F.col(PREVIOUS).isNull())
        ).collect()  # at most one row per part of the table
        empty = self.table.newest(below=version + 1) is None
        if (per_part or empty) and not self.table.holds(version):
            self.table.merge(accepted, version, [r[0] for r in per_part])
        return version, sum(r[1] for r in per_part), sum(r[2] for r in per_part)

    def finish(self, month: str, version: int, counts: tuple[int, ...], checked_path: str) -> None:
        """Answer the roster questions from the table as the month left it, and log the run."""
        current = self.table.read(self.table.newest(below=version + 1).number)
        answers_path = f"{self.work}/answers/{month}-{uuid.uuid4().hex}"
        roster_report_of(current).coalesce(1).write.parquet(answers_path)
        entry = self.spark.createDataFrame([(month, *counts, current.count(), checked_path, answers_path)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.work}/log")


def monthly_refresh(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run every open month of the landed rows and return the log: what each run landed, set aside, inserted and replaced.

    With the ``work`` folder of an earlier call, finished months are left as they are.
    """
    landed = player_snapshots(spark, data_dir)
    rules = column_rules(spec_rows(spark, data_dir), landed.columns)
    refresh = MonthlyRefresh(spark, work or fresh_path(spark, "monthly_refresh"), rules)
    refresh.run_open_months(landed)
    return refresh.log().select(MONTH, *COUNTS)
