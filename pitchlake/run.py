"""Run one job from the command line.

    python -m pitchlake.run roster.veteran_clubs /data/ratings
    python -m pitchlake.run preparation.feature_table /data/ratings --out /warehouse/features

The job is ``pitchlake.plans.<module>.<function>``, called with the session
and the data folder. Without ``--out`` the first rows are shown; with it the
whole result is written as Parquet. The session must name a shared folder in
``spark.checkpoint.dir`` (for example with ``--conf`` on spark-submit).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module or not function:
        raise SystemExit(f"expected <module>.<job>, got {name!r}")
    job = getattr(importlib.import_module(f"pitchlake.plans.{module}"), function, None)
    if not callable(job):
        raise SystemExit(f"no job {function!r} in pitchlake.plans.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pitchlake.run", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<job>, e.g. roster.veteran_clubs")
    parser.add_argument("data_dir", help="folder with player_snapshots.parquet, column_specs.parquet, snapshot_files.parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"pitchlake {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
