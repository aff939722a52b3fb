"""Session settings that jobs over wide rows need while they run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Let Spark generate only methods that the JVM compiles to machine code.

    HotSpot interprets methods of over 8000 bytes however often they run, and a step over a hundred
    columns makes such methods. Within this block Spark evaluates those steps in smaller ones. Only what runs
    inside the block gains, so store or collect there.
    """
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, "8000")
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)
