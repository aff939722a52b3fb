"""Yearly snapshot files: listing, header checks and loading into one table.

A landing folder holds one headered CSV per year, ``players_YY.csv``, next
to files that must be left out. A large year may come as a folder of that name
with several headered CSV files, as :func:`write_csv` makes them. Loading reads every accepted file in one
Spark job per distinct header layout, binds columns by name (never by
position), tags rows with the year from the file name, adds a unique row id
and stores the result partitioned by year.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.functions.columns import snapshot_year

SNAPSHOT_NAME = re.compile(r"^players_(\d{2})\.csv$")
SNAPSHOT_PATH = r"/(players_\d{2}\.csv)(/part-[^/]*)?$"
ROWS_PER_FILE = 100_000  # about 100 MB of snapshot rows: values may span lines, so one task reads a whole file

# Options that make a CSV copy read back exactly: quotes doubled inside
# quoted fields, no trimming, microsecond timestamps. Whether records may span
# lines is chosen per read (see ``_csv_reader``).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def classify_expr(file_path: str | Column, file_name: str | Column, folder: str) -> tuple[Column, Column]:
    """(reason, year) of a landed file as Column expressions.

    'subfolder' when the file is not directly in ``folder``; else 'not_csv'
    without a lower-case '.csv' ending; else 'bad_name' when the name is not
    players_ plus two digits; else 'ok'. The year is set for 'ok' only.
    """
    path = F.col(file_path) if isinstance(file_path, str) else file_path
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    prefix = folder.rstrip("/") + "/"
    direct = path == F.concat(F.lit(prefix), name)
    reason = (
        F.when(~direct, "subfolder")
        .when(~name.endswith(".csv"), "not_csv")
        .when(~name.rlike(SNAPSHOT_NAME.pattern), "bad_name")
        .otherwise("ok")
    )
    return reason, F.when(reason == "ok", snapshot_year(name))


def classify_listing(listing: DataFrame, folder: str) -> DataFrame:
    """(file_path, file_name, accepted, reason, year) for every listed file."""
    reason, year = classify_expr("file_path", "file_name", folder)
    return listing.select(
        "file_path", "file_name", (reason == "ok").alias("accepted"), reason.alias("reason"), year.alias("year")
    )


def header_check(files: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Compare each file's header line with the expected column list.

    ``missing`` counts expected names absent from the header, ``extra`` the
    header names not expected; the verdict is 'exact', 'reordered' (same
    names, other order) or 'mismatch'. Names compare exactly.
    """
    want = F.array(*[F.lit(c) for c in expected])
    header = F.split(F.col("header_line"), ",", -1)
    checked = files.filter(F.col("header_line").isNotNull()).select(
        "file_path",
        header.alias("_h"),
    )
    missing = F.size(F.filter(want, lambda x: ~F.array_contains(F.col("_h"), x)))
    extra = F.size(F.filter(F.col("_h"), lambda x: ~F.array_contains(want, x)))
    return checked.select(
        "file_path",
        F.size("_h").cast("int").alias("n_columns"),
        missing.cast("int").alias("missing"),
        extra.cast("int").alias("extra"),
        F.when(F.col("_h") == want, "exact")
        .when((missing == 0) & (extra == 0), "reordered")
        .otherwise("mismatch")
        .alias("verdict"),
    )


@dataclass(frozen=True)
class LandedFile:
    path: str
    name: str
    header: str | None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_landing(spark: SparkSession, folder: str) -> list[LandedFile]:
    """Files directly in ``folder`` (not recursive), with the first line of each snapshot file.

    A folder named ``*.csv`` counts as one file in parts. Only names and one header
    line per file reach the driver: one entry per yearly file, whatever the size of the files.
    """
    jvm = spark.sparkContext._jvm
    fs, root = _fs(spark, folder)
    out = []
    for status in fs.listStatus(root):
        path = status.getPath()
        name = path.getName()
        first = path
        if status.isDirectory():
            parts = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")]
            if not name.endswith(".csv") or not parts:
                continue
            first = parts[0]
        header = _first_line(jvm, fs, first) if SNAPSHOT_NAME.match(name) else None
        out.append(LandedFile(path.toString(), name, header))
    return out


def _first_line(jvm, fs, path) -> str:
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        return (reader.readLine() or "").rstrip("\r")
    finally:
        reader.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _ddl_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_snapshot_csvs(
    spark: SparkSession, folder: str, schema: T.StructType, file_col: str = "source_file", multi_line: bool = False,
    allow_changes: bool = False,
) -> DataFrame:
    """Every accepted ``players_YY.csv`` in ``folder`` as one DataFrame.

    ``schema`` names the columns the files hold. The file name is added as
    ``file_col`` and the year parsed from it as ``year``. Files are grouped
    by header; each group is one CSV scan with the schema laid out in that
    header's order, and the groups are combined with ``unionByName``, so a
    file with reordered columns loads the same values. A CSV named like a
    snapshot but not exactly ``players_YY.csv`` is an error; other files are
    ignored. A header naming unknown columns or lacking known ones is an
    error too, unless ``allow_changes`` accepts it: then the table has every
    column that any file has, null where a file lacks it, and columns
    without a known type stay text. Large yearly files are split across tasks unless
    ``multi_line`` says that quoted values may hold line breaks.
    """
    files = list_landing(spark, folder)
    bad = [f.name for f in files if f.name.endswith(".csv") and not SNAPSHOT_NAME.match(f.name)]
    if bad:
        raise ValueError(f"unexpected snapshot file names: {bad}")
    by_header: dict[str, list[str]] = {}
    for f in files:
        if f.header is not None:
            by_header.setdefault(f.header, []).append(f.path)
    if not by_header:
        raise ValueError(f"no yearly snapshot files in {folder}")
    fields = {f.name: f for f in schema.fields}
    parts = []
    for header, paths in sorted(by_header.items()):
        names = header.split(",")
        missing, extra = sorted(set(fields) - set(names)), sorted(set(names) - set(fields))
        if (missing or extra) and not allow_changes:
            raise ValueError(f"{', '.join(paths)}: missing columns {missing}, unexpected columns {extra}")
        layout = T.StructType([fields.get(n, T.StructField(n, T.StringType())) for n in names])
        part = _restore_empty(_csv_reader(spark, layout, multi_line).csv(paths))
        file_name = F.regexp_extract("_metadata.file_path", SNAPSHOT_PATH, 1)
        part = part.withColumns({file_col: file_name, "year": snapshot_year(file_name)})
        known = [f.name for f in schema.fields if f.name in names]
        parts.append(part.select(*map(_ddl_name, known + extra), file_col, "year"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=allow_changes)
    return out


TYPES = ("int", "bigint", "double", "date", "timestamp", "string")  # from the narrowest; a type's bit is set where it holds a value
WHOLE = r"^-?(0|[1-9][0-9]*)$"
DECIMAL = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)$"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _types_of(value: Column) -> Column:
    """The types that hold a text without changing it, one bit each; null for null and empty text."""
    whole = value.rlike(WHOLE)
    fits = (
        F.when(value == "", None)
        .when(whole & value.try_cast("int").isNotNull(), 0b100111)
        .when(whole & value.try_cast("bigint").isNotNull(), 0b100110)
        .when(~whole & value.rlike(DECIMAL), 0b100100)
        .when(value.rlike(DAY) & value.try_cast("date").isNotNull(), 0b111000)
        .when(value.rlike(MOMENT) & value.try_cast("timestamp").isNotNull(), 0b110000)
        .otherwise(0b100000)
    )
    return F.when(value.isNotNull(), fits)


def find_types(rows: DataFrame) -> DataFrame:
    """(column_name, data_type, n_values) for every text column of ``rows``, in one pass.

    The type is the first of ``TYPES`` that holds every value of the column; null and empty text are no values, and a
    column without any is a string.
    """
    columns = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    masks = rows.select(*(_types_of(F.col(_ddl_name(c))).alias(f"m{i}") for i, c in enumerate(columns)))
    wide = masks.agg(*(f(f"m{i}").alias(f"{n}{i}") for i in range(len(columns)) for n, f in (("all", F.bit_and), ("n", F.count))))

    def first(mask: Column) -> Column:
        found = F.lit("string")
        for bit, name in reversed(list(enumerate(TYPES))):
            found = F.when(mask.bitwiseAND(F.lit(1 << bit)) != 0, name).otherwise(found)
        return found

    entries = [F.struct(F.lit(c).alias("column_name"), first(F.col(f"all{i}")).alias("data_type"), F.col(f"n{i}").alias("n_values")) for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*entries)))


def load_untyped_snapshots(spark: SparkSession, folder: str, store_path: str, multi_line: bool = True) -> DataFrame:
    """Load the yearly files of ``folder`` without a given schema and store them in the types that their values have.

    Returns what :func:`find_types` found; the stored table has the file name and year besides. The files may
    differ in their columns.
    """
    headers = [f.header for f in list_landing(spark, folder) if f.header is not None]
    names = list(dict.fromkeys(n for h in headers for n in h.split(",")))
    text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    rows = read_snapshot_csvs(spark, folder, text, multi_line=multi_line, allow_changes=True)
    found = find_types(rows.select(*map(_ddl_name, names))).collect()  # one row per column
    typed = [
        F.col(_ddl_name(r.column_name)) if r.data_type == "string" else F.nullif(F.col(_ddl_name(r.column_name)), F.lit("")).cast(r.data_type).alias(r.column_name)
        for r in found
    ]
    rows.select(*typed, "source_file", "year").write.mode("overwrite").partitionBy("year").parquet(store_path)
    return spark.createDataFrame(found, "column_name string, data_type string, n_values bigint")


def load_snapshots(
    spark: SparkSession, folder: str, schema: T.StructType, store_path: str, id_col: str = "id",
    multi_line: bool = False, allow_changes: bool = False,
) -> DataFrame:
    """Combine the yearly files into one stored table with ``year`` and a unique 64-bit ``id``.

    Ids come from ``monotonically_increasing_id`` during the single write,
    then are fixed by reading the stored copy back; they are never
    recomputed. The table is stored as Parquet partitioned by year, so
    year filters prune whole folders.
    """
    rows = read_snapshot_csvs(spark, folder, schema, multi_line=multi_line, allow_changes=allow_changes).withColumn(
        id_col, F.monotonically_increasing_id()
    )
    rows.write.mode("overwrite").partitionBy("year").parquet(store_path)
    return spark.read.parquet(store_path)


def materialize_snapshots(
    spark: SparkSession, folder: str, schema: T.StructType, store_path: str, refresh: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """The stored combined table, built only when no complete copy exists.

    A copy counts as complete when Spark's job-commit marker ``_SUCCESS`` is
    present, which happens only after every task of the write committed. A
    copy left by a stopped run lacks it and is rebuilt in full; ``refresh``
    rebuilds regardless. A complete copy is returned as stored, ids
    included, without reading the sources.
    """
    if not refresh and exists(spark, f"{store_path.rstrip('/')}/_SUCCESS"):
        return spark.read.parquet(store_path)
    return load_snapshots(spark, folder, schema, store_path, multi_line=multi_line)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headered CSV files that read back unchanged.

    No index column is added; each task writes its own files of at most
    ``ROWS_PER_FILE`` rows, so the write and a later read stay parallel.
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"}).csv(path)


# What the reader returns for a quoted empty field (""), so that it stays apart
# from an unquoted empty field, which is NULL.
QUOTED_EMPTY = "\u0000empty\u0000"


def _csv_reader(spark: SparkSession, schema: T.StructType, multi_line: bool):
    """CSV reader with the round-trip options.

    ``multi_line`` lets quoted values hold line breaks, but then a file can
    only be read whole by one task; without it Spark splits large files
    across tasks.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("emptyValue", QUOTED_EMPTY)
        .option("enforceSchema", "false")
        .schema(schema)
    )


def _restore_empty(df: DataFrame) -> DataFrame:
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)) for c in strings})


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with the given schema.

    NULL was written as an empty field and the empty string as "", and the
    two read back apart. Values may span lines, so each file is read by one task.
    """
    return _restore_empty(_csv_reader(spark, schema, multi_line=True).csv(path))
