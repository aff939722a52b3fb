"""Ingest, storage and export jobs for the snapshot table.

* Classify the landing folder's files and check their headers.
* Load yearly CSVs into one stored table (``sources.landing``), reusing a
  complete stored copy.
* Export the table as CSV, or as Parquet with every numeric column in its
  narrowest lossless type, and read either back unchanged.
* Answer the roster questions from a published copy of the current rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.operators import profiling
from pitchlake.operators.dedup import current_rows, with_year
from pitchlake.plans import roster
from pitchlake.plans.profiles import spec_rows
from pitchlake.sources import landing
from pitchlake.sources.tables import fresh_path, player_snapshots, snapshot_files

LANDING_FOLDER = "landing/ratings"
LOAD_COLUMNS = (
    "player_id", "long_name", "overall", "height_cm", "weight_kg", "value_eur", "source_file", "loaded_at", "year", "id",
)


def snapshot_file_listing(spark: SparkSession, data_dir: str, folder: str = LANDING_FOLDER) -> DataFrame:
    """Every landed file with whether the loader takes it, and why not."""
    return landing.classify_listing(snapshot_files(spark, data_dir), folder)


SNAPSHOT_FILE_LISTING_SQL = r"""
WITH r AS (
  SELECT file_path, file_name,
         CASE WHEN file_path <> 'landing/ratings/' || file_name THEN 'subfolder'
              WHEN NOT suffix(file_name, '.csv') THEN 'not_csv'
              WHEN NOT regexp_full_match(file_name, 'players_\d{2}\.csv') THEN 'bad_name'
              ELSE 'ok' END AS reason
  FROM snapshot_files)
SELECT file_path, file_name, reason = 'ok' AS accepted, reason,
       CASE WHEN reason = 'ok' THEN CAST(substr(file_name, 9, 2) AS INTEGER) END AS year
FROM r
"""


def expected_header(spark: SparkSession, data_dir: str) -> list[str]:
    """The documented file columns in header order (columns the loader adds have no position)."""
    rows = [r for r in spec_rows(spark, data_dir) if r[1] is not None]
    return [r[0] for r in sorted(rows, key=lambda r: r[1])]


def snapshot_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's header against the documented columns: missing, extra or reordered."""
    return landing.header_check(snapshot_files(spark, data_dir), expected_header(spark, data_dir))


SNAPSHOT_HEADER_CHECK_SQL = """
WITH expected AS (
  SELECT list(column_name ORDER BY header_position) AS names FROM column_specs WHERE header_position IS NOT NULL),
h AS (SELECT file_path, string_split(header_line, ',') AS names FROM snapshot_files WHERE header_line IS NOT NULL),
c AS (
  SELECT h.file_path, h.names AS got, e.names AS want,
         len(list_filter(e.names, lambda x: NOT list_contains(h.names, x))) AS missing,
         len(list_filter(h.names, lambda x: NOT list_contains(e.names, x))) AS extra
  FROM h, expected AS e)
SELECT file_path, CAST(len(got) AS INTEGER) AS n_columns, CAST(missing AS INTEGER) AS missing,
       CAST(extra AS INTEGER) AS extra,
       CASE WHEN got = want THEN 'exact' WHEN missing = 0 AND extra = 0 THEN 'reordered' ELSE 'mismatch' END AS verdict
FROM c
"""


def file_schema(table: DataFrame, file_col: str = "source_file") -> T.StructType:
    """Schema of the columns that yearly files hold: the table's columns except the file name."""
    return T.StructType([f for f in table.schema.fields if f.name not in (file_col, "year", "id")])


def load_snapshot_folder(spark: SparkSession, folder: str, schema: T.StructType, store_path: str, multi_line: bool = False) -> DataFrame:
    """Load the yearly CSVs of ``folder`` into a stored table; return the load columns."""
    return landing.load_snapshots(spark, folder, schema, store_path, multi_line=multi_line).select(*LOAD_COLUMNS)


def materialize_snapshot_folder(
    spark: SparkSession, folder: str, schema: T.StructType, store_path: str, refresh: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """The stored table at ``store_path``, built from ``folder`` only when no complete copy exists."""
    return landing.materialize_snapshots(spark, folder, schema, store_path, refresh, multi_line).select(*LOAD_COLUMNS)


CHANGING_COLUMNS = (
    "player_id", "year", "loaded_at", "long_name", "overall", "height_cm", "weight_kg", "mentality_composure", "player_tags",
)


def load_changing_folder(spark: SparkSession, folder: str, schema: T.StructType, store_path: str) -> DataFrame:
    """Load yearly CSVs whose columns differ into one stored table, null where a file lacks a column."""
    return landing.load_snapshots(spark, folder, schema, store_path, multi_line=True, allow_changes=True).select(*CHANGING_COLUMNS)


EXPORT_COLUMNS = ("player_id", "long_name", "club_name", "player_traits", "value_eur", "dob", "source_file", "loaded_at", "year")


def export_snapshot_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every landed row (all columns plus year) as headered CSV files and read them back."""
    rows = with_year(player_snapshots(spark, data_dir))
    out = path or fresh_path(spark, "snapshot_csv")
    landing.write_csv(rows, out)
    return landing.read_csv(spark, out, rows.schema).select(*EXPORT_COLUMNS)


NARROW_COLUMNS = (
    "player_id", "source_file", "loaded_at", "year", "overall", "value_eur", "club_team_id", "league_level",
    "goalkeeping_speed", "mentality_composure",
)


def export_narrowed_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store every landed row with numeric columns in their narrowest lossless types; read back unchanged.

    The narrow types come from one profiling aggregate (one row per numeric
    column reaches the driver). The read-back copy is cast to the input
    types, and every value equals the input value.
    """
    rows = with_year(player_snapshots(spark, data_dir))
    chosen = {r.column_name: r.narrow_type for r in profiling.narrow_numeric_types(rows).collect()}
    out = path or fresh_path(spark, "narrow_snapshot")
    profiling.cast_to(rows, chosen).write.mode("overwrite").partitionBy("year").parquet(out)
    stored = spark.read.parquet(out)
    original = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return profiling.cast_to(stored, original).select(*NARROW_COLUMNS)


NARROW_EXPORT_SQL = r"""
SELECT player_id, source_file, loaded_at,
       TRY_CAST(NULLIF(regexp_extract(source_file, 'players_(\d{2})\.csv$', 1), '') AS INTEGER) AS year,
       overall, value_eur, club_team_id, league_level, goalkeeping_speed, mentality_composure
FROM player_snapshots
"""

EXPORT_SNAPSHOT_CSV_SQL = r"""
SELECT player_id, long_name, club_name, player_traits, value_eur, dob, source_file, loaded_at,
       TRY_CAST(NULLIF(regexp_extract(source_file, 'players_(\d{2})\.csv$', 1), '') AS INTEGER) AS year
FROM player_snapshots
"""


def parquet_round_trip(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Publish by storing a Parquet table in the shared folder and reading it back."""

    def publish(df: DataFrame) -> DataFrame:
        path = fresh_path(spark, "published_snapshots")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return publish


def jdbc_round_trip(url: str, table: str, properties: dict[str, str], connections: int = 8):
    """Publish by replacing a database table and reading it back over parallel connections."""
    from pitchlake.sources import jdbc

    def publish(df: DataFrame) -> DataFrame:
        jdbc.replace_table(df, url, table, properties, connections)
        return jdbc.read_table(df.sparkSession, url, table, properties, "id", connections)

    return publish


def roster_report_of(cur: DataFrame, n: int = 10) -> DataFrame:
    """The three roster answers on one set of current rows, as one long table."""
    expiring = roster.top_expiring_clubs(cur, 22, n).select(
        F.lit("expiring_contracts").alias("question"), F.lit(None).cast("int").alias("year"),
        "club_team_id", "club_name", F.lit(None).cast("string").alias("nation_position"),
        F.col("num_players").cast("double").alias("value"),
    )
    from pitchlake.operators import ranking

    means = ranking.period_means(cur.filter(F.col("age") > 27), list(roster.CLUB), "year", "avg_count")
    veterans = ranking.rank_at_most(means, "avg_count", n).select(
        F.lit("veteran_clubs").alias("question"), F.lit(None).cast("int").alias("year"),
        "club_team_id", "club_name", F.lit(None).cast("string").alias("nation_position"),
        F.col("avg_count").alias("value"),
    )
    nations = ranking.most_frequent_per_group(cur, "year", "nation_position", "max_count").select(
        F.lit("top_nation_position").alias("question"), "year",
        F.lit(None).cast("double").alias("club_team_id"), F.lit(None).cast("string").alias("club_name"),
        "nation_position", F.col("max_count").cast("double").alias("value"),
    )
    return expiring.unionByName(veterans).unionByName(nations)


def roster_questions_report(
    spark: SparkSession, data_dir: str, publish: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Deduplicate the snapshots, publish the current rows, read them back and answer the questions there.

    ``publish`` replaces the published copy and returns it as read back;
    ``jdbc_round_trip`` does that with a database table. Without one, the
    copy is a Parquet table in the shared folder.
    """
    cur = current_rows(player_snapshots(spark, data_dir)).withColumn("id", F.monotonically_increasing_id())
    copy = (publish or parquet_round_trip(spark))(cur)
    return roster_report_of(copy)


ROSTER_QUESTIONS_REPORT_SQL = f"""
SELECT 'expiring_contracts' AS question, CAST(NULL AS INTEGER) AS year, club_team_id, club_name,
       CAST(NULL AS VARCHAR) AS nation_position, CAST(num_players AS DOUBLE) AS value
FROM ({roster.EXPIRING_CONTRACTS_SQL}) AS a
UNION ALL
SELECT 'veteran_clubs', NULL, club_team_id, club_name, NULL, avg_count FROM ({roster.VETERAN_CLUBS_SQL}) AS b
UNION ALL
SELECT 'top_nation_position', year, NULL, NULL, nation_position, CAST(COUNT(*) AS DOUBLE)
FROM ({roster.CURRENT_ROWS_SQL}) AS c WHERE nation_position IS NOT NULL GROUP BY year, nation_position
QUALIFY rank() OVER (PARTITION BY year ORDER BY COUNT(*) DESC) = 1
"""
