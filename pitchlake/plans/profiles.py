"""Data-quality profiles of the landed snapshot rows.

Null shares (overall, per year), sparse columns, numeric ranges, modes,
documented-rule violations, narrow storage types, approximate quantiles and
distinct counts, position vocabulary, per-year landing checks and repeated
keys. Each job is one or two aggregates over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.columns import parse_rating
from pitchlake.operators import profiling
from pitchlake.operators.correlation import pairwise_correlations
from pitchlake.operators.dedup import current_rows, current_rows_with_versions, with_year
from pitchlake.plans.roster import CURRENT_ROWS_SQL
from pitchlake.presets import RATING_COLUMNS
from pitchlake.sources.tables import column_specs, player_snapshots

# The landed rows with their snapshot year, in SQL.
LANDED_WITH_YEAR_SQL = r"""
SELECT *, TRY_CAST(NULLIF(regexp_extract(source_file, 'players_(\d{2})\.csv$', 1), '') AS INTEGER) AS year
FROM player_snapshots
"""


def spec_rows(spark: SparkSession, data_dir: str) -> list[tuple]:
    """The column rules table: (column_name, header_position, source_type, role, max_length, required).

    ``column_specs`` has one row per column of the schema, a fixed size that
    does not grow with the data, so reading it on the driver is safe.
    """
    cols = ["column_name", "header_position", "source_type", "role", "max_length", "required"]
    return [tuple(r) for r in column_specs(spark, data_dir).select(*cols).collect()]


def columns_with_role(spark: SparkSession, data_dir: str, *roles: str) -> list[str]:
    rows = sorted(spec_rows(spark, data_dir), key=lambda r: (r[1] is None, r[1] or 0))
    return [r[0] for r in rows if r[3] in roles]


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every landed column, repeats included, in one pass."""
    return profiling.null_profile(player_snapshots(spark, data_dir)).select("column_name", "n_rows", "n_null", "pct_null")


NULL_PROFILE_SQL = """
WITH wide AS (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM player_snapshots),
long AS (UNPIVOT wide ON COLUMNS(*) INTO NAME column_name VALUE n_null),
total AS (SELECT COUNT(*) AS n_rows FROM player_snapshots)
SELECT column_name, n_rows, n_null, 100.0 * n_null / n_rows AS pct_null FROM long, total
"""


def null_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every landed column per snapshot year; ``all_null`` marks empty columns."""
    raw = player_snapshots(spark, data_dir)
    prof = profiling.null_profile(with_year(raw), by=["year"])
    return prof.select(
        "year", "column_name", "n_rows", "n_null", "pct_null", (F.col("n_null") == F.col("n_rows")).alias("all_null")
    )


NULL_PROFILE_BY_YEAR_SQL = f"""
WITH t AS ({LANDED_WITH_YEAR_SQL}),
wide AS (SELECT year AS year_, COUNT(*) AS rows_, COUNT(*) - COUNT(COLUMNS(* EXCLUDE (year))) FROM t GROUP BY year),
long AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (year_, rows_)) INTO NAME column_name VALUE n_null)
SELECT year_ AS year, column_name, rows_ AS n_rows, n_null, 100.0 * n_null / rows_ AS pct_null,
       n_null = rows_ AS all_null
FROM long
"""


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed columns strictly more than half null, which the cleaning recipe drops."""
    return profiling.sparse_columns(player_snapshots(spark, data_dir))


SPARSE_COLUMNS_SQL = f"SELECT column_name, pct_null FROM ({NULL_PROFILE_SQL}) AS p WHERE pct_null > 50"


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest value of every numeric landed column, ignoring NULL and NaN."""
    return profiling.numeric_ranges(player_snapshots(spark, data_dir))


def columns_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous feature columns with at least one missing value in the current rows.

    Ratings count by their parsed base value, so unparseable text is missing.
    """
    cols = [c for c in columns_with_role(spark, data_dir, "continuous") if c != "year"]
    cur = current_rows(player_snapshots(spark, data_dir))
    parsed = cur.select(*[parse_rating(c).alias(c) if c in RATING_COLUMNS else F.col(c) for c in cols])
    return profiling.missing_counts(parsed, cols).filter(F.col("n_missing") > 0)


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each nominal and ordinal column over the current rows."""
    cols = columns_with_role(spark, data_dir, "nominal", "ordinal")
    cur = current_rows(player_snapshots(spark, data_dir))
    return profiling.column_modes(cur, cols)


COLUMN_MODES_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
long AS (SELECT 'league_name' AS column_name, league_name AS value FROM cur
         UNION ALL SELECT 'club_position', club_position FROM cur
         UNION ALL SELECT 'work_rate', work_rate FROM cur
         UNION ALL SELECT 'preferred_foot', preferred_foot FROM cur),
counts AS (SELECT column_name, value, COUNT(*) AS n FROM long GROUP BY column_name, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS r
           FROM counts WHERE value IS NOT NULL),
nulls AS (SELECT column_name, COALESCE(SUM(n) FILTER (WHERE value IS NULL), 0) AS n_null
          FROM counts GROUP BY column_name)
SELECT nulls.column_name, ranked.value AS mode_value, COALESCE(ranked.n, 0) AS mode_count,
       CAST(nulls.n_null AS BIGINT) AS n_null
FROM nulls LEFT JOIN ranked ON nulls.column_name = ranked.column_name AND ranked.r = 1
"""


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the documented not-null, length and natural-key rules in the landed rows.

    All not-null and length rules are one aggregate; the natural-key rule is
    a grouped count whose duplicates combine map-side.
    """
    raw = player_snapshots(spark, data_dir)
    present = set(raw.columns)
    specs = spec_rows(spark, data_dir)
    rules = []
    for name, _, _, _, max_length, required in specs:
        if name not in present:
            continue
        if required:
            rules.append(("required", name, F.count_if(F.col(name).isNull())))
        if max_length is not None:
            rules.append(("max_length", name, F.count_if(F.char_length(F.col(name).cast("string")) > int(max_length))))
    wide = raw.agg(*[expr.alias(f"_v{i}") for i, (_, _, expr) in enumerate(rules)])
    entries = [
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"_v{i}").alias("violations"))
        for i, (rule, col, _) in enumerate(rules)
    ]
    per_column = wide.select(F.inline(F.array(*entries)))
    keys = raw.groupBy("player_id", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    natural = keys.agg(F.coalesce(F.sum("_n") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit("natural_key").alias("rule"), F.lit("player_id, year").alias("column_name"), "violations"
    )
    return per_column.unionByName(natural)


def narrow_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest lossless Spark type of every numeric landed column."""
    return profiling.narrow_numeric_types(player_snapshots(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of value and wage per year, over current rows."""
    cur = current_rows(player_snapshots(spark, data_dir))
    return profiling.approx_quantiles(cur, ["year"], ["value_eur", "wage_eur"], [0.25, 0.5, 0.75, 0.9]).select(
        "year", "column_name", "quantile", "value", "n_values"
    )


def approx_distinct_players(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per (year, league) with a HyperLogLog++ sketch, plus exact rows."""
    raw = with_year(player_snapshots(spark, data_dir))
    return raw.groupBy("year", "league_name").agg(
        F.approx_count_distinct("player_id", rsd).alias("distinct_players"), F.count(F.lit(1)).alias("n_rows")
    )


def position_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct position tokens over the current rows, with how many rows hold each."""
    return profiling.token_counts(current_rows(player_snapshots(spark, data_dir)), "player_positions")


POSITION_VOCABULARY_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL})
SELECT token, COUNT(*) AS n_rows FROM (
  SELECT unnest(list_distinct(string_split(player_positions, ', '))) AS token
  FROM cur WHERE player_positions IS NOT NULL) AS t
GROUP BY token
"""


def snapshot_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, players, repeated rows and corrected players per snapshot year.

    Landed rows that agree on (player_id, source_file, loaded_at) are
    copies, so distinct rows are counted on that key rather than by
    shuffling every column. Each step is a grouped aggregate that shrinks
    the data before the next.
    """
    raw = with_year(player_snapshots(spark, data_dir))
    copies = raw.groupBy("year", "player_id", "source_file", "loaded_at").agg(F.count(F.lit(1)).alias("_copies"))
    versions = copies.groupBy("year", "player_id", "loaded_at").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    players = versions.groupBy("year", "player_id").agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_distinct_rows").alias("_distinct_rows"),
        F.count(F.lit(1)).alias("_loads"),
    )
    return players.groupBy("year").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("players"),
        (F.sum("_rows") - F.sum("_distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("_loads") > 1).alias("corrected_players"),
    )


SNAPSHOT_YEAR_COUNTS_SQL = f"""
WITH t AS ({LANDED_WITH_YEAR_SQL}),
d AS (SELECT year, COUNT(*) AS n FROM (SELECT DISTINCT * FROM t) AS x GROUP BY year),
c AS (SELECT year, COUNT(*) AS corrected FROM (
        SELECT year, player_id FROM t GROUP BY year, player_id HAVING COUNT(DISTINCT loaded_at) > 1) AS y
      GROUP BY year)
SELECT t.year, COUNT(*) AS rows, COUNT(DISTINCT player_id) AS players,
       COUNT(*) - ANY_VALUE(d.n) AS repeated_rows, COALESCE(ANY_VALUE(c.corrected), 0) AS corrected_players
FROM t JOIN d ON t.year = d.year LEFT JOIN c ON t.year = c.year
GROUP BY t.year
"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (player, year) that landed more than once, with copies, versions and load times."""
    raw = with_year(player_snapshots(spark, data_dir))
    per_load = raw.groupBy("player_id", "year", "loaded_at").agg(
        F.count(F.lit(1)).alias("_n"), F.min("overall").alias("_lo"), F.max("overall").alias("_hi")
    )
    per_key = per_load.groupBy("player_id", "year").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.min("_lo") != F.max("_hi")).alias("overall_changed"),
    )
    return per_key.filter(F.col("n_rows") > 1)


DUPLICATE_KEY_REPORT_SQL = f"""
WITH t AS ({LANDED_WITH_YEAR_SQL})
SELECT player_id, year, COUNT(*) AS n_rows, COUNT(DISTINCT loaded_at) AS n_versions,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
       COUNT(DISTINCT overall) > 1 AS overall_changed
FROM t GROUP BY player_id, year HAVING COUNT(*) > 1
"""


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid row per player and snapshot (the latest load), with the number of landed versions."""
    read = ["player_id", "source_file", "loaded_at", "overall", "value_eur", "wage_eur", "club_contract_valid_until", "long_name"]
    cur = current_rows_with_versions(player_snapshots(spark, data_dir).select(*read))
    return cur.select("player_id", "year", *read[1:], "versions")


LATEST_SNAPSHOT_ROWS_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
v AS (SELECT player_id, source_file, COUNT(*) AS versions FROM player_snapshots GROUP BY player_id, source_file)
SELECT cur.player_id, year, cur.source_file, loaded_at, overall, value_eur, wage_eur,
       club_contract_valid_until, long_name, versions
FROM cur JOIN v ON cur.player_id = v.player_id AND cur.source_file = v.source_file
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the overall rating and every continuous feature with each other, over the current rows."""
    columns = ["overall", *columns_with_role(spark, data_dir, "continuous")]
    cur = current_rows(player_snapshots(spark, data_dir))
    values = cur.select(*[parse_rating(c).alias(c) if c in RATING_COLUMNS else c for c in columns])
    return pairwise_correlations(values, columns)


def data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the values of every column are distributed over the current rows."""
    raw = player_snapshots(spark, data_dir)
    return profiling.data_report(current_rows(raw).select(*raw.columns).checkpoint())
