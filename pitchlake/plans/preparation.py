"""Cleaning and feature preparation jobs over the current snapshot rows.

The feature jobs share one MLlib pipeline (``operators.features``): fitted
once, saved with its fitted state, and applied to any rows. Multi-pass fits
read a checkpointed copy of their narrow input, so a lost executor costs a
re-read of that copy, not a re-run of the deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators import cleaning, features, sampling
from pitchlake.operators.dedup import current_rows
from pitchlake.plans.profiles import spec_rows
from pitchlake.plans.roster import CURRENT_ROWS_SQL
from pitchlake.presets import (
    CLEANING_DROPPED_COLUMNS,
    POSITION_TOKENS,
    RATING_COLUMNS,
    SEED,
    FeatureSpec,
    feature_spec_from_rows,
)
from pitchlake.session import small_methods
from pitchlake.sources.tables import fresh_path, player_snapshots

KEYS = ("player_id", "year")


def player_spec(spark: SparkSession, data_dir: str) -> FeatureSpec:
    """The feature roles of the player table, read from ``column_specs``."""
    return feature_spec_from_rows([(r[0], r[1], r[3]) for r in spec_rows(spark, data_dir)])


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(player_snapshots(spark, data_dir))


def store_and_read(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored copy."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- parsing and filling


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 position ratings of every current row as integer base ratings."""
    cur = current(spark, data_dir)
    return cleaning.parse_ratings(cur, RATING_COLUMNS).select(*KEYS, *RATING_COLUMNS)


def _sql_rating(c: str, separators: str = "[+-]") -> str:
    part = f"regexp_split_to_array({c}, '{separators}')[1]"
    return f"CASE WHEN regexp_full_match({part}, '[0-9]+') THEN TRY_CAST({part} AS INTEGER) END AS {c}"


PARSE_RATINGS_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL})
SELECT player_id, year, {", ".join(_sql_rating(c) for c in RATING_COLUMNS)} FROM cur
"""


def position_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicator per position token of every current row's position list."""
    cur = current(spark, data_dir)
    out = cleaning.position_indicators(cur, "player_positions", POSITION_TOKENS)
    return out.select(*KEYS, *[f"Position_{t}" for t in POSITION_TOKENS])


def _sql_flag(t: str, src: str = "player_positions") -> str:
    return f"CASE WHEN list_contains(string_split({src}, ', '), '{t}') THEN 1 ELSE 0 END AS Position_{t}"


POSITION_INDICATORS_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL})
SELECT player_id, year, {", ".join(_sql_flag(t) for t in POSITION_TOKENS)} FROM cur
"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """League names and club positions with gaps filled by each column's mode over current rows."""
    cur = current(spark, data_dir).select(*KEYS, "league_name", "club_position")
    model = features.ModeImputer(inputCols=["league_name", "club_position"]).fit(cur)
    return model.transform(cur)


IMPUTE_MODE_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
lm AS (SELECT league_name AS v FROM cur WHERE league_name IS NOT NULL
       GROUP BY league_name ORDER BY COUNT(*) DESC, league_name LIMIT 1),
cm AS (SELECT club_position AS v FROM cur WHERE club_position IS NOT NULL
       GROUP BY club_position ORDER BY COUNT(*) DESC, club_position LIMIT 1)
SELECT player_id, year, COALESCE(league_name, (SELECT v FROM lm)) AS league_name,
       COALESCE(club_position, (SELECT v FROM cm)) AS club_position
FROM cur
"""


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every continuous feature column with gaps filled by its mean, one row per row and column.

    The wide filled table is stored; the answer is its long form, with the
    filled value as a double.
    """
    spec = player_spec(spark, data_dir)
    cols = [c for c in spec.continuous if c != "year"]
    cur = current(spark, data_dir).select(*KEYS, *cols)
    parsed = cleaning.parse_ratings(cur, [c for c in cols if c in RATING_COLUMNS])
    with small_methods(spark):
        parsed = parsed.checkpoint(eager=True)  # the means and the fill each take a pass
        model = features.Imputer(strategy="mean", inputCols=cols, outputCols=cols).fit(parsed)
        stored = store_and_read(model.transform(parsed), fresh_path(spark, "impute_mean"))
    return long_form(stored, cols)


def long_form(df: DataFrame, columns: Sequence[str], at_once: int = 8) -> DataFrame:
    """(keys, column_name, value as a double), one row per row and column.

    A few columns at a time: the stored copy is read by column anyway, and the JVM doesn't
    compile the one large method that all columns together would need.
    """
    def part(some: Sequence[str]) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in some]
        return df.select(*KEYS, F.inline(F.array(*entries)))

    return reduce(DataFrame.union, [part(columns[i : i + at_once]) for i in range(0, len(columns), at_once)])


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source column of the current rows with numbers filled by 0 and text by 'NA'.

    The whole filled table is stored; selected columns are returned.
    """
    cur = current(spark, data_dir)
    filled = store_and_read(cleaning.fill_constants(cur), fresh_path(spark, "fill_constants"))
    return filled.select(
        *KEYS, "overall", "mentality_composure", "value_eur", "club_team_id", "pace", "club_name",
        "nation_position", "ls", "club_joined",
    )


FILL_CONSTANTS_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL})
SELECT player_id, year, COALESCE(overall, 0) AS overall, COALESCE(mentality_composure, 0) AS mentality_composure,
       CASE WHEN value_eur IS NULL OR isnan(value_eur) THEN 0 ELSE value_eur END AS value_eur,
       CASE WHEN club_team_id IS NULL OR isnan(club_team_id) THEN 0 ELSE club_team_id END AS club_team_id,
       CASE WHEN pace IS NULL OR isnan(pace) THEN 0 ELSE pace END AS pace,
       COALESCE(club_name, 'NA') AS club_name, COALESCE(nation_position, 'NA') AS nation_position,
       COALESCE(ls, 'NA') AS ls, club_joined
FROM cur
"""

CLEAN_TABLE_COLUMNS = (
    "year", "overall", "value_eur", "league_name", "mentality_composure", "st", "gk",
    *[f"Position_{t}" for t in POSITION_TOKENS],
)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-alone cleaning recipe over the current rows; the cleaned table is stored."""
    cur = current(spark, data_dir).drop("source_file", "loaded_at")
    cleaned = cleaning.clean_table(cur, CLEANING_DROPPED_COLUMNS, RATING_COLUMNS, "player_positions", POSITION_TOKENS)
    stored = store_and_read(cleaned, fresh_path(spark, "clean_table"))
    return stored.select(*CLEAN_TABLE_COLUMNS)


def _sql_plus_rating(c: str) -> str:
    part = f"split_part(COALESCE({c}, 'NA'), '+', 1)"
    return f"CASE WHEN regexp_full_match({part}, '[0-9]+') THEN TRY_CAST({part} AS INTEGER) END AS {c}"


CLEAN_TABLE_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL})
SELECT year, COALESCE(overall, 0) AS overall,
       CASE WHEN value_eur IS NULL OR isnan(value_eur) THEN 0 ELSE value_eur END AS value_eur,
       COALESCE(league_name, 'NA') AS league_name, COALESCE(mentality_composure, 0) AS mentality_composure,
       {_sql_plus_rating("st")}, {_sql_plus_rating("gk")},
       {", ".join(_sql_flag(t, "COALESCE(player_positions, 'NA')") for t in POSITION_TOKENS)}
FROM cur
"""

# ---------------------------------------------------------------- keyed sampling and splits


def sample_fraction(df: DataFrame, fraction: float, seed: int = SEED, keys=KEYS, salt: str = "sample") -> DataFrame:
    """Rows whose keyed hash falls below ``fraction``: the same rows on any layout or retry."""
    return sampling.sample_rows(df, fraction, seed, keys, salt)


def assign_splits(
    df: DataFrame, weights=(0.6, 0.2, 0.2), names=("train", "validation", "test"), seed: int = SEED, keys=KEYS
) -> DataFrame:
    """Add ``split`` from a keyed hash: cumulative weight bands, independent of partitioning."""
    return sampling.split_rows(df, weights, seed, keys, names)


def sample_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 10 percent sample of current player-years."""
    return sample_fraction(current(spark, data_dir), 0.1).select(*KEYS)


_SQL_U = "CAST(('0x' || substr(md5('{salt}:3407:' || CAST(player_id AS VARCHAR) || ':' || CAST(year AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"

SAMPLE_PLAYERS_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL})
SELECT player_id, year FROM cur WHERE {_SQL_U.format(salt="sample")} < 0.1
"""


def split_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test (60/20/20) of every current player-year, by keyed hash."""
    return assign_splits(current(spark, data_dir)).select(*KEYS, "split")


SPLIT_CASE_SQL = (
    f"CASE WHEN {_SQL_U.format(salt='split')} < 0.6 THEN 'train' "
    f"WHEN {_SQL_U.format(salt='split')} < 0.8 THEN 'validation' ELSE 'test' END"
)

SPLIT_ASSIGNMENTS_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL})
SELECT player_id, year, {SPLIT_CASE_SQL} AS split FROM cur
"""

# ---------------------------------------------------------------- the feature pipeline


def feature_inputs(spark: SparkSession, data_dir: str, spec: FeatureSpec) -> DataFrame:
    """Narrow current rows for the feature pipeline, checkpointed for the multi-pass fit."""
    return features.feature_inputs(current(spark, data_dir), spec).checkpoint(eager=True)


def parsed_inputs(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The feature pipeline's narrow input with its texts parsed, checkpointed once for all passes of a fit."""
    with small_methods(rows.sparkSession):
        return features.parse_inputs(features.feature_inputs(rows, spec), spec).checkpoint(eager=True)


def fitted_feature_table(spark: SparkSession, data_dir: str, split: bool = False):
    """(spec, fitted pipeline, transformed rows) fitted on all current rows."""
    spec = player_spec(spark, data_dir)
    cur = current(spark, data_dir)
    rows = parsed_inputs(assign_splits(cur) if split else cur, spec)
    with small_methods(spark):
        model = features.fit_parsed(rows, spec)
    return spec, model, features.transform_parsed(model, rows)


NOMINAL_INDEXES_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
lm AS (SELECT league_name AS v FROM cur WHERE league_name IS NOT NULL
       GROUP BY league_name ORDER BY COUNT(*) DESC, league_name LIMIT 1),
cm AS (SELECT club_position AS v FROM cur WHERE club_position IS NOT NULL
       GROUP BY club_position ORDER BY COUNT(*) DESC, club_position LIMIT 1),
filled AS (SELECT COALESCE(league_name, (SELECT v FROM lm)) AS league_name,
                  COALESCE(club_position, (SELECT v FROM cm)) AS club_position, work_rate, preferred_foot FROM cur),
long AS (SELECT 'league_name' AS column_name, league_name AS value FROM filled
         UNION ALL SELECT 'club_position', club_position FROM filled
         UNION ALL SELECT 'work_rate', work_rate FROM filled
         UNION ALL SELECT 'preferred_foot', preferred_foot FROM filled),
counts AS (SELECT column_name, value, COUNT(*) AS n FROM long WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value AS category, n AS n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS category_index
FROM counts
"""


def nominal_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-to-index tables of the nominal and ordinal columns, by falling frequency.

    ``league_name`` and ``club_position`` are counted after mode filling;
    NULL categories get no row. The index is a rank over each column's
    counts, ties by category in code-point order.
    """
    from pitchlake.operators.profiling import value_counts
    from pyspark.sql import Window

    spec = player_spec(spark, data_dir)
    cur = current(spark, data_dir)
    filled = features.ModeImputer(inputCols=list(spec.mode_imputed)).fit(cur).transform(cur)
    cols = list(spec.nominal) + list(spec.ordinal)
    counts = value_counts(filled, cols).filter(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value"))
    return counts.select(
        "column_name",
        F.col("value").alias("category"),
        F.col("n").alias("n_rows"),
        (F.row_number().over(w) - 1).cast("int").alias("category_index"),
    )


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot arrays of the nominal columns; the least frequent category, and NULL ``work_rate``, is all zeros."""
    spec = player_spec(spark, data_dir)
    cur = current(spark, data_dir)
    rows = cur.select(*KEYS, *spec.nominal)
    filled = features.ModeImputer(inputCols=list(spec.mode_imputed)).fit(rows).transform(rows)
    index_cols = [f"{c}_index" for c in spec.nominal]
    onehot_cols = [f"{c}_onehot" for c in spec.nominal]
    indexed = features.StringIndexer(
        inputCols=list(spec.nominal), outputCols=index_cols, stringOrderType="frequencyDesc", handleInvalid="keep"
    ).fit(filled).transform(filled)
    indexed = features.UnknownAsLastCategory(inputCols=index_cols).transform(indexed)
    encoded = features.OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols, dropLast=True).fit(indexed)
    return features.as_arrays(encoded.transform(indexed), *onehot_cols).select(*KEYS, *onehot_cols)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled feature vector (continuous, positions, ordinal index, one-hot) of every current row."""
    _, _, table = fitted_feature_table(spark, data_dir)
    return features.as_arrays(table, features.UNSCALED).select(
        *KEYS, "outcome", F.col(features.UNSCALED).alias("features")
    )


def feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and sample standard deviation of every feature position: the scaler's fitted state."""
    spec = player_spec(spark, data_dir)
    with small_methods(spark):
        model = features.fit_parsed(parsed_inputs(current(spark, data_dir), spec), spec)
    names = features.feature_names(model, spec)
    stds = features.fitted_scales(model)
    rows = [(i, n, s) for i, (n, s) in enumerate(zip(names, stds))]
    return spark.createDataFrame(rows, "feature_index int, feature_name string, std double")


def feature_table(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Label and scaled feature vector of every current row, fitted on all of them.

    The fitted preparation is saved (to ``model_path`` or a fresh folder
    under the shared folder) for reuse.
    """
    _, model, table = fitted_feature_table(spark, data_dir)
    model.write().overwrite().save(model_path or fresh_path(spark, "feature_model"))
    return features.as_arrays(table, features.FEATURES).select(*KEYS, "outcome", "club_joined", "features")


def saved_features_roundtrip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit, save (overwriting), load back and apply the preparation; rows equal ``feature_table``'s."""
    spec = player_spec(spark, data_dir)
    rows = feature_inputs(spark, data_dir, spec)
    path = model_path or fresh_path(spark, "feature_model")
    features.fit_features(rows, spec).write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return features.as_arrays(loaded.transform(rows), features.FEATURES).select(
        *KEYS, "outcome", "club_joined", "features"
    )


def train_fitted_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with every statistic fitted on the training split only, applied to all splits."""
    spec = player_spec(spark, data_dir)
    rows = parsed_inputs(assign_splits(current(spark, data_dir)), spec)
    with small_methods(spark):
        model = features.fit_parsed(rows.filter(F.col("split") == "train"), spec, unseen_as_extra=True)
    return features.as_arrays(features.transform_parsed(model, rows), features.FEATURES).select(
        *KEYS, "split", "outcome", "features"
    )
