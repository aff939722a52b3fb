"""Column profiles computed in one pass each.

Each profile is one Spark aggregate over the table (a global or grouped
hash aggregate with map-side combining), producing a wide row of
statistics that is then turned into one row per column with ``inline``. No
profile loops over columns with one job per column, and nothing but the
final statistics reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.functions.columns import count_where

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in df.schema.fields if isinstance(f.dataType, INTEGRAL + FRACTIONAL)]


def _long_form(wide: DataFrame, keys: Sequence[str], entries: list[Column]) -> DataFrame:
    """Turn one wide statistics row per key into one row per column."""
    return wide.select(*keys, F.inline(F.array(*entries)))


def null_counts(df: DataFrame, by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """(by..., column_name, n_rows, n_null) for every column, in one aggregate.

    NaN and empty text are values, not nulls.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in by]
    # count(col) skips only NULL, so rows minus it is the null count; a plain
    # count per column keeps the generated aggregation code small.
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_set_{i}") for i, c in enumerate(cols)]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("n_rows"),
            (F.col("_rows") - F.col(f"_set_{i}")).alias("n_null"),
        )
        for i, c in enumerate(cols)
    ]
    return _long_form(wide, list(by), entries)


def null_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``null_counts`` plus ``pct_null = 100 * n_null / n_rows``."""
    return null_counts(df, by).withColumn("pct_null", F.try_divide(F.col("n_null") * 100.0, F.col("n_rows")))


def sparse_columns(df: DataFrame, threshold_pct: float = 50.0) -> DataFrame:
    """Columns whose null share is strictly above ``threshold_pct``; empty input gives none."""
    return null_profile(df).filter(F.col("pct_null") > threshold_pct).select("column_name", "pct_null")


def _finite(c: str, dtype: T.DataType) -> Column:
    col = F.col(c)
    return F.when(~F.isnan(col), col) if isinstance(dtype, FRACTIONAL) else col


def numeric_ranges(df: DataFrame) -> DataFrame:
    """Least and greatest value of every numeric column, ignoring NULL and NaN."""
    cols = numeric_columns(df)
    aggs = []
    for i, (c, t) in enumerate(cols):
        v = _finite(c, t)
        aggs += [
            F.min(v).cast("double").alias(f"_min_{i}"),
            F.max(v).cast("double").alias(f"_max_{i}"),
            F.count(v).alias(f"_n_{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_min_{i}").alias("min_value"),
            F.col(f"_max_{i}").alias("max_value"),
            F.col(f"_n_{i}").alias("n_values"),
        )
        for i, (c, _) in enumerate(cols)
    ]
    return _long_form(wide, [], entries)


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, n_missing): NULL, and NaN for floating columns, in one aggregate."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = []
    for i, c in enumerate(columns):
        miss = F.col(c).isNull()
        if isinstance(types[c], FRACTIONAL):
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(f"_m_{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m_{i}").alias("n_missing")) for i, c in enumerate(columns)]
    return _long_form(wide, [], entries)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n) over several string columns, NULL values included.

    The table is turned long with ``inline`` inside one projection and then
    counted with one grouped aggregate, so every column is profiled in the
    same scan and a hot value is combined map-side.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.inline(pairs))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column; ties go to the smallest value.

    ``min(struct(-n, value))`` picks the largest count and then the smallest
    value in code-point (UTF-8 byte) order. A wholly null column gets a NULL
    mode and a count of 0.
    """
    counts = value_counts(df, columns)
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))))
    per_col = counts.groupBy("column_name").agg(
        best.alias("_best"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
    )
    return per_col.select(
        "column_name",
        F.col("_best.v").alias("mode_value"),
        F.coalesce(-F.col("_best.neg_n"), F.lit(0)).cast("bigint").alias("mode_count"),
        "n_null",
    )


def token_counts(df: DataFrame, column: str, delimiter: str = ", ") -> DataFrame:
    """(token, n_rows): rows whose delimited list holds each token, counted once per row."""
    tokens = F.explode(F.array_distinct(F.split(F.col(column), delimiter))).alias("token")
    return df.filter(F.col(column).isNotNull()).select(tokens).groupBy("token").agg(F.count(F.lit(1)).alias("n_rows"))


_INT_RANGES = (
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
)


def narrow_numeric_types(df: DataFrame) -> DataFrame:
    """The narrowest Spark type that holds every value of each numeric column.

    Whole-valued columns get the first integer type whose range holds their
    minimum and maximum; others ``float`` when every value survives a round
    trip through 32-bit float, else ``double``. A column without values keeps
    its type. One aggregate computes all the statistics.
    """
    cols = numeric_columns(df)
    aggs = []
    for i, (c, t) in enumerate(cols):
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"_n_{i}"),
            F.min(_finite(c, t)).cast("double").alias(f"_lo_{i}"),
            F.max(_finite(c, t)).cast("double").alias(f"_hi_{i}"),
        ]
        if isinstance(t, FRACTIONAL):
            # Integer columns are whole by type; only floating columns need the two checks.
            aggs += [
                count_where(F.isnan(col) | (F.abs(col) == float("inf")) | (col != F.floor(col))).alias(f"_nw_{i}"),
                count_where(~F.isnan(col) & (col.cast("float").cast("double") != col)).alias(f"_nf_{i}"),
            ]
    wide = df.agg(*aggs)
    entries = []
    for i, (c, t) in enumerate(cols):
        lo, hi = F.col(f"_lo_{i}"), F.col(f"_hi_{i}")
        choice = F.when(F.col(f"_n_{i}") == 0, F.lit(t.simpleString()))
        fractional = isinstance(t, FRACTIONAL)
        whole = (F.col(f"_nw_{i}") == 0) if fractional else F.lit(True)
        for name, a, b in _INT_RANGES:
            choice = choice.when(whole & (lo >= float(a)) & (hi <= float(b)), F.lit(name))
        if fractional:
            choice = choice.when(F.col(f"_nf_{i}") == 0, F.lit("float"))
        choice = choice.otherwise(F.lit("double"))
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"), F.lit(t.simpleString()).alias("source_type"), choice.alias("narrow_type")
            )
        )
    return _long_form(wide, [], entries)


def cast_to(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns, keeping column order and every other column."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def approx_quantiles(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], quantiles: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of several columns per group, plus exact value counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so it combines
    map-side like any other aggregate; ``accuracy`` bounds the rank error at
    ``n / accuracy``. The answer is always one of the column's values.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    long = df.select(*by, F.inline(pairs)).filter(F.col("value").isNotNull())
    q = F.array(*[F.lit(float(x)) for x in quantiles])
    agg = long.groupBy(*by, "column_name").agg(
        F.percentile_approx("value", q, accuracy).alias("_values"), F.count(F.lit(1)).alias("n_values")
    )
    return agg.select(
        *by,
        "column_name",
        F.posexplode(F.arrays_zip(q.alias("quantile"), F.col("_values").alias("value"))).alias("_i", "_z"),
        "n_values",
    ).select(*by, "column_name", F.col("_z.quantile").alias("quantile"), F.col("_z.value").alias("value"), "n_values")


FREQUENT = 0.01  # share of a column's values from which on the most frequent one is named


def _frequent_values(df: DataFrame, columns: Sequence[str], candidates: dict[str, list[str]], counts: dict[str, int]) -> list[tuple]:
    """(column_name, top_value, top_count) of the columns in which one value holds more than FREQUENT of all, counted exactly."""
    some = [c for c in columns if candidates[c]]
    if not some:
        return []
    kept = df.select(*(F.when(F.col(c).isin(candidates[c]), F.col(c)).alias(c) for c in some))
    found = column_modes(kept, some).collect()
    return [(r.column_name, r.mode_value, r.mode_count) for r in found if r.mode_count > FREQUENT * counts[r.column_name]]


def data_report(df: DataFrame) -> DataFrame:
    """How the values of every column are distributed, in two passes over ``df``.

    The first pass merges sketches: estimated distinct values (within about one percent), mean, deviation and
    approximate quartiles of numbers, and for texts the candidates for the most frequent value. The
    second counts these candidates exactly. NaN counts as missing. ``df`` should be stored.
    """
    numbers = dict(numeric_columns(df))
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for i, c in enumerate(df.columns):
        v = _finite(c, numbers[c]) if c in numbers else F.col(c)
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), v.cast("string")), F.lit(14)))
        aggs += [F.count(v).alias(f"n{i}"), F.coalesce(distinct, F.lit(0)).alias(f"d{i}")]
        if c in numbers:
            aggs += [F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"), F.percentile_approx(v.cast("double"), [0.25, 0.5, 0.75], 1_000).alias(f"q{i}")]
        elif c in texts:
            aggs.append(F.expr(f"approx_top_k(`{c}`, 200, 2048)").alias(f"t{i}"))
    wide = df.agg(*aggs).first()  # one row of statistics
    counts = {c: wide[f"n{i}"] for i, c in enumerate(df.columns)}
    # The sketch is off by far less than half of FREQUENT, so no value above FREQUENT is left out.
    likely = {c: [x["item"] for x in wide[f"t{i}"] or [] if x["item"] is not None and x["count"] > FREQUENT / 2 * counts[c]] for i, c in enumerate(df.columns) if c in texts}
    top = {c: (value, n) for c, value, n in _frequent_values(df, texts, likely, counts)}
    rows = []
    for i, c in enumerate(df.columns):
        mean, std, quartiles = (wide[f"m{i}"], wide[f"s{i}"], wide[f"q{i}"] or [None] * 3) if c in numbers else (None, None, [None] * 3)
        rows.append((c, counts[c], min(wide[f"d{i}"], counts[c]), mean, std, *quartiles, *top.get(c, (None, None))))
    schema = "column_name string, n_values bigint, n_distinct bigint, mean double, std double, q25 double, median double, q75 double, top_value string, top_count bigint"
    return df.sparkSession.createDataFrame(rows, schema)
