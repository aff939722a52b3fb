"""Cleaning operators: parse, fill, expand and drop, each as one projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.functions.columns import has_token, parse_rating, token_list
from pitchlake.operators.profiling import FRACTIONAL, INTEGRAL, sparse_columns


def parse_ratings(df: DataFrame, columns: Sequence[str], separators: str = "[+-]") -> DataFrame:
    """Replace rating texts by their integer base rating, all in one projection."""
    return df.withColumns({c: parse_rating(c, separators) for c in columns})


def position_indicators(
    df: DataFrame, column: str, tokens: Sequence[str], prefix: str = "Position_", drop_input: bool = False
) -> DataFrame:
    """Add one 0/1 column per token: 1 when the delimited list holds exactly that token."""
    tokens_col = token_list(column)
    out = df.withColumns({f"{prefix}{t}": has_token(tokens_col, t) for t in tokens})
    return out.drop(column) if drop_input else out


def fill_constants(df: DataFrame, number: float = 0, text: str = "NA") -> DataFrame:
    """Numbers: NULL and NaN become ``number``. Text: NULL becomes ``text``. Other types are untouched."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, FRACTIONAL):
            out.append(F.coalesce(F.nanvl(c, F.lit(number).cast(f.dataType)), F.lit(number).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, INTEGRAL):
            out.append(F.coalesce(c, F.lit(int(number)).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit(text)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def drop_sparse_columns(df: DataFrame, threshold_pct: float = 50.0) -> DataFrame:
    """Drop the columns strictly more than ``threshold_pct`` null.

    The null profile is one aggregate; only the names of the sparse columns
    (at most one per column of the schema) come back to the driver.
    """
    names = [r.column_name for r in sparse_columns(df, threshold_pct).select("column_name").collect()]
    return df.drop(*names)


def clean_table(
    df: DataFrame,
    dropped: Sequence[str],
    ratings: Sequence[str],
    positions: str,
    tokens: Sequence[str],
    threshold_pct: float = 50.0,
) -> DataFrame:
    """The stand-alone cleaning recipe.

    Drop the listed columns, then every column over ``threshold_pct`` null;
    fill numbers with 0 and text with 'NA'; parse ratings on '+' only (so a
    filled 'NA' and a '60-1' both become NULL, as the recipe does); expand
    the position list into indicators and drop it.
    """
    step = df.drop(*dropped)
    step = drop_sparse_columns(step, threshold_pct)
    step = fill_constants(step)
    step = parse_ratings(step, [c for c in ratings if c in step.columns], separators="[+]")
    return position_indicators(step, positions, tokens, drop_input=True)
