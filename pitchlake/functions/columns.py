"""Column expressions shared by the jobs.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark functions, so it stays inside whole-stage code generation and runs on
the executors; none of them touches Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A yearly snapshot file is named players_YY.csv; YY is the snapshot year.
SNAPSHOT_FILE_PATTERN = r"players_(\d{2})\.csv$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_year(file_name: str | Column, pattern: str = SNAPSHOT_FILE_PATTERN) -> Column:
    """The two-digit snapshot year of a file name or path, as an int.

    Only the last path element counts, so a folder name that happens to look
    like a snapshot name cannot leak into the year. A name that does not match
    gives NULL.
    """
    name = F.regexp_extract(_col(file_name), r"([^/]*)$", 1)
    digits = F.regexp_extract(name, "^" + pattern.lstrip("^"), 1)
    return F.when(digits != "", digits.cast("int"))


def parse_rating(c: str | Column, separators: str = "[+-]") -> Column:
    """Base rating of a position-rating text such as ``89+3`` or ``60-1``.

    The text before the first separator is the base; the in-form modifier is
    dropped, never applied. The base must be plain decimal digits, so ``75.0``,
    ``NA``, the empty string and a leading sign give NULL instead of failing
    the job.
    """
    if re.fullmatch(r"\[[^\w\s\\^&\[\]]+\]", separators):  # single signs: finding them takes no regex
        base = _col(c)
        for sign in separators[1:-1]:
            base = F.substring_index(base, sign, 1)
    else:
        base = F.get(F.split(_col(c), separators), 0)
    return F.when(base.rlike("^[0-9]+$"), base.try_cast("int"))


def token_list(c: str | Column, delimiter: str = ", ") -> Column:
    """Split a delimited list held in one string; NULL stays NULL."""
    return F.split(_col(c), delimiter)


def has_token(tokens: Column, token: str) -> Column:
    """1 when the array holds exactly ``token``, else 0 (also for NULL arrays)."""
    return F.when(F.array_contains(tokens, F.lit(token)), 1).otherwise(0)


def unit_hash(salt: str, *keys: str | Column) -> Column:
    """A reproducible number in [0, 1) derived from a salt and key columns.

    It is the first 8 hex digits of md5('salt:key1:key2...') read as an
    unsigned 32-bit integer and divided by 2^32. It depends only on the row's
    keys, never on partitioning or task order, so samples and splits built
    on it are the same on every cluster layout and after any task retry.
    """
    text = F.concat_ws(":", F.lit(salt), *[_col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(float(2**32))


def is_missing(c: str | Column, numeric_nan: bool) -> Column:
    """NULL, or NaN when the column is floating point."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if numeric_nan else col.isNull()


def count_where(pred: Column) -> Column:
    """Number of rows for which ``pred`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(pred, F.lit(False)))


def names(cols: Iterable[str]) -> list[Column]:
    return [F.col(c) for c in cols]
