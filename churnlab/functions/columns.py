"""Reusable column expressions.

All of these compile to Catalyst expressions, so they stay inside whole-stage
code generation and push down where Spark can push them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hash_bucket(key: str | Column, salt: str) -> Column:
    """First 8 hex digits of md5(salt + key as decimal text), read as a non-negative integer.

    The value depends only on the key, so splits and folds built on it are the same
    whatever the row order or partitioning, and copies of a row land together.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def utc_day(moment: str) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def is_missing(df: DataFrame, column: str) -> Column:
    """True when the value is null, or NaN in a floating column."""
    c = F.col(column)
    if is_floating(df, column):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def valid_number(df: DataFrame, column: str) -> Column:
    """The value, or null when it is NaN (so aggregates skip it)."""
    c = F.col(column)
    if is_floating(df, column):
        return F.when(~F.isnan(c), c)
    return c


def first_failure(
    df: DataFrame,
    features: Iterable[str],
    vocabularies: Mapping[str, Column] | None = None,
) -> tuple[Column, Column]:
    """(column_name, reason) of the first feature that stops a row from being encoded.

    Reasons are ``null``, ``nan`` and, for categories whose known values are given
    as a boolean membership column in ``vocabularies``, ``unseen``.  Both results
    are null when the row is fine.
    """
    vocabularies = vocabularies or {}
    name = None
    reason = None
    checks = []
    for c in features:
        checks.append((F.col(c).isNull(), c, "null"))
        if is_floating(df, c):
            checks.append((F.isnan(F.col(c)), c, "nan"))
        if c in vocabularies:
            checks.append((~vocabularies[c], c, "unseen"))
    for cond, c, why in checks:
        if name is None:
            name = F.when(cond, F.lit(c))
            reason = F.when(cond, F.lit(why))
        else:
            name = name.when(cond, F.lit(c))
            reason = reason.when(cond, F.lit(why))
    if name is None:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return name, reason


def select_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows meeting ``condition``, as ``columns``, without a ``Filter`` operator.

    When ``condition`` reads a column computed by a costly expression (JSON or
    CSV parsing), Catalyst pushes a filter below the projection and repeats the
    expression inside the filter.  A one-element generator is not pushed, so the
    costly value is computed once per row.
    """
    row = F.struct(*[F.col(c) for c in columns])
    picked = df.select(F.explode(F.when(condition, F.array(row))).alias("_row"))
    return picked.select("_row.*")
