"""Table shaping: select, rename, drop, head, tail and row count.

Names match ignoring case, as Spark resolves them by default.  Head and tail use
an explicit record order, so ``limit`` becomes a top-k (``TakeOrderedAndProject``)
rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve(df: DataFrame, name: str) -> str:
    """The table's spelling of ``name``, matched ignoring case; error if absent."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"unknown column {name!r}; table has {df.columns}")


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Exactly the asked columns, in the asked order."""
    return df.select(*[resolve(df, n) for n in names])


def rename_label(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column (matched ignoring case), keeping position and values."""
    actual = resolve(df, old)
    return df.withColumnsRenamed({actual: new})


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the named columns; names absent from the table are ignored."""
    lowered = {n.lower() for n in names}
    return df.select(*[c for c in df.columns if c.lower() not in lowered])


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def head_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """First ``n`` rows in ``order_by`` order (copies of a row count separately)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def tail_rows(df: DataFrame, order_by: str, n: int = 2) -> DataFrame:
    """Last ``n`` rows in ``order_by`` order, listed ascending."""
    return df.orderBy(F.col(order_by).desc()).limit(n).orderBy(F.col(order_by).asc())
