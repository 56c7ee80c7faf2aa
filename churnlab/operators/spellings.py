"""One spelling for each category: variants in case, accents and white space are told to be one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnlab.operators.encoding import category_counts


def folded(value: str) -> str:
    """The value without accents, white space and case, in compatibility decomposition."""
    kept = (c for c in unicodedata.normalize("NFKD", value) if not unicodedata.category(c).startswith("M"))
    return "".join("".join(kept).split()).lower()


@F.pandas_udf(StringType())
def _folded(values: pd.Series) -> pd.Series:
    return values.map(folded)


def canonical_spellings(labelled: DataFrame, pending: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, canonical, labelled_rows, pending_rows) of each distinct value but null.

    The canonical spelling is the one on most rows of both tables, the first in code-point order
    where several are.  Values are counted first, so only distinct ones are compared.
    """
    sides = [category_counts(t, columns).withColumn("labelled", F.lit(t is labelled)) for t in (labelled, pending)]
    rows = F.col("row_count")
    counts = sides[0].union(sides[1]).groupBy("column_name", F.col("category").alias("value")).agg(
        F.sum(F.when(F.col("labelled"), rows).otherwise(0)).alias("labelled_rows"),
        F.sum(F.when(F.col("labelled"), 0).otherwise(rows)).alias("pending_rows"),
    )
    counts = counts.withColumn("folded", _folded("value"))
    order = F.struct(-(F.col("labelled_rows") + F.col("pending_rows")), F.col("value"))
    canonical = counts.groupBy("column_name", "folded").agg(F.min_by("value", order).alias("canonical"))
    return counts.join(canonical, ["column_name", "folded"]).select(
        "column_name", "value", "canonical", "labelled_rows", "pending_rows"
    )


def with_canonical(table: DataFrame, spellings: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` with each of ``columns`` in its canonical spelling; all else is unchanged."""
    out = table
    for c in columns:
        known = spellings.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("canonical").alias("_canonical"))
        out = out.join(known, c, "left").withColumn(c, F.col("_canonical")).drop("_canonical")
    return out.select(*table.columns)
