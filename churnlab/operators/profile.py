"""Data profiling: counts, statistics, nulls, distinct values, duplicates and correlations.

Every profile is a single aggregation (or one grouped count) over the table, so
it scans once, aggregates partially on each partition and moves only partial
states through the shuffle; a hot value costs nothing extra.  Wide results are
reshaped to one row per column with ``explode`` over the one aggregate row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions.columns import valid_number

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NUMERIC_TYPES)


def _stack(rows: list[Column]) -> Column:
    return F.explode(F.array(*rows)).alias("r")


def _numeric_stats(df: DataFrame, c: str) -> list[Column]:
    v = valid_number(df, c).cast("double")
    return [F.avg(v), F.stddev_samp(v), F.min(v), F.max(v)]


def summary_stats(df: DataFrame) -> DataFrame:
    """Per column: count (non-null, NaN included), mean, sample stddev, min and max of
    non-null, non-NaN numbers, and min/max text of string columns."""
    aggs = []
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"n{i}"))
        if is_numeric(df, c):
            mean, std, lo, hi = _numeric_stats(df, c)
            aggs += [mean.alias(f"m{i}"), std.alias(f"s{i}"), lo.alias(f"lo{i}"), hi.alias(f"hi{i}")]
        else:
            aggs += [F.min(F.col(c).cast("string")).alias(f"tlo{i}"), F.max(F.col(c).cast("string")).alias(f"thi{i}")]
    row = df.agg(*aggs)
    none_d = F.lit(None).cast("double")
    none_s = F.lit(None).cast("string")
    rows = []
    for i, c in enumerate(df.columns):
        if is_numeric(df, c):
            rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
                                 none_s.alias("min_text"), none_s.alias("max_text")))
        else:
            rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                                 none_d.alias("mean"), none_d.alias("stddev"), none_d.alias("min_value"),
                                 none_d.alias("max_value"), F.col(f"tlo{i}").alias("min_text"),
                                 F.col(f"thi{i}").alias("max_text")))
    return row.select(_stack(rows)).select("r.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column in one pass; NaN and the empty string are values, not nulls."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("null_count"))
            for i, c in enumerate(df.columns)]
    return row.select(_stack(rows)).select("r.*")


def stacked_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value as text) for every cell of the given columns."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return df.select(F.explode(F.array(*cells)).alias("kv")).select("kv.column_name", "kv.value")


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, row_count) per distinct value; null is a value of its own."""
    return stacked_values(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once (null equals null, NaN equals NaN)."""
    return df.dropDuplicates()


def duplicate_summary(df: DataFrame) -> DataFrame:
    """total_rows, distinct_rows, surplus_rows, repeated_groups, has_duplicates."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.sum("copies").cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("copies") > 1).cast("long").alias("repeated_groups"),
    ).select(
        F.coalesce("total_rows", F.lit(0).cast("long")).alias("total_rows"),
        "distinct_rows",
        (F.coalesce("total_rows", F.lit(0).cast("long")) - F.col("distinct_rows")).alias("surplus_rows"),
        "repeated_groups",
        (F.coalesce("total_rows", F.lit(0).cast("long")) > F.col("distinct_rows")).alias("has_duplicates"),
    )


class DuplicateRowsError(ValueError):
    """Raised when a table that must hold no repeated rows holds some."""


def check_duplicates(df: DataFrame, fail: bool = False) -> DataFrame:
    """The duplicate summary; with ``fail`` raise :class:`DuplicateRowsError` if rows repeat."""
    summary = duplicate_summary(df)
    if fail:
        row = summary.first()
        if row["has_duplicates"]:
            raise DuplicateRowsError(f"{row['surplus_rows']} repeated rows in {row['repeated_groups']} groups")
    return summary


def _products(columns: int, centre: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For all rows of a partition: counts, sums, squares and products of every pair of columns, as one row."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((4, columns, columns))
        for batch in batches:
            values = batch.to_numpy(dtype=float, na_value=np.nan) - centre
            there = ~np.isnan(values)
            values, there = np.where(there, values, 0.0), there.astype(float)
            total += [there.T @ there, values.T @ there, (values * values).T @ there, values.T @ values]
        yield pd.DataFrame({"sums": [total.ravel()]})

    return add_up


def correlation_matrix(df: DataFrame, variables: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns: (var_a, var_b, r).

    Each pair uses the rows where both are non-null and not NaN.  r is null for fewer than two such
    rows or a variable that is constant in them; it is clipped to [-1, 1] and exactly 1 on the diagonal.
    A partition sends on one row of sums, made by matrix products; values are taken from their column's
    mean first, so that large numbers lose no digits.
    """
    clean = df.select(*[valid_number(df, v).cast("double").alias(f"v{i}") for i, v in enumerate(variables)])
    means = clean.agg(*[F.avg(c).alias(c) for c in clean.columns]).first()
    size, centre = len(variables), np.array([m or 0.0 for m in means])
    sums = clean.mapInPandas(_products(size, centre), "sums array<double>").select(F.posexplode("sums").alias("place", "value"))
    total = np.zeros(4 * size * size)
    for row in sums.groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[row["place"]] = row["value"]
    n, of_x, squares, products = total.reshape(4, size, size)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = squares - of_x * of_x / n
        spread = np.where((n > 1) & (spread > 1e-12 * squares), spread, np.nan)
        r = ((products - of_x * of_x.T / n) / np.sqrt(spread * spread.T)).clip(-1, 1)
    rows = [(a, b, None if np.isnan(r[i, j]) else 1.0 if i == j else float(r[i, j]))
            for i, a in enumerate(variables) for j, b in enumerate(variables)]
    return df.sparkSession.createDataFrame(rows, "var_a string, var_b string, r double")


def label_rate(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Share of label 1 among labelled rows, per value of each column (null a group of its own)."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    stacked = df.select(F.col(label).alias("y"), F.explode(F.array(*cells)).alias("kv")).select(
        "kv.column_name", "kv.value", "y"
    )
    counted = stacked.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col("y")).alias("labelled"),
        F.count_if(F.col("y") == 1).cast("long").alias("churned"),
    )
    return counted.withColumn(
        "rate", F.when(F.col("labelled") > 0, F.col("churned") / F.col("labelled"))
    )


def approx_distinct_counts(df: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column; memory per
    column is fixed by ``relative_sd``, not by the number of rows."""
    row = df.agg(*[F.approx_count_distinct(F.col(c), relative_sd).alias(f"d{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("long").alias("approx_distinct"))
            for i, c in enumerate(df.columns)]
    return row.select(_stack(rows)).select("r.*")


def approx_quantiles(df: DataFrame, columns: list[str], probabilities=(0.0, 0.25, 0.5, 0.75, 1.0),
                     accuracy: int = 10000) -> DataFrame:
    """(column_name, probability, value) over non-null, non-NaN values.

    Inner quantiles come from a Greenwald-Khanna summary with rank error at most
    1/accuracy; probabilities 0 and 1 are the exact minimum and maximum.
    """
    inner = [p for p in probabilities if 0.0 < p < 1.0]
    aggs = []
    for i, c in enumerate(columns):
        v = valid_number(df, c).cast("double")
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        if inner:
            aggs.append(F.percentile_approx(v, inner, accuracy).alias(f"q{i}"))
    row = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        for p in probabilities:
            if p <= 0.0:
                value = F.col(f"lo{i}")
            elif p >= 1.0:
                value = F.col(f"hi{i}")
            else:
                value = F.col(f"q{i}")[inner.index(p)]
            structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("probability"),
                                    value.cast("double").alias("value")))
    return row.select(_stack(structs)).select("r.*")


def frequent_values(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The k non-null values held by most rows per column: (column_name, rank, value, row_count).

    Ties go to the smaller value in the column's own order.  Each column is a
    grouped count followed by a top-k (``TakeOrderedAndProject``): partitions keep
    their own k best and only those are merged, so no group is gathered in one task.
    """
    parts = []
    for c in columns:
        counted = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("row_count"))
        top = counted.orderBy(F.desc("row_count"), F.asc(c)).limit(k)
        ranked = top.withColumn(
            "rank", F.row_number().over(Window.orderBy(F.desc("row_count"), F.asc(c))).cast("int")
        )
        parts.append(ranked.select(F.lit(c).alias("column_name"), "rank", F.col(c).cast("string").alias("value"),
                                   "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, data_type, row_count, null_count, distinct_count (non-null,
    NaN as one value), numeric mean/stddev/min/max; plus duplicate_rows on every row."""
    # Distinct counts are aggregated apart from the plain statistics: mixed in
    # one aggregate, every row would be expanded once per distinct column
    # together with all the other inputs.
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"z{i}"))
        if is_numeric(df, c):
            mean, std, lo, hi = _numeric_stats(df, c)
            aggs += [mean.alias(f"m{i}"), std.alias(f"s{i}"), lo.alias(f"lo{i}"), hi.alias(f"hi{i}")]
    stats = df.agg(*aggs).withColumn("_one", F.lit(1))
    distinct = df.agg(*[F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(df.columns)]).withColumn(
        "_one", F.lit(1)
    )
    dups = duplicate_summary(df).select("surplus_rows", F.lit(1).alias("_one"))
    # All three sides are single aggregate rows, joined on a constant key.
    row = stats.join(F.broadcast(distinct), "_one").join(F.broadcast(dups), "_one")
    none_d = F.lit(None).cast("double")
    structs = []
    for i, c in enumerate(df.columns):
        numeric = is_numeric(df, c)
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col("rows").cast("long").alias("row_count"),
            F.col(f"z{i}").cast("long").alias("null_count"),
            F.col(f"d{i}").cast("long").alias("distinct_count"),
            (F.col(f"m{i}") if numeric else none_d).alias("mean"),
            (F.col(f"s{i}") if numeric else none_d).alias("stddev"),
            (F.col(f"lo{i}") if numeric else none_d).alias("min_value"),
            (F.col(f"hi{i}") if numeric else none_d).alias("max_value"),
            F.col("surplus_rows").cast("long").alias("duplicate_rows"),
        ))
    return row.select(_stack(structs)).select("r.*")


def population_stability(baseline: DataFrame, current: DataFrame, columns: list[str], bins: int = 10,
                         floor: float = 1e-4) -> DataFrame:
    """Population stability index of each numeric column between two tables.

    Bin edges are approximate deciles of the baseline values (bounded memory);
    both tables are counted per (column, bin) in one grouped pass each, and
    PSI = sum over bins of (q - p) * ln(q / p), with shares floored at ``floor``
    so an empty bin stays finite.  A column without values on one side has a null
    psi.  Returns (column_name, baseline_rows,
    current_rows, psi).
    """
    probs = [i / bins for i in range(1, bins)]
    cleaned_ref = baseline.select(*[valid_number(baseline, c).cast("double").alias(c) for c in columns])
    cleaned_cur = current.select(*[valid_number(current, c).cast("double").alias(c) for c in columns])
    quantiles = cleaned_ref.approxQuantile(columns, probs, 1e-3)
    splits = [[float("-inf")] + (sorted(set(qs)) or [0.0]) + [float("inf")] for qs in quantiles]
    bucketizer = Bucketizer(splitsArray=splits, inputCols=columns, outputCols=[f"_b{i}" for i in range(len(columns))],
                            handleInvalid="keep")

    def counts(df: DataFrame, side: str) -> DataFrame:
        filled = df.select(*[F.coalesce(F.col(c), F.lit(float("nan"))).alias(c) for c in columns])
        binned = bucketizer.transform(filled)
        cells = binned.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_b{i}").alias("bin"), F.col(c).alias("v"))
            for i, c in enumerate(columns)
        ])).alias("c")).where(~F.isnan("c.v")).select("c.column_name", "c.bin")
        return cells.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias(side))

    joined = counts(cleaned_ref, "ref").join(counts(cleaned_cur, "cur"), ["column_name", "bin"], "full")
    joined = joined.fillna(0, ["ref", "cur"])
    per_column = Window.partitionBy("column_name")
    p = F.greatest(F.col("ref") / F.sum("ref").over(per_column), F.lit(floor))
    q = F.greatest(F.col("cur") / F.sum("cur").over(per_column), F.lit(floor))
    # At most bins + 1 rows per column reach the window.
    terms = joined.select("column_name", "ref", "cur", ((q - p) * F.log(q / p)).alias("term"))
    sums = terms.groupBy("column_name").agg(F.sum("ref").alias("r"), F.sum("cur").alias("c"), F.sum("term").alias("t"))
    names = baseline.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(sums, "column_name", "left").select(
        "column_name",
        F.coalesce("r", F.lit(0)).cast("long").alias("baseline_rows"),
        F.coalesce("c", F.lit(0)).cast("long").alias("current_rows"),
        F.when((F.col("r") > 0) & (F.col("c") > 0), F.col("t")).alias("psi"),
    )


def conflicting_keys(df: DataFrame, key: str, record: str, columns: list[str], exclude=()) -> DataFrame:
    """Values of ``key`` whose records disagree on ``columns``.

    One output row per key value held by more than one distinct combination of
    ``columns``: key, records (distinct ``record`` ids), versions (distinct
    combinations).  Exact copies count once.  ``exclude`` lists placeholder key
    values to leave out.  Both counts are a ``distinct`` followed by a grouped
    count, each combining partially per partition, so even a key held by a third
    of the rows is reduced before it is shuffled and no key's rows are gathered.
    """
    rows = df.where(~F.col(key).isin(list(exclude))) if exclude else df
    version = F.struct(*[F.col(c) for c in columns]).alias("version")
    versions = rows.select(key, version).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    records = rows.select(key, record).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("records"))
    conflicting = versions.where(F.col("versions") > 1)
    return conflicting.join(records, key).select(key, F.col("records").cast("long"), F.col("versions").cast("long"))
