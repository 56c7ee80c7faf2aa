"""Exact quantiles from counts per value, without sorting a whole group in one task.

A quantile is looked for first among coarse buckets of values, and then among the values of the
bucket it lies in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.operators.evaluation import count_at_or_below
from churnlab.sources.tables import ensure_checkpoint_dir

DECILES = tuple(range(10, 101, 10))


def _same(left: str, right: str, columns: list[str]) -> Column:
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return same


def place_of(total: Column, percent: Column, whole: int = 100) -> Column:
    """The rank, from 1, of the record that ``percent`` of ``whole`` parts of all records reach."""
    return F.floor((total * percent + (whole - 1)) / whole)


def quantiles_of_counts(counts: DataFrame, groups: list[str], percents: tuple[int, ...], whole: int = 100) -> DataFrame:
    """(*groups, percent, value): the smallest value that at least ``percent`` of a group don't exceed.

    ``counts`` has the groups, value, n (how often the value occurs) and bucket, a number that rises with
    the value and takes few values in a group.  Nulls in ``groups`` form a group of their own.
    With another ``whole``, percents are parts of that number.
    """
    everyone = Window.partitionBy(*groups)
    earlier = everyone.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy(*groups, "bucket").agg(F.sum("n").alias("n")).select(
        "*", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(everyone).alias("total"))
    place = place_of(F.col("total"), F.col("percent"), whole).alias("place")
    sought = buckets.withColumn("percent", F.explode(F.lit(list(percents)))).select("*", place).where(
        "before < place and place <= before + n")
    near = counts.alias("c").join(sought.alias("s"), _same("c", "s", [*groups, "bucket"])).select(
        "c.*", "s.percent", "s.place", "s.before")
    upto = Window.partitionBy(*groups, "percent").orderBy("value")
    reached = near.withColumn("reached", F.col("before") + F.sum("n").over(upto)).where("reached >= place")
    return reached.groupBy(*groups, "percent").agg(F.min("value").alias("value"))


def column_limits(df: DataFrame, columns: tuple[str, ...], percents: tuple[int, ...] = DECILES,
                  buckets: int = 256, smallest: bool = True) -> dict[str, list[float]]:
    """Each numeric column's quantiles, rising and without repeats; none for an empty table.

    With ``smallest``, its smallest value is among them.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.select(F.inline(cells)).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    shares = [i / buckets for i in range(1, buckets)]
    # One row for each column.
    edges = counts.groupBy("name").agg(F.min("value").alias("least"), F.percentile_approx("value", shares, 10000).alias("edges"))
    bucket = count_at_or_below(F.col("edges"), F.col("value"), buckets - 1).alias("bucket")
    dealt = counts.join(F.broadcast(edges), "name").select("name", "value", "n", bucket)
    found = quantiles_of_counts(dealt, ["name"], percents).select("name", "value")
    if smallest:
        found = found.union(edges.select("name", "least"))
    limits: dict[str, set[float]] = {c: set() for c in columns}
    # One row for each column and quantile.
    for row in found.collect():
        limits[row["name"]].add(row["value"])
    return {c: sorted(values) for c, values in limits.items()}
