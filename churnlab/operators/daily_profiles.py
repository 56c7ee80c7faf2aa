"""Small profiles of columns per day, from which any span of days is profiled without its records.

A day's profile holds counts, extremes, a sketch of the distinct values and the values at evenly spaced
ranks, so its size does not grow with the day's records.  Values are counted exactly first: the same
records always give the same profile, however they are spread over files and tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators.evaluation import count_at_or_below
from churnlab.operators.quantiles import place_of, quantiles_of_counts
from churnlab.sources.tables import BROADCAST_BYTES, ensure_checkpoint_dir, written_once

#: Ranks kept of each day; a quantile of several days is off by at most one part of so many.
RANKS = 400
QUARTILES = (25, 50, 75)
FIGURES = ("records", "distinct_values", "min_value", "p25", "p50", "p75", "max_value")


def profile_days(records: DataFrame, numeric: tuple[str, ...], text: tuple[str, ...], buckets: int = 256,
                 broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """One row per day and column of ``records``, which have a ``day`` and no nulls in the named columns.

    Beside the figures each row holds ``sketch`` and ``ranks`` for :func:`merge_profiles`.  Text has no
    extremes, quartiles or ranks.
    """
    cells = [F.struct(F.lit(c).alias("feature"), (F.col(c) if c in numeric else F.lit(None)).cast("double").alias("value"),
                      (F.col(c) if c in text else F.lit(None)).cast("string").alias("text")) for c in (*numeric, *text)]
    ensure_checkpoint_dir(records.sparkSession)
    counts = records.select("day", F.inline(F.array(*cells))).groupBy("day", "feature", "value", "text").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    shares = [i / buckets for i in range(1, buckets)]
    totals, size = written_once(counts.groupBy("day", "feature").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_values"),
        F.hll_sketch_agg(F.xxhash64("value", "text")).alias("sketch"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.percentile_approx("value", shares, 10000).alias("edges")))
    edges = totals.where("edges is not null").select("day", "feature", "edges")
    dealt = counts.join(F.broadcast(edges) if size <= broadcast_bytes else edges, ["day", "feature"]).select(
        "day", "feature", "value", "n", count_at_or_below(F.col("edges"), F.col("value"), buckets - 1).alias("bucket"))
    reached = quantiles_of_counts(dealt, ["day", "feature"], tuple(range(1, RANKS + 1)), RANKS)
    # RANKS elements for each day and column.
    reached = reached.groupBy("day", "feature").agg(F.array_sort(F.collect_list(F.struct("percent", "value"))).alias("reached"))

    def stands_for(r):
        n = place_of(F.col("records"), r["percent"], RANKS) - place_of(F.col("records"), r["percent"] - 1, RANKS)
        return F.struct(r["value"].alias("value"), n.alias("n"))

    return totals.join(reached, ["day", "feature"], "left").select(
        "*", *[F.col("reached")[p * RANKS // 100 - 1]["value"].alias(f"p{p}") for p in QUARTILES]).select(
        "day", "feature", *FIGURES, "sketch", F.filter(F.transform("reached", stands_for), lambda r: r["n"] > 0).alias("ranks"))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """(feature, figures) over all days of ``profiles``; distinct values are estimated to about 2%."""
    totals = profiles.groupBy("feature").agg(
        F.sum("records").alias("records"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
    # A few hundred values a day, whatever the number of records.
    counts = profiles.select("feature", F.inline("ranks")).groupBy("feature", "value").agg(
        F.sum("n").alias("n")).withColumn("bucket", F.lit(0))
    quartiles = quantiles_of_counts(counts, ["feature"], QUARTILES).groupBy("feature").agg(
        *[F.max(F.when(F.col("percent") == p, F.col("value"))).alias(f"p{p}") for p in QUARTILES])
    return totals.join(quartiles, "feature", "left").select("feature", *FIGURES)
