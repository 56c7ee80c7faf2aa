"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.sources.tables import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node in ``edges`` (a, b).

    Each round links all neighbours of a node to the smallest one, first the larger neighbours,
    then the smaller, until every node points at its component's smallest.  Rounds grow with
    the logarithm of the longest path.  Minima are combined before each shuffle, so a node with
    very many neighbours does not gather them in one task.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs, before = ends.where("u > v").distinct().checkpoint(), None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        large = both.join(lowest, F.col("u") == F.col("w")).where("v > u")
        large = large.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        lowest = large.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        small = large.join(lowest, F.col("u") == F.col("w"))
        small = small.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        pairs = small.select("e.u", F.col("e.m").alias("v")).where("u > v").distinct().checkpoint()
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
