"""Find the groups of records in which a model errs most, over all combinations of a few columns.

A segment's score weighs how far its mean loss exceeds that of all records against how few records it
has.  Combinations grow column by column.  A segment is dropped as soon as no part of it can reach a
score above 0, since neither its losses nor its size leave room for one.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.sources.tables import ensure_checkpoint_dir


def band_of(value: Column, limits: list[float]) -> Column:
    """The number, from 1, of the lowest of the rising ``limits`` that is not below ``value``, else of the last."""
    return sum(((value > limit).cast("int") for limit in limits[:-1]), F.lit(1))


def log_loss(margin: Column, label: Column) -> Column:
    """Minus the logarithm of the probability that a logistic margin gives the true label (0 or 1)."""
    return F.log1p(F.exp(F.when(label == 1, -2.0).otherwise(2.0) * margin))


def _score(mean_loss: Column, rows: Column, overall_loss: float, overall_rows: int, size_weight: float) -> Column:
    excess = F.try_divide(mean_loss, F.lit(overall_loss)) - 1
    return (1 - size_weight) * excess - size_weight * (F.lit(overall_rows) / rows - 1)


def weak_segments(records: DataFrame, columns: tuple[str, ...], label: str, loss: str, depth: int = 3,
                  size_weight: float = 0.05) -> DataFrame:
    """Every segment of one to ``depth`` columns whose score is above 0.

    ``records`` have few different values in each of ``columns``, a label of 0 or 1 and a loss.  Returns
    (feature_1, value_1, ... up to ``depth``, rows, leavers, mean_loss, score), unused features being null.
    """
    ensure_checkpoint_dir(records.sparkSession)
    patterns = records.select(*[F.col(c).cast("string").alias(c) for c in columns], label, loss).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("leavers"),
        F.sum(loss).alias("loss"), F.max(loss).alias("worst")).checkpoint()
    total = patterns.agg(F.sum("rows").alias("rows"), (F.sum("loss") / F.sum("rows")).alias("loss")).first()
    names = [name for i in range(1, depth + 1) for name in (f"feature_{i}", f"value_{i}")]
    figures = ["rows", "leavers", "mean_loss", "score"]
    result = None
    for size in range(1, min(depth, len(columns)) + 1):
        used = names[:2 * size]
        cells = [F.struct(*[part for i, c in enumerate(chosen, 1) for part in
                            (F.lit(c).alias(f"feature_{i}"), F.col(c).alias(f"value_{i}"))])
                 for chosen in combinations(columns, size)]
        members = patterns.select("rows", "leavers", "loss", "worst", F.inline(F.array(*cells)))
        if size > 1:
            members = members.join(promising, used[:-2], "left_semi")
        mean = F.col("loss") / F.col("rows")
        found = members.groupBy(*used).agg(
            F.sum("rows").alias("rows"), F.sum("leavers").alias("leavers"), F.sum("loss").alias("loss"),
            F.max("worst").alias("worst")).withColumn("mean_loss", mean).withColumn(
            "score", _score(mean, F.col("rows"), total["loss"], total["rows"], size_weight)).checkpoint()
        # The best part that a segment could have: all of its loss, on as few records as could bear it.
        fewest = F.greatest(F.try_divide("loss", "worst"), F.lit(1.0))
        best = F.greatest(*[_score(F.col("loss") / n, n, total["loss"], total["rows"], size_weight) for n in (fewest, F.col("rows"))])
        promising = found.where(best > 0).select(*used)
        # A segment of all records scores 0; rounding must not lift it above.
        weak = found.where((F.col("score") > 0) & (F.col("rows") < total["rows"])).select(
            *used, *[F.lit(None).cast("string").alias(name) for name in names[2 * size:]], *figures)
        result = weak if result is None else result.unionByName(weak)
    return result.select(*names, *figures)
