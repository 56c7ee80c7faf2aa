"""The exact first split of a one-tree, depth-1 boosted model.

With logistic loss the first tree fits labels recoded to -1/+1 under variance
impurity, so the best split maximises SL^2/nL + SR^2/nR.  Candidate thresholds
lie midway between adjacent distinct values.  Rows are first counted per
(feature, value); the running sums then run over distinct values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.columns import first_failure


def best_stump(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """One row: feature, threshold, left_value, right_value, left_rows, right_rows.

    Ties go to the earlier feature in ``features``, then the smaller threshold.
    """
    _, bad = first_failure(df, [*features, label])
    rows = df.where(bad.isNull()).select(
        (F.col(label).cast("double") * 2.0 - 1.0).alias("y"),
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("feature_order"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
            for i, c in enumerate(features)
        ])).alias("f"),
    ).select("f.*", "y")
    per_value = rows.groupBy("feature_order", "feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("s")
    )
    totals = per_value.groupBy("feature_order").agg(F.sum("n").alias("n_all"), F.sum("s").alias("s_all"))
    upto = Window.partitionBy("feature_order").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy("feature_order").orderBy("value")
    cum = per_value.select(
        "feature_order", "feature", "value",
        F.sum("n").over(upto).alias("n_left"),
        F.sum("s").over(upto).alias("s_left"),
        F.lead("value").over(nxt).alias("next_value"),
    ).where(F.col("next_value").isNotNull())
    # One row per feature.
    splits = cum.join(F.broadcast(totals), "feature_order").select(
        "feature_order", "feature",
        ((F.col("value") + F.col("next_value")) / 2.0).alias("threshold"),
        "n_left", "s_left",
        (F.col("n_all") - F.col("n_left")).alias("n_right"),
        (F.col("s_all") - F.col("s_left")).alias("s_right"),
    ).withColumn(
        "gain",
        F.col("s_left") * F.col("s_left") / F.col("n_left") + F.col("s_right") * F.col("s_right") / F.col("n_right"),
    )
    best = splits.orderBy(F.desc("gain"), F.asc("feature_order"), F.asc("threshold")).limit(1)
    return best.select(
        "feature", "threshold",
        (F.col("s_left") / F.col("n_left")).alias("left_value"),
        (F.col("s_right") / F.col("n_right")).alias("right_value"),
        F.col("n_left").cast("long").alias("left_rows"),
        F.col("n_right").cast("long").alias("right_rows"),
    )
