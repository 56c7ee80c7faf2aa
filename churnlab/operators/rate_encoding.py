"""Turn a text column with very many values into a number: how often records with that value have the label.

A training record must not see its own label, so its rate comes from the other folds only.  All rates
are one table, made by grouped counts and never held on the driver; new records are encoded from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.sources.tables import BROADCAST_BYTES, written_once

#: The fold of records outside the training rows: their rates come from all folds.
OUTSIDE = -1


def fit_rates(train: DataFrame, column: str, label: str, fold: str, weight: float = 20.0) -> DataFrame:
    """(for_fold, known, value, rate): the rate of each value for the records of each fold, and outside.

    A rate is drawn towards the share of positives among all its source rows as if ``weight`` more rows
    had it.  Values that the sources lack have that share, given in the row where ``known`` is false.
    Null is a value like any other.  Without source rows there is no rate.
    """
    counts = train.groupBy(F.col(column).alias("value"), F.col(fold).alias("fold")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("positives"))
    counts, _ = written_once(counts)
    folds = [row["fold"] for row in counts.select("fold").distinct().collect()]
    # Each count serves the other folds and the records outside.
    targets = F.filter(F.lit([OUTSIDE, *folds]), lambda f: f != F.col("fold"))
    sources = counts.select("value", "n", "positives", F.explode(targets).alias("for_fold"))
    shares = sources.groupBy("for_fold").agg((F.sum("positives") / F.sum("n")).alias("share"))
    # One row for each fold.
    values = sources.groupBy("for_fold", "value").agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
    rate = (F.col("positives") + weight * F.col("share")) / (F.col("n") + weight)
    known = values.join(F.broadcast(shares), "for_fold").select("for_fold", F.lit(True).alias("known"), "value", rate.alias("rate"))
    return known.union(shares.select("for_fold", F.lit(False), F.lit(None).cast("string"), "share"))


def with_rate(rows: DataFrame, rates: DataFrame, column: str, fold: str | None, name: str,
              broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``rows`` with the rate of their ``column``; without ``fold`` they count as outside the training rows."""
    defaults = {r["for_fold"]: r["rate"] for r in rates.where("not known").collect()}
    own = F.lit(OUTSIDE) if fold is None else F.col(fold)
    default = F.lit(None).cast("double")
    for number, share in defaults.items():
        default = F.when(own == number, F.lit(share)).otherwise(default)
    wanted = rates.where("known").where(F.col("for_fold") == OUTSIDE if fold is None else F.col("for_fold") != OUTSIDE)
    wanted, size = written_once(wanted.select("for_fold", F.col("value").alias("_value"), F.col("rate").alias("_rate")))
    same = F.col(column).eqNullSafe(F.col("_value")) & (own == F.col("for_fold"))
    joined = rows.join(F.broadcast(wanted) if size <= broadcast_bytes else wanted, same, "left")
    return joined.select(*rows.columns, F.coalesce("_rate", default).alias(name))
