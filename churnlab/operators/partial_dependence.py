"""How the mean predicted probability moves with one column, all others staying as they are.

A model tells two values of a column apart only if one of its splits lies between them.  Rows that
answer all splits alike are counted together first.  Each such pattern is then scored once for every
answer that a column can give, however many rows it stands for and values are listed.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.operators.boosting import add_scores
from churnlab.operators.tree_leaves import leaves_of
from churnlab.sources.tables import ensure_checkpoint_dir
from churnlab.spec import FeatureSpec


def _stand_ins(unit: PipelineModel, spec: FeatureSpec, categories: dict[str, list[str]]) -> dict[str, list]:
    """For each column the values that stand for all others: one on each side of every split."""
    found: dict[str, list] = {c: categories[c] if c in spec.categorical else [] for c in spec.features}
    for leaf in leaves_of(unit, spec):
        for column, limits in leaf.ranges.items():
            found[column] += [x for x in limits if math.isfinite(x)]
    for column in spec.numeric:
        cuts = sorted(set(found[column]))
        found[column] = [*cuts, math.nextafter(cuts[-1], math.inf)] if cuts else [0.0]
    return found


def _stand_in(value: Column, stand_ins: list[float]) -> Column:
    """The smallest stand-in that is not below a number, else the last."""
    chosen = F.lit(stand_ins[-1])
    for x in reversed(stand_ins[:-1]):
        chosen = F.when(value <= x, F.lit(x)).otherwise(chosen)
    return chosen


def partial_dependence(unit: PipelineModel, spec: FeatureSpec, rows: DataFrame, categories: dict[str, list[str]],
                       numbers: dict[str, list[float]]) -> DataFrame:
    """(feature, category, number, mean_probability) for each listed value of each column.

    ``rows`` are valid records, and ``categories`` and ``numbers`` list the values; each value's mean is taken
    over all rows, as if they held it.  Without rows the mean is null.
    """
    stand_ins = _stand_ins(unit, spec, categories)
    columns = [F.col(c) if c in spec.categorical else _stand_in(F.col(c).cast("double"), stand_ins[c]) for c in spec.features]
    ensure_checkpoint_dir(rows.sparkSession)
    patterns = rows.select(*[x.alias(c) for c, x in zip(spec.features, columns)]).groupBy(*spec.features).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    changed = []
    for feature in spec.features:
        for place, value in enumerate(stand_ins[feature]):
            record = [F.lit(value).alias(c) if c == feature else F.col(c) for c in spec.features]
            changed.append(F.struct(F.lit(feature).alias("feature"), F.lit(place).alias("place"), *record))
    scored = add_scores(unit.transform(patterns.select("n", F.inline(F.array(*changed)))), ["feature", "place", "n"])
    means = scored.groupBy("feature", "place").agg((F.sum(F.col("probability") * F.col("n")) / F.sum("n")).alias("mean_probability"))
    listed = [(c, value, None, stand_ins[c].index(value)) for c in spec.categorical for value in categories[c]]
    for c in spec.numeric:
        last = len(stand_ins[c]) - 1
        listed += [(c, None, x, next((i for i, s in enumerate(stand_ins[c]) if x <= s), last)) for x in numbers[c]]
    table = rows.sparkSession.createDataFrame(listed, "feature string, category string, number double, place int")
    # One row for each column and stand-in.
    return table.join(F.broadcast(means), ["feature", "place"], "left").select("feature", "category", "number", "mean_probability")
