"""What a boosted-tree model asks of a record, in terms of the table's own columns.

A tree's leaf is reached under one condition per column: a number lies in a range, or a category is
among some.  With these conditions as column expressions, Spark explains scores and regroups records
without touching the encoded vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlab.operators.boosting import gbt_of
from churnlab.operators.encoding import vocabulary_of
from churnlab.spec import FeatureSpec


@dataclass(frozen=True)
class Leaf:
    """Adds ``value`` to the margin of records that meet all conditions."""

    value: float
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)      # lower < number <= upper
    categories: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [*self.ranges, *self.categories]

    def meets(self, column: str) -> Column:
        """Whether a record meets the leaf's condition on ``column``."""
        if column in self.categories:
            return F.col(column).isin(list(self.categories[column]))
        lower, upper = self.ranges[column]
        number = F.col(column).cast("double")
        above, below = number > lower, number <= upper
        return above & below if lower > -math.inf and upper < math.inf else above if lower > -math.inf else below


def leaves_of(unit: PipelineModel, spec: FeatureSpec) -> list[Leaf]:
    """All leaves of a unit's trees, their values weighted as in the margin."""
    vocabulary, slots = vocabulary_of(unit), []
    for column in spec.features:
        if column in spec.categorical:
            slots += [(column, category) for category in vocabulary.labels(column)[: vocabulary.block_size(column)]]
        else:
            slots.append((column, None))
    found: list[Leaf] = []

    def follow(node, weight: float, ranges: dict, categories: dict) -> None:
        if node.subtreeDepth() == 0:
            found.append(Leaf(weight * node.prediction(), ranges, categories))
            return
        split = node.split()
        column, category = slots[split.featureIndex()]
        # A slot of a category column holds 1 for its category and 0 for all others.
        by_value = split.getClass().getSimpleName() == "CategoricalSplit"
        if category is None:
            lower, upper = ranges.get(column, (-math.inf, math.inf))
            sides = [(ranges | {column: (lower, min(upper, split.threshold()))}, categories),
                     (ranges | {column: (max(lower, split.threshold()), upper)}, categories)]
        else:
            known = categories.get(column, tuple(vocabulary.labels(column)))
            left = {v for v in (0.0, 1.0) if (v in split.leftCategories() if by_value else v <= split.threshold())}
            sides = [(ranges, categories | {column: tuple(c for c in known if ((float(c == category) in left) == goes_left))})
                     for goes_left in (True, False)]
        follow(node.leftChild(), weight, *sides[0])
        follow(node.rightChild(), weight, *sides[1])

    model = gbt_of(unit)
    for tree, weight in zip(model.trees, model.treeWeights):
        follow(tree._call_java("rootNode"), float(weight), {}, {})
    return found
