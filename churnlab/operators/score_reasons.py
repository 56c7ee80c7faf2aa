"""How far each column raised or lowered a record's score, as exact Shapley values.

Take the model's mean margin over some background rows, and set a record's values into all of them,
one column after another.  A column's contribution is the change when its turn comes, averaged over
all orders.  A leaf's part of it depends only on which of the leaf's few conditions the record meets
and on how many background rows meet each choice of them.  So one pass counts the background rows,
and explaining a record is looking up its answers in small tables: a projection without a shuffle.
"""

from __future__ import annotations

from itertools import combinations
from math import factorial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.operators.boosting import in_small_tasks
from churnlab.operators.tree_leaves import Leaf

#: Counts made in one aggregation at most.
COUNTS_AT_ONCE = 100


def _choices(columns: list[str]) -> list[tuple[str, ...]]:
    return [chosen for size in range(len(columns) + 1) for chosen in combinations(columns, size)]


def background_shares(background: DataFrame, leaves: list[Leaf]) -> list[dict[tuple[str, ...], float]]:
    """For each leaf, the share of background rows that meet its conditions on each choice of its columns."""
    wanted = [(i, chosen) for i, leaf in enumerate(leaves) for chosen in _choices(leaf.columns) if chosen]
    shares: list[dict[tuple[str, ...], float]] = [{(): 1.0} for _ in leaves]

    def met(i: int, chosen: tuple[str, ...]) -> Column:
        all_met = F.lit(True)
        for column in chosen:
            all_met = all_met & leaves[i].meets(column)
        return F.avg(all_met.cast("double"))

    if not wanted:
        return shares
    # Each aggregation reads the rows again; kept, they are checked and dealt once.
    asked = sorted({column for leaf in leaves for column in leaf.columns})
    rows = in_small_tasks(background.select(*asked)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for begin in range(0, len(wanted), COUNTS_AT_ONCE):
            part = wanted[begin : begin + COUNTS_AT_ONCE]
            row = rows.agg(*[met(*w).alias(f"share_{n}") for n, w in enumerate(part)]).first()
            for (i, chosen), share in zip(part, row):
                if share is None:
                    raise ValueError("there are no background rows to compare records with")
                shares[i][chosen] = share
    finally:
        rows.unpersist()
    return shares


def _contributions(leaf: Leaf, share: dict[tuple[str, ...], float], column: str) -> list[float]:
    """The column's contribution at this leaf for each set of met conditions, numbered by bits in column order."""
    columns, found = leaf.columns, []
    others = [c for c in columns if c != column]

    def value(chosen: set[str], met: set[str]) -> float:
        """Mean of the leaf over the background rows with the record's values in ``chosen``."""
        rest = tuple(c for c in columns if c not in chosen)
        return leaf.value * share[rest] if chosen <= met else 0.0

    for answers in range(2 ** len(columns)):
        met = {c for bit, c in enumerate(columns) if answers >> bit & 1}
        total = 0.0
        for before in map(set, _choices(others)):
            orders = factorial(len(before)) * factorial(len(others) - len(before)) / factorial(len(columns))
            total += orders * (value(before | {column}, met) - value(before, met))
        found.append(total)
    return found


def explain_scores(records: DataFrame, background: DataFrame, leaves: list[Leaf], keep: list[str],
                   columns: tuple[str, ...]) -> DataFrame:
    """``keep``, baseline, margin and each column's contribution for every record.

    The baseline is the mean margin of the background rows; with the contributions it adds up to the
    record's margin.  A column that no tree asks about contributes 0.
    """
    shares = background_shares(background, leaves)
    baseline = sum(leaf.value * share[tuple(leaf.columns)] for leaf, share in zip(leaves, shares))
    answers = []
    for i, leaf in enumerate(leaves):
        number = F.lit(0)
        for bit, column in enumerate(leaf.columns):
            number = number + F.when(leaf.meets(column), 2**bit).otherwise(0)
        answers.append(number.alias(f"answers_{i}"))

    def looked_up(table: list[float], i: int) -> Column:
        return F.get(F.lit(table), F.col(f"answers_{i}"))

    margin, reasons = F.lit(0.0), {c: F.lit(0.0) for c in columns}
    for i, (leaf, share) in enumerate(zip(leaves, shares)):
        margin = margin + F.when(F.col(f"answers_{i}") == 2 ** len(leaf.columns) - 1, leaf.value).otherwise(0.0)
        for column in leaf.columns:
            reasons[column] = reasons[column] + looked_up(_contributions(leaf, share, column), i)
    return records.select(*keep, *answers).select(
        *keep, F.lit(baseline).alias("baseline"), margin.alias("margin"), *[r.alias(c) for c, r in reasons.items()])
