"""Quality score of texts from a sparse set of readable rules.

A small random forest over text statistics proposes rules: the conditions on the way to each
of its nodes.  Lasso logistic regression weighs them and drops most.  The rules that stay are
compiled into one Spark column, so scoring runs in the JVM with no model object.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.labelled_sample import SAMPLE_ROWS, labelled_sample
from churnlab.sources.tables import ensure_checkpoint_dir

TREES = 30
DEPTH = 3
#: Strength of the lasso penalty.
PENALTY = 0.002

Condition = tuple[str, str, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; all are 0 for an empty one, and shares are per word or per line."""
    words = F.split(text, "[ \n\t\r]+")
    lines = F.split(text, "\n")
    n = F.size(words).cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / n

    return {
        "log_words": F.log1p(n),
        "characters_per_word": F.length(text) / n,
        "distinct_words": F.size(F.array_distinct(words)) / n,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words_per_line": n / F.size(lines),
        "shouted": share("[A-ZÀ-Þ]{2,}"),
        "symbols": share("[#$%&*!|<>{}=_~^]+"),
        "sentence_ends": share("[.?]"),
        "digits": share("[0-9]+"),
    }


@dataclass(frozen=True)
class RuleModel:
    """``intercept`` plus the weight of each rule (a conjunction of conditions) that holds."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """Probability of label 1 as a column over the statistics' columns."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(_holds(conditions), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(conditions: tuple[Condition, ...]) -> Column:
    out = F.lit(True)
    for name, side, threshold in conditions:
        out = out & (F.col(name) <= threshold if side == "<=" else F.col(name) > threshold)
    return out


def _paths(node, names: list[str], above: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """The conjunction that leads to each node below the root of a fitted tree."""
    found = [above] if above else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        found += _paths(node.leftChild(), names, (*above, (name, "<=", threshold)))
        found += _paths(node.rightChild(), names, (*above, (name, ">", threshold)))
    return found


def fit_quality_rules(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fit on at most ``rows`` labelled documents; without both labels the score is a constant."""
    ensure_checkpoint_dir(docs.sparkSession)
    names = list(text_statistics(F.col("text")))
    sample = labelled_sample(docs, labels, label, rows)
    sample = sample.select("label", *(c.alias(n) for n, c in text_statistics(F.col("text")).items())).checkpoint()
    counts = dict(sample.groupBy("label").count().collect())
    if len(counts) < 2:
        share = (counts.get(1.0, 0) + 0.5) / (sum(counts.values()) + 1)
        return RuleModel(math.log(share / (1 - share)), ())
    sample = sample.coalesce(2)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=3, seed=7).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    )
    proposed = sorted({p for tree in forest.trees for p in _paths(tree._java_obj.rootNode(), names)})
    holds = F.array(*(_holds(p).cast("double") for p in proposed))
    rule_rows = sample.select("label", array_to_vector(holds).alias("features"))
    fit = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(rule_rows)
    weighted = zip(proposed, fit.coefficients.toArray().tolist())
    return RuleModel(fit.intercept, tuple((p, w) for p, w in weighted if w))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of ``docs``.

    Null text counts as empty; empty and very long texts get a score like any other.  Repeated
    rows are scored alike.  Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    stats = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), *(c.alias(n) for n, c in text_statistics(text).items())
    )
    return stats.select("doc_id", model.score().alias("score"))
