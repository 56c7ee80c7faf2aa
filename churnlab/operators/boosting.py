"""Gradient-boosted trees: fit, score, describe and explain.

Fitting is stock ``GBTClassifier`` (logistic loss).  Scoring is the model's own
``transform``: a JVM expression per row, no shuffle and no Python in the loop.
The margin is the weighted sum of tree outputs; probability and class follow
from it, so a row's score never depends on other rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.sources.tables import ensure_checkpoint_dir

# Training defaults: 5 trees, depth 3, step 0.1, seed 0.
DEFAULT_PARAMS = {"maxIter": 5, "maxDepth": 3, "stepSize": 0.1, "seed": 0}
# Settings held fixed: 32 bins, variance impurity, all features, no subsampling,
# at least one row per node, logistic loss.
FIXED_PARAMS = {
    "maxBins": 32,
    "impurity": "variance",
    "featureSubsetStrategy": "all",
    "subsamplingRate": 1.0,
    "minInstancesPerNode": 1,
    "lossType": "logistic",
}

#: Most rows that one task of a fit holds.  MLlib keeps about half a kilobyte in memory for each.
TASK_ROWS = 500_000


def gbt_classifier(features_col: str = "features", label_col: str = "label", **params) -> GBTClassifier:
    """A ``GBTClassifier`` with the defaults above; extra parameters pass through."""
    settings = {**FIXED_PARAMS, **DEFAULT_PARAMS, **params}
    return GBTClassifier(featuresCol=features_col, labelCol=label_col, **settings)


def in_small_tasks(rows: DataFrame, most: int | None = None) -> DataFrame:
    """The rows, dealt evenly over more partitions if one of them holds more than ``most`` (``TASK_ROWS``).

    Rows keep their order within a partition, so a fit on the same rows gives the same trees.
    """
    most = most or TASK_ROWS
    sizes = rows.groupBy(F.spark_partition_id().alias("part")).count()
    largest, total = sizes.agg(F.max("count"), F.sum("count")).first()
    if (largest or 0) <= most:
        return rows
    # Rows are dealt by their place.  Parts are aimed at half the limit, as a hash deals them unevenly.
    placed = rows.withColumn("_place", F.monotonically_increasing_id())
    return placed.repartition(-(-2 * total // most), "_place").sortWithinPartitions("_place").drop("_place")


def fit_gbt(train: DataFrame, label: str, features_col: str = "features", dealt: bool = False,
            **params) -> GBTClassificationModel:
    """Fit on encoded rows; the label (0/1) is cast to double as MLlib expects.

    A checkpoint folder is made available first, so long ensembles cut their
    lineage every ``checkpointInterval`` trees instead of growing it.  ``dealt`` rows
    come from :func:`in_small_tasks` already and are kept by the caller.
    """
    ensure_checkpoint_dir(train.sparkSession)
    data = train.select(F.col(features_col), F.col(label).cast("double").alias("label"))
    classifier = gbt_classifier(features_col=features_col, label_col="label", **params)
    if dealt:
        return classifier.fit(data)
    # A fit reads its rows several times; kept, they are encoded and dealt once.
    data = in_small_tasks(data).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return classifier.fit(data)
    finally:
        data.unpersist()


def gbt_of(unit: PipelineModel):
    """The boosted-tree stage of a unit."""
    for stage in unit.stages:
        if isinstance(stage, GBTClassificationModel):
            return stage
    raise ValueError("unit holds no boosted-tree model")


def margin_of(raw_prediction: str = "rawPrediction") -> Column:
    return vector_to_array(raw_prediction)[1]


def probability_of(margin: Column) -> Column:
    """P(1) = 1 / (1 + exp(-2m)) for the logistic-loss margin m."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))


def prediction_of(margin: Column) -> Column:
    return F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def add_scores(scored: DataFrame, keep: list[str]) -> DataFrame:
    """From a transformed frame keep ``keep`` plus margin, probability and prediction."""
    with_margin = scored.select(*keep, margin_of().alias("margin"))
    return with_margin.select(
        *keep,
        "margin",
        probability_of(F.col("margin")).alias("probability"),
        prediction_of(F.col("margin")).alias("prediction"),
    )


def tree_summary(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """One row per tree: tree_index, weight, depth, num_nodes."""
    rows = [
        (i, float(w), int(t.depth), int(t.numNodes))
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
    return spark.createDataFrame(rows, "tree_index int, weight double, depth int, num_nodes int")


def leaf_outputs(model: GBTClassificationModel) -> list[list[float]]:
    """The outputs of each tree's leaves, in the order in which ``leafCol`` numbers them."""
    def outputs(node) -> list[float]:
        if node.subtreeDepth() == 0:
            return [node.prediction()]
        return outputs(node.leftChild()) + outputs(node.rightChild())

    return [outputs(tree._call_java("rootNode")) for tree in model.trees]


def prefix_margins(model: GBTClassificationModel, df: DataFrame, label: str, prefix: str = "margin_") -> DataFrame:
    """``label``, ``margin_1`` .. ``margin_n`` (the margins of the model's first 1..n trees) and ``records``,
    the number of rows of ``df`` that have them.

    With the same rows and seed, boosting fits trees one after another, so the
    n-tree model is the first n trees of a longer fit.  One pass that finds each
    row's leaves therefore scores every tree count at once, and rows that reach the
    same leaves are counted before any margin is worked out.
    """
    reached = model.transform(df, {model.leafCol: "_leaves"}).groupBy(label, "_leaves").agg(
        F.count(F.lit(1)).alias("records"))
    reached = reached.withColumn("_leaves", vector_to_array("_leaves"))
    margins, running = [], None
    for i, (outputs, weight) in enumerate(zip(leaf_outputs(model), model.treeWeights)):
        output = F.get(F.array(*[F.lit(float(x)) for x in outputs]), F.col("_leaves")[i].cast("int"))
        term = output * F.lit(float(weight))
        running = term if running is None else running + term
        margins.append(running.alias(f"{prefix}{i + 1}"))
    return reached.select(label, "records", *margins)


def importance_by_column(spark: SparkSession, model: GBTClassificationModel,
                         slots: list[tuple[str, str]], columns: list[str]) -> DataFrame:
    """Normalised split-gain importance summed over each column's slots, to 4 decimals."""
    importances = model.featureImportances.toArray()
    if len(importances) != len(slots):
        raise ValueError(f"model has {len(importances)} slots, encoding names {len(slots)}")
    totals = {c: 0.0 for c in columns}
    for value, (_, column) in zip(importances, slots):
        totals[column] += float(value)
    rows = [(c, round(totals[c], 4)) for c in columns]
    return spark.createDataFrame(rows, "feature string, importance double")
