"""Encoders for serving: fit on training rows, save, reload, and check incoming values."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.encoding import category_counts, vocabulary_of, vocabulary_table
from churnlab.operators.runs import append_runs, new_run_record
from churnlab.plans.jobs import save_unit
from churnlab.plans.training import (
    PreparedData,
    checked_rows,
    gbt_of,
    holdout_auc,
    prepare,
    score_encoded,
    training_rows,
)
from churnlab.sources.tables import new_run_folder
from churnlab.spec import FeatureSpec


def unseen_values(rows: DataFrame, labelled: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(column_name, value, rows) for category values of ``rows`` that no valid training row has.

    Both sides are counted first, so the join sees each category once.
    """
    known = category_counts(training_rows(checked_rows(labelled, spec)), list(spec.categorical))
    counts = category_counts(rows, list(spec.categorical)).withColumnRenamed("row_count", "rows")
    return counts.join(known, ["column_name", "category"], "left_anti").select(
        "column_name", F.col("category").alias("value"), "rows"
    )


def fit_and_save_encoders(spark: SparkSession, labelled: DataFrame, spec: FeatureSpec, path: str) -> DataFrame:
    """Fit encoders on valid training rows, save them (replacing earlier ones) and
    report each category's code; the reloaded encoders must give the same codes."""
    prepared = prepare(labelled, spec)
    prepared.encoder.write().overwrite().save(path)
    reloaded = vocabulary_of(PipelineModel.load(path))
    for c in spec.categorical:
        if reloaded.labels(c) != prepared.vocabulary.labels(c):
            raise RuntimeError(f"reloaded encoder for {c} gives different codes")
    return vocabulary_table(spark, prepared.vocabulary)


def fit_and_save_encoders_unit(spark: SparkSession, labelled: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit and save encoders in a fresh shared folder and return the reloaded ones."""
    path = f"{new_run_folder(spark, 'encoders')}/encoders"
    prepare(labelled, spec).encoder.write().save(path)
    return PipelineModel.load(path)


def evaluate_and_record(spark: SparkSession, prepared: PreparedData, unit: PipelineModel, unit_path: str,
                        runs_path: str, experiment: str = "attrition_training") -> DataFrame:
    """Save the unit, score the holdout, and append one run record with its AUC and path."""
    started = datetime.now(timezone.utc)
    save_unit(spark, unit, unit_path)
    spec = prepared.spec
    scored = score_encoded(unit, prepared.holdout, [spec.key, spec.target])
    auc = holdout_auc(scored, spec.target).first()["auc"]
    model = gbt_of(unit)
    params = {
        "maxIter": model.getOrDefault("maxIter"),
        "maxDepth": model.getOrDefault("maxDepth"),
        "stepSize": model.getOrDefault("stepSize"),
        "seed": model.getOrDefault("seed"),
    }
    existing = spark.read.parquet(runs_path)
    record = new_run_record(spark, experiment, params, {"test_roc": auc} if auc is not None else {}, unit_path,
                            started, existing)
    append_runs(record, runs_path)
    return record
