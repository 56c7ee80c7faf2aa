"""Training and scoring jobs that write their outputs.

Outputs go to folders given by the caller (normally below the cluster's shared
folder).  A model unit is first saved to a staging folder and then moved into
place in one rename, so a stopped run never leaves a partial unit behind, and a
rerun simply starts again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.operators.boosting import DEFAULT_PARAMS, add_scores
from churnlab.operators.encoding import vocabulary_of
from churnlab.operators.runs import append_runs, new_run_record
from churnlab.functions.columns import first_failure
from churnlab.plans.training import (
    PreparedData,
    encoder_of,
    fit_unit,
    gbt_of,
    holdout_auc,
    known_categories,
    prepare,
)
from churnlab.sources.tables import path_exists, rename_path, write_parquet
from churnlab.spec import FeatureSpec


def save_unit(spark: SparkSession, unit: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save encoders and model together; fail if ``path`` exists unless ``overwrite``.

    The new unit is complete before it takes the place of an earlier one, which stays
    beside it as ``path.replaced-...``.
    """
    replaces = path_exists(spark, path)
    if replaces and not overwrite:
        raise FileExistsError(f"{path} already exists; pass overwrite=True to replace it")
    run = uuid.uuid4().hex
    staging = f"{path.rstrip('/')}.staging-{run}"
    unit.write().save(staging)
    if replaces:
        rename_path(spark, path, f"{path.rstrip('/')}.replaced-{run}")
    rename_path(spark, staging, path)
    return path


def load_unit(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def encoded_holdout_table(prepared: PreparedData) -> DataFrame:
    """Valid, accepted holdout rows as (key, features vector, churned)."""
    spec = prepared.spec
    return prepared.holdout.select(
        F.col(spec.key), F.col("features"), F.col(spec.target).cast("int").alias("churned")
    )


@dataclass
class TrainingResult:
    summary: DataFrame
    unit_path: str
    holdout_path: str
    rejected_path: str
    run_record: DataFrame


def train_job(spark: SparkSession, labelled: DataFrame, spec: FeatureSpec, out_dir: str, runs_path: str,
              experiment: str = "attrition_training", holdout_mode: str = "errorifexists",
              params: dict | None = None) -> TrainingResult:
    """Validate, split, encode, save the holdout, fit, evaluate on the holdout and record.

    Writes ``rejected`` (key, column, reason), ``holdout`` (encoded, Parquet with
    slot metadata) and ``model`` (encoders and GBT as one unit) below ``out_dir``
    and appends one run record to the run table at ``runs_path``.
    """
    started = datetime.now(timezone.utc)
    settings = {**DEFAULT_PARAMS, **(params or {})}
    prepared = prepare(labelled, spec, read_once=True)
    rejected_path = f"{out_dir}/rejected"
    holdout_path = f"{out_dir}/holdout"
    unit_path = f"{out_dir}/model"
    write_parquet(encoded_holdout_table(prepared), holdout_path, holdout_mode)
    write_parquet(prepared.rejects.select(spec.key, "reject_column", "reject_reason"), rejected_path, "overwrite")

    unit = fit_unit(prepared, **settings)
    # A rerun into the same folder replaces the unit only when overwriting was asked.
    save_unit(spark, unit, unit_path, overwrite=holdout_mode == "overwrite")

    holdout = spark.read.parquet(holdout_path)
    scored = add_scores(gbt_of(unit).transform(holdout), [spec.key, "churned"])
    auc = holdout_auc(scored, "churned").first()["auc"]
    counts = prepared.counts()

    existing = spark.read.parquet(runs_path) if path_exists(spark, runs_path) else None
    record = new_run_record(
        spark, experiment, settings, {"test_roc": auc} if auc is not None else {}, unit_path, started, existing
    )
    append_runs(record, runs_path)
    run_id = record.first()["run_id"]
    summary = spark.createDataFrame(
        [(counts["train_rows"], counts["holdout_rows"], counts["holdout_positives"], counts["rejected_rows"],
          auc, run_id)],
        "train_rows bigint, holdout_rows bigint, holdout_positives bigint, rejected_rows bigint, "
        "holdout_auc double, run_id string",
    )
    return TrainingResult(summary, unit_path, holdout_path, rejected_path, record)


def scoring_checks(rows: DataFrame, spec: FeatureSpec, unit: PipelineModel) -> tuple:
    """(column_name, reason) of the first feature that the unit cannot encode."""
    return first_failure(rows, spec.features, known_categories(spec, vocabulary_of(unit)))


def score_input_validation(rows: DataFrame, spec: FeatureSpec, unit: PipelineModel) -> DataFrame:
    """One row per distinct failing key: (key, column_name, reason)."""
    name, reason = scoring_checks(rows, spec, unit)
    failing = rows.select(spec.key, name.alias("column_name"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return failing.dropDuplicates([spec.key])


def inference_table(rows: DataFrame, spec: FeatureSpec, unit: PipelineModel) -> DataFrame:
    """Rows the unit can encode, as (key, features array); nothing is refitted."""
    _, reason = scoring_checks(rows, spec, unit)
    ok = rows.where(reason.isNull()).select(spec.key, *spec.features)
    encoder = encoder_of(unit)
    return encoder.transform(ok).select(spec.key, vector_to_array("features").alias("features"))


def batch_score(spark: SparkSession, rows: DataFrame, spec: FeatureSpec, unit_path: str, out_dir: str,
                mode: str = "errorifexists") -> tuple[str, str]:
    """Score every encodable row with a saved unit, loaded once.

    Writes ``scores`` (key, probability, prediction; one row per distinct key) and
    ``rejected`` (key, column_name, reason) below ``out_dir``; returns both paths.
    Rows are independent, so scoring is a per-row projection with no shuffle
    beyond removing exact copies.
    """
    unit = load_unit(unit_path)
    name, reason = scoring_checks(rows, spec, unit)
    checked = rows.select(spec.key, *spec.features, name.alias("column_name"), reason.alias("reason"))
    scores_path = f"{out_dir}/scores"
    rejected_path = f"{out_dir}/rejected"
    rejected = checked.where(F.col("reason").isNotNull()).select(spec.key, "column_name", "reason")
    write_parquet(rejected, rejected_path, mode)
    accepted = checked.where(F.col("reason").isNull()).select(spec.key, *spec.features).dropDuplicates([spec.key])
    scored = add_scores(unit.transform(accepted), [spec.key]).select(spec.key, "probability", "prediction")
    write_parquet(scored, scores_path, mode)
    return scores_path, rejected_path


def score_distribution(spark: SparkSession, scores: DataFrame, bands: int = 10) -> DataFrame:
    """Scored keys per probability band [b/bands, (b+1)/bands); the top band holds 1.0."""
    band = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    counted = scores.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("customers"))
    # ``bands`` rows on each side.
    all_bands = spark.range(bands).select(F.col("id").cast("int").alias("band"))
    joined = all_bands.join(F.broadcast(counted), "band", "left").select(
        "band", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")
    )
    # A window over the ten band rows gives the total.
    total = F.sum("customers").over(Window.partitionBy(F.lit(0)))
    return joined.select("band", "customers", F.when(total > 0, F.col("customers") / total).alias("share"))


def calibration(spark: SparkSession, scored: DataFrame, label: str, bands: int = 10) -> DataFrame:
    """Mean predicted probability against the observed rate per probability band.

    Bands are [b/bands, (b+1)/bands), the top one holding 1.0; every band is
    listed, empty ones with zero rows.
    """
    band = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    counted = scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )
    # ``bands`` rows on each side.
    all_bands = spark.range(bands).select(F.col("id").cast("int").alias("band"))
    return all_bands.join(F.broadcast(counted), "band", "left").select(
        "band",
        (F.col("band") / bands).alias("band_low"),
        ((F.col("band") + 1) / bands).alias("band_high"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        "mean_probability",
        "observed_rate",
    )
