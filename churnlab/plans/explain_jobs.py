"""Jobs that explain the attrition model: to a customer, and as a whole."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.partial_dependence import partial_dependence
from churnlab.operators.quantiles import column_limits
from churnlab.operators.score_reasons import explain_scores
from churnlab.operators.segments import band_of, log_loss, weak_segments
from churnlab.operators.tree_leaves import leaves_of
from churnlab.plans.jobs import load_unit, scoring_checks, train_job
from churnlab.plans.training import checked_rows, fit_unit, prepare, score_encoded, training_rows
from churnlab.sources.tables import new_run_folder, read_table, write_parquet
from churnlab.spec import CUSTOMER_SPEC, FeatureSpec


def write_score_reasons(rows: DataFrame, background: DataFrame, unit: PipelineModel, spec: FeatureSpec, out_dir: str) -> DataFrame:
    """Explain the scores of ``rows`` by a saved unit, against the mean over ``background`` rows.

    Writes ``reasons`` (key, baseline, margin and each feature's contribution; copies once) and
    ``rejected`` (key, column_name, reason) below ``out_dir``, and returns the reasons.
    """
    name, reason = scoring_checks(rows, spec, unit)
    checked = rows.dropDuplicates([spec.key]).select(spec.key, *spec.features, name.alias("column_name"), reason.alias("reason"))
    write_parquet(checked.where("reason is not null").select(spec.key, "column_name", "reason"), f"{out_dir}/rejected")
    reasons = explain_scores(checked.where("reason is null"), background, leaves_of(unit, spec), [spec.key], spec.features)
    return rows.sparkSession.read.parquet(write_parquet(reasons, f"{out_dir}/reasons"))


def score_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature raised or lowered the risk of leaving, for every customer to score."""
    out, customers = new_run_folder(spark, "score_reasons"), read_table(spark, tables_dir, "bank_customers")
    unit = load_unit(train_job(spark, customers, CUSTOMER_SPEC, f"{out}/train", f"{out}/runs").unit_path)
    trained = training_rows(checked_rows(customers, CUSTOMER_SPEC))
    return write_score_reasons(read_table(spark, tables_dir, "pending_customers"), trained, unit, CUSTOMER_SPEC, out)


def partial_dependence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean risk of leaving over all held-out customers, by the values of each feature."""
    prepared = prepare(read_table(spark, tables_dir, "bank_customers"), CUSTOMER_SPEC, read_once=True)
    categories = {c: prepared.vocabulary.labels(c) for c in CUSTOMER_SPEC.categorical}
    numbers = column_limits(prepared.train, CUSTOMER_SPEC.numeric)
    return partial_dependence(fit_unit(prepared), CUSTOMER_SPEC, prepared.holdout.select(*CUSTOMER_SPEC.features), categories, numbers)


def weak_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The held-out customers, grouped by up to three features, on whom the default model errs most.

    Numbers are cut into bands at the deciles of the training rows; the limits are written as a table.
    """
    out, spec = new_run_folder(spark, "weak_segments"), CUSTOMER_SPEC
    prepared = prepare(read_table(spark, tables_dir, "bank_customers"), spec, read_once=True)
    limits = column_limits(prepared.train, spec.numeric, smallest=False)
    listed = [(c, band, limit) for c, values in limits.items() for band, limit in enumerate(values, 1)]
    write_parquet(spark.createDataFrame(listed, "feature string, band int, upper_limit double"), f"{out}/bands")
    scored = score_encoded(fit_unit(prepared), prepared.holdout, [*spec.features, spec.target])
    bands = [F.col(c) if c in spec.categorical else band_of(F.col(c), limits[c]).alias(c) for c in spec.features]
    records = scored.select(*bands, spec.target, log_loss(F.col("margin"), F.col(spec.target)).alias("loss"))
    return spark.read.parquet(write_parquet(weak_segments(records, spec.features, spec.target, "loss"), f"{out}/segments"))
