"""Jobs that learn from the scoring service's requests: profile them by day, and retrain on what came of them."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.columns import utc_day
from churnlab.operators.boosting import DEFAULT_PARAMS, in_small_tasks
from churnlab.operators.daily_profiles import FIGURES, merge_profiles, profile_days
from churnlab.operators.evaluation import auc_by_group
from churnlab.operators.runs import append_runs, new_run_record
from churnlab.plans.jobs import load_unit, save_unit, train_job
from churnlab.plans.training import checked_rows, fit_rows, score_raw, training_rows
from churnlab.sources.requests import check_requests, decode_requests, explode_records
from churnlab.sources.tables import ensure_checkpoint_dir, new_run_folder, read_table, write_parquet, write_parts
from churnlab.spec import CUSTOMER_SPEC, FeatureSpec, feature_types
from churnlab.streaming.scoring_stream import vocabulary_check

#: Outcomes observed from here on are kept for the test.
CUTOFF = datetime(2026, 4, 15, tzinfo=timezone.utc)


def write_request_profiles(requests: DataFrame, spec: FeatureSpec, path: str, span: tuple[date, date] | None = None) -> None:
    """Profile the records of ``requests`` by the UTC day of sending, into the table of profiles at ``path``.

    Each day's profile replaces the one it had.  With ``span`` only requests sent from its first to its
    last day are read, and a day of the span without a valid record loses its profile.
    """
    spark = requests.sparkSession
    if span:
        start, end = [(day - date(1970, 1, 1)).days * 86400 for day in span]
        sent = F.col("sent_at")
        requests = requests.where((sent >= F.timestamp_seconds(F.lit(start))) & (sent < F.timestamp_seconds(F.lit(end + 86400))))
    records = decode_requests(requests, feature_types(spec), also=("sent_at",)).withColumn("day", utc_day("sent_at"))
    profiles = profile_days(records, spec.numeric, spec.categorical)
    if span:
        days = spark.createDataFrame([span], "first date, last date").select(F.explode(F.sequence("first", "last")).alias("day"))
        profiles = days.join(profiles, "day", "left")
    write_parts(profiles, path, ["day"])


def read_request_profiles(spark: SparkSession, path: str, span: tuple[date, date] | None = None) -> DataFrame:
    """The stored profiles of all days, or of those from the first to the last day of ``span``."""
    profiles = spark.read.parquet(path).where("records is not null")
    return profiles.where(F.col("day").between(*span)) if span else profiles


def request_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's profile for every day of scoring requests, and for all days together (day null)."""
    path = f"{new_run_folder(spark, 'request_profile')}/profiles"
    write_request_profiles(read_table(spark, tables_dir, "score_requests"), CUSTOMER_SPEC, path)
    profiles = read_request_profiles(spark, path)
    whole = merge_profiles(profiles).withColumn("day", F.lit(None).cast("date"))
    return profiles.select("day", "feature", *FIGURES).unionByName(whole)


def labelled_by_outcomes(records: DataFrame, outcomes: DataFrame, label: str, cutoff: datetime) -> DataFrame:
    """Records with an outcome, as ``label``, and whether they are for the test (``later``).

    A record whose first outcome was observed before ``cutoff`` takes the latest one from before it; outcomes
    from then on are never looked at.  Any other record takes its latest outcome.  Outcomes other than 0 and 1
    leave their record out.
    """
    before = F.col("observed_at") < F.lit(cutoff)
    known = outcomes.groupBy("request_id", F.col("position").cast("int").alias("position")).agg(
        (~F.bool_or(before)).alias("later"),
        F.max_by("Exited", F.when(before, F.col("observed_at"))).alias("early_label"),
        F.max_by("Exited", "observed_at").alias("last_label"))
    chosen = F.when(F.col("later"), F.col("last_label")).otherwise(F.col("early_label"))
    known = known.select("request_id", "position", "later", chosen.cast("int").alias(label)).where(F.col(label).isin(0, 1))
    return records.join(known, ["request_id", "position"])


def retrain_on_outcomes(customers: DataFrame, requests: DataFrame, outcomes: DataFrame, served: PipelineModel, spec: FeatureSpec,
                        out_dir: str, runs_path: str, cutoff: datetime = CUTOFF, experiment: str = "attrition_retraining") -> DataFrame:
    """Fit the default model anew with scored records whose outcome was known by ``cutoff``, and compare it with ``served``.

    Writes ``known`` (the records learned from) and ``model`` below ``out_dir`` and records the run.  Returns
    one row per model: the rows it was fitted on, and its AUC over records with later outcomes only.
    """
    spark, started, target = customers.sparkSession, datetime.now(timezone.utc), spec.target
    checked = vocabulary_check(check_requests(requests.dropDuplicates(["request_id"]), feature_types(spec)), served, list(spec.categorical))
    records = explode_records(checked, feature_types(spec), ["request_id"])
    ensure_checkpoint_dir(spark)
    labelled = labelled_by_outcomes(records, outcomes, target, cutoff).checkpoint()
    known = spark.read.parquet(write_parquet(labelled.where("not later").drop("later"), f"{out_dir}/known"))

    columns = [*spec.features, target]
    # A large part of the customers is dealt first, or one task would check, write and encode all of it.
    first = training_rows(checked_rows(in_small_tasks(customers), spec)).select(*columns)
    rows = first.withColumn("known", F.lit(0)).unionByName(known.select(*columns, F.lit(1).alias("known"))).checkpoint()
    retrained = fit_rows(rows, spec)
    path = save_unit(spark, retrained, f"{out_dir}/model")

    fitted = rows.agg(F.count_if(F.col("known") == 0).alias("served"), F.count(F.lit(1)).alias("retrained")).first()
    test = labelled.where("later").select(*columns)
    tested = test.agg(F.count(F.lit(1)), F.count_if(F.col(target) == 1)).first()
    scored = [score_raw(unit, test, [target]).withColumn("model", F.lit(name)) for name, unit in (("served", served), ("retrained", retrained))]
    aucs = {r["model"]: r["auc"] for r in auc_by_group(scored[0].unionByName(scored[1]), "margin", target, ["model"]).collect()}
    auc = aucs.get("retrained")
    append_runs(new_run_record(spark, experiment, {**DEFAULT_PARAMS, "cutoff": cutoff.isoformat()},
                               {} if auc is None else {"test_roc": auc}, path, started), runs_path)
    return spark.createDataFrame([(name, fitted[name], *tested, aucs.get(name)) for name in ("served", "retrained")],
                                 "model string, train_rows bigint, test_records bigint, test_leavers bigint, auc double")


def outcome_retrain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the served model gain from the outcomes of the customers it scored?  Both are tested on later outcomes."""
    out, customers = new_run_folder(spark, "outcome_retrain"), read_table(spark, tables_dir, "bank_customers")
    served = load_unit(train_job(spark, customers, CUSTOMER_SPEC, f"{out}/served", f"{out}/runs").unit_path)
    requests, outcomes = (read_table(spark, tables_dir, name) for name in ("score_requests", "request_outcomes"))
    return retrain_on_outcomes(customers, requests, outcomes, served, CUSTOMER_SPEC, f"{out}/retrained", f"{out}/runs")
