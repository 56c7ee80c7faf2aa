"""Search, run recording and jobs on named files, on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlab.__main__ import resolve
from churnlab.plans import catalog, file_jobs
from churnlab.plans.jobs import load_unit
from churnlab.spec import CUSTOMER_COLUMNS
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def bank(spark):
    return spark.read.parquet(f"{tables_dir('sf0.001')}/bank_customers.parquet")


def test_models_of_the_training_table(spark):
    folder = tables_dir("sf0.001")
    trees = sorted(catalog.gbt_fit_report(spark, folder).collect())
    assert [(t["tree_index"], t["weight"]) for t in trees] == [(0, 1.0), (1, 0.1), (2, 0.1), (3, 0.1), (4, 0.1)]
    assert all(t["depth"] <= 3 and t["num_nodes"] <= 15 for t in trees)
    holdout = catalog.holdout_split_report(spark, folder).where("side = 'holdout'").select("id").distinct()
    want = catalog.training_table_report(spark, folder).join(holdout, "id").count()
    assert catalog.gbt_predict_report(spark, folder).count() == want


def test_run_metrics_appends_one_run(spark):
    run = catalog.run_metrics(spark, tables_dir("sf0.001")).first()
    assert dict(run["params"])["maxIter"] == "5" and dict(run["metrics"])["test_roc"] > 0.5
    assert load_unit(run["artifact_path"]) is not None


def test_other_trainings(spark):
    folder = tables_dir("sf0.001")
    study = {r["feature_set"]: r for r in catalog.ablation_study(spark, folder).collect()}
    assert study.keys() == catalog.ABLATIONS.keys() and len({(r["train_rows"], r["holdout_rows"]) for r in study.values()}) == 1
    assert study["all"]["num_slots"] == study["no_balance"]["num_slots"] + 1
    quality = catalog.document_quality_training(spark, folder).first()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id").count()
    assert quality["train_rows"] + quality["holdout_rows"] + quality["rejected_rows"] == rows


def test_jobs_on_named_files(spark, bank, scratch_dir):
    out = f"{scratch_dir}/from_csv"
    text = [F.col(c).cast("string").alias(c) for c, _ in CUSTOMER_COLUMNS]
    # One row gets a made-up text in place of a number.
    broken = bank.select(*text).limit(1).withColumn("Age", F.lit("old"))
    bank.select(*text).unionByName(broken).coalesce(1).write.csv(f"{out}/export", header=True, escape='"')
    summary = resolve("train_from_csv")(spark, f"{out}/export", f"{out}/model").first()
    assert summary["train_rows"] + summary["holdout_rows"] + summary["rejected_rows"] == bank.count()
    quarantined = spark.read.parquet(f"{out}/model/lines").where(F.col("reason").isNotNull()).collect()
    assert [r["reason"] for r in quarantined] == ["bad_number"] and ",old," in quarantined[0]["line"]
    pending = f"{tables_dir('sf0.001')}/pending_customers.parquet"
    by_unit = file_jobs.score_with_unit(spark, pending, f"{out}/model/model", f"{out}/a")
    by_run = file_jobs.score_with_best_run(spark, pending, f"{out}/model/runs", f"{out}/b")
    assert by_unit.count() > 0 and by_unit.exceptAll(by_run).count() == 0
