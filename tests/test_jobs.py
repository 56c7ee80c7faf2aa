"""Laws of the ranking and scoring jobs on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnlab.plans import catalog
from churnlab.plans.jobs import score_distribution
from tests.conftest import tables_dir


def test_ranking_is_ordered_and_unique(spark):
    rows = catalog.holdout_risk_ranking(spark, tables_dir("sf0.001")).collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids)) > 0
    keys = [(-r["probability"], r["id"]) for r in rows]
    assert keys == sorted(keys)
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in rows)
    assert {r["churned"] for r in rows} <= {0, 1}


def test_batch_scores_and_bands(spark):
    scores = catalog.batch_score_job(spark, tables_dir("sf0.001"))
    n = scores.count()
    assert n == scores.select("id").distinct().count() > 0
    bands = score_distribution(spark, scores).collect()
    assert [b["band"] for b in sorted(bands, key=lambda b: b["band"])] == list(range(10))
    assert sum(b["customers"] for b in bands) == n
    assert abs(sum(b["share"] for b in bands) - 1.0) < 1e-12
    pending = spark.read.parquet(f"{tables_dir('sf0.001')}/pending_customers.parquet")
    rejected = catalog.score_input_validation(spark, tables_dir("sf0.001"))
    assert n + rejected.count() == pending.select("id").distinct().count()
    assert scores.join(rejected, "id").count() == 0
    assert scores.where(F.col("probability").isNull()).count() == 0


def test_confusion_matrix_counts(spark):
    from churnlab.operators.evaluation import confusion_matrix

    rows = [(0.9, 1), (0.8, 0), (0.2, 1), (0.1, 0), (0.5, 1), (0.7, None)]
    df = spark.createDataFrame(rows, "probability double, churned int")
    r = confusion_matrix(df, "probability", "churned").first()
    assert (r["true_positives"], r["false_positives"], r["true_negatives"], r["false_negatives"]) == (1, 1, 1, 2)
    assert r["precision"] == 0.5 and abs(r["recall"] - 1 / 3) < 1e-12
    ranked = catalog.holdout_risk_ranking(spark, tables_dir("sf0.001"))
    m = confusion_matrix(ranked, "probability", "churned").first()
    assert m["true_positives"] + m["false_positives"] + m["true_negatives"] + m["false_negatives"] == ranked.count()
