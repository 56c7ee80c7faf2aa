"""Jobs on files named by the caller: score with a model that already exists, find customers held twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators.runs import top_runs
from churnlab.plans.customer_jobs import linked_customers
from churnlab.plans.jobs import batch_score
from churnlab.spec import CUSTOMER_SPEC


def score_with_unit(spark: SparkSession, customers_path: str, unit_path: str, out_dir: str) -> DataFrame:
    """Score the Parquet table of customers with the saved unit; scores and rejects go to ``out_dir``."""
    scores, _ = batch_score(spark, spark.read.parquet(customers_path), CUSTOMER_SPEC, unit_path, out_dir)
    return spark.read.parquet(scores)


def score_with_best_run(spark: SparkSession, customers_path: str, runs_path: str, out_dir: str,
                        experiment: str = "attrition_training") -> DataFrame:
    """Score customers with the unit of the experiment's recorded run with the highest holdout AUC."""
    best = top_runs(spark.read.parquet(runs_path), experiment, n=1).first()
    if best is None:
        raise ValueError(f"{runs_path} has no run of {experiment} with a holdout AUC")
    return score_with_unit(spark, customers_path, best["artifact_path"], out_dir)


def link_customers(spark: SparkSession, customers_path: str) -> DataFrame:
    """The records of the Parquet table that share a customer with another one, by group."""
    return linked_customers(spark.read.parquet(customers_path))
