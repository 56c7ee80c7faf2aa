"""Queries over a table of tracked model runs.

A run row holds its experiment, lifecycle, status, times, parameters and metrics
(as key/value arrays) and the path of its stored model.  Ranking uses top-k
(``orderBy`` + ``limit``) or ``min_by`` aggregates, both of which combine
partially per partition, so a large experiment is never gathered in one task.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN_SCHEMA = (
    "run_id string, experiment string, lifecycle string, status string, start_time timestamp, "
    "end_time timestamp, params array<struct<key:string,value:string>>, "
    "metrics array<struct<key:string,value:double>>, artifact_path string"
)


def metric(name: str, metrics: str = "metrics") -> Column:
    """Value of one metric from the key/value array; null when absent."""
    return F.get(F.filter(F.col(metrics), lambda m: m["key"] == F.lit(name)), 0)["value"]


def param(name: str, params: str = "params") -> Column:
    """Text value of one parameter; null when absent."""
    return F.get(F.filter(F.col(params), lambda m: m["key"] == F.lit(name)), 0)["value"]


def active_candidates(runs: DataFrame, metric_name: str) -> DataFrame:
    """Active runs whose metric is present and not NaN, with it as ``metric_value``."""
    value = metric(metric_name)
    return runs.where((F.col("lifecycle") == "active") & value.isNotNull() & ~F.isnan(value)).withColumn(
        "metric_value", value
    )


def top_runs(runs: DataFrame, experiment: str, metric_name: str = "test_roc", n: int = 5,
             descending: bool = True) -> DataFrame:
    """The n best active runs of one experiment: (rank, run_id, metric_value, artifact_path).

    Best first (``descending``), ties by run_id ascending.  Deleted runs never appear.
    """
    order = F.desc("metric_value") if descending else F.asc("metric_value")
    cands = active_candidates(runs.where(F.col("experiment") == experiment), metric_name)
    top = cands.select("run_id", "metric_value", "artifact_path").orderBy(order, F.asc("run_id")).limit(n)
    # At most n rows reach the window.
    return top.select(
        F.row_number().over(Window.orderBy(order, F.asc("run_id"))).cast("int").alias("rank"),
        "run_id", "metric_value", "artifact_path",
    )


def best_run_per_experiment(runs: DataFrame, metric_name: str = "test_roc") -> DataFrame:
    """Per experiment, the active run with the highest metric (ties by run_id)."""
    cands = active_candidates(runs, metric_name)
    best = cands.groupBy("experiment").agg(
        F.min_by(
            F.struct("run_id", "metric_value", "artifact_path"),
            F.struct(-F.col("metric_value"), F.col("run_id")),
        ).alias("best"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return best.select(
        "experiment", "best.run_id", F.col("best.metric_value").alias(metric_name), "best.artifact_path",
        F.col("candidates").cast("long"),
    )


def run_comparison(runs: DataFrame, experiment: str) -> DataFrame:
    """Finished active runs of one experiment with their parameters and test AUC."""
    finished = runs.where(
        (F.col("experiment") == experiment) & (F.col("lifecycle") == "active") & (F.col("status") == "FINISHED")
    )
    return finished.select(
        "run_id",
        F.trim(param("maxIter")).try_cast("int").alias("max_iter"),
        F.trim(param("maxDepth")).try_cast("int").alias("max_depth"),
        F.trim(param("stepSize")).try_cast("double").alias("step_size"),
        metric("test_roc").alias("test_roc"),
        "start_time",
    )


def new_run_record(spark: SparkSession, experiment: str, params: dict, metrics: dict, artifact_path: str,
                   start_time: datetime, existing: DataFrame | None = None) -> DataFrame:
    """A one-row run table for a finished run, with a fresh 32-hex-digit id.

    The id is checked against ``existing`` (a left-anti join, no collect of the table).
    """
    end_time = datetime.now(timezone.utc)
    for _ in range(5):
        run_id = uuid.uuid4().hex
        row = spark.createDataFrame(
            [(run_id, experiment, "active", "FINISHED", start_time, end_time,
              [(k, str(v)) for k, v in params.items()], [(k, float(v)) for k, v in metrics.items()],
              artifact_path)],
            RUN_SCHEMA,
        )
        if existing is None or row.join(existing.select("run_id"), "run_id", "left_anti").count() == 1:
            return row
    raise RuntimeError("could not draw a fresh run id")


def append_runs(record: DataFrame, runs_path: str) -> None:
    """Add rows to a Parquet run table; earlier files are left as they are."""
    record.write.mode("append").parquet(runs_path)
