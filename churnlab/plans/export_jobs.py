"""From CSV exports of customers to a trained or tuned model.

Exports come as a table of lines or as files in a folder; both go through the same parser.
Lines that don't parse are written with file, line number and reason and never reach a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.tuning import DEFAULT_GRID, Grid
from churnlab.plans.jobs import train_job
from churnlab.plans.tuning_jobs import train_and_tune_job
from churnlab.sources.csv_export import csv_file_lines, write_ingested
from churnlab.sources.tables import new_run_folder, read_table
from churnlab.spec import CUSTOMER_COLUMNS, CUSTOMER_SPEC

TRAINING, TUNING = "attrition_training", "attrition_tuning"


def _parsed(lines: DataFrame, out_dir: str) -> tuple[DataFrame, list]:
    """The typed rows, written with the quarantined lines to ``out_dir/lines``, and both their counts."""
    parsed, quarantined = write_ingested(lines, CUSTOMER_COLUMNS, f"{out_dir}/lines")
    counts = {"files": lines.agg(F.count_distinct("file_name")).first()[0], "parsed_rows": parsed.count(),
              "quarantined_lines": quarantined.count()}
    return parsed, [F.lit(n).cast("long").alias(name) for name, n in counts.items()]


def train_from_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Train the default model on exported lines; lines, rejected rows, holdout, model and runs go to ``out_dir``."""
    parsed, counts = _parsed(lines, out_dir)
    summary = train_job(spark, parsed, CUSTOMER_SPEC, out_dir, f"{out_dir}/runs", TRAINING).summary
    return summary.select(*counts, "rejected_rows", "train_rows", "holdout_rows", "holdout_positives", "holdout_auc", "run_id")


def tune_from_lines(spark: SparkSession, lines: DataFrame, out_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Search the grid on exported lines and save the best setting's model; outputs as in training."""
    parsed, counts = _parsed(lines, out_dir)
    return train_and_tune_job(spark, parsed, CUSTOMER_SPEC, out_dir, TUNING, grid).select(*counts, "*")


def csv_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the default model from the table of export lines."""
    return train_from_lines(spark, read_table(spark, tables_dir, "customer_csv"), new_run_folder(spark, "csv_train"))


def csv_tune_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune a model from the table of export lines."""
    return tune_from_lines(spark, read_table(spark, tables_dir, "customer_csv"), new_run_folder(spark, "csv_tune"))


def train_from_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Train the default model from the CSV files under ``csv_path``."""
    return train_from_lines(spark, csv_file_lines(spark, csv_path), out_dir)


def tune_from_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Tune a model from the CSV files under ``csv_path``."""
    return tune_from_lines(spark, csv_file_lines(spark, csv_path), out_dir)
