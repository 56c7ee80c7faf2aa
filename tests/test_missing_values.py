"""Reports keep working, and keep their rows, where a column or a parameter has no value."""

from __future__ import annotations

from datetime import datetime

from churnlab.operators.evaluation import auc_by_group, binned_auc, with_every_column
from churnlab.operators.profile import population_stability
from churnlab.operators.runs import RUN_SCHEMA, run_comparison


def test_run_without_parameters(spark):
    now = datetime(2026, 1, 1)
    rows = [("r1", "e", "active", "FINISHED", now, now, [("maxDepth", " 3 "), ("stepSize", "x")], [("test_roc", 0.5)], None)]
    row = run_comparison(spark.createDataFrame(rows, RUN_SCHEMA), "e").first()
    assert (row["max_iter"], row["max_depth"], row["step_size"], row["test_roc"]) == (None, 3, None, 0.5)


def test_score_column_without_values(spark):
    df = spark.createDataFrame([(1, 2.0, None), (0, 1.0, None)], "y int, a double, b double")
    want = {("a", 1, 1, 1.0), ("b", 0, 0, None)}
    assert {tuple(r) for r in with_every_column(binned_auc(df, ["a", "b"], "y"), ["a", "b"]).collect()} == want
    long = df.selectExpr("'a' column_name", "a score", "y")
    assert {tuple(r) for r in with_every_column(auc_by_group(long, "score", "y", ["column_name"]), ["a", "b"]).collect()} == want


def test_stability_of_column_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    got = {r["column_name"]: (r["baseline_rows"], r["psi"]) for r in population_stability(df, df, ["a", "b"]).collect()}
    assert got == {"a": (2, 0.0), "b": (0, None)}
