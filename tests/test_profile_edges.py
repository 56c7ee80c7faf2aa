"""Edge cases of the profiling operators on small made-up tables."""

from __future__ import annotations

import pytest

from churnlab.operators import profile as pf
from churnlab.operators.table import drop_columns, select_columns


def test_nulls_nan_and_empty_strings(spark):
    df = spark.createDataFrame([(None, float("nan"), ""), (1, 2.0, None)], "a int, b double, c string")
    got = {r["column_name"]: r["null_count"] for r in pf.null_counts(df).collect()}
    assert got == {"a": 1, "b": 0, "c": 1}


def test_two_all_null_rows_are_one_duplicate(spark):
    df = spark.createDataFrame([(None, None), (None, None), (1, float("nan")), (1, float("nan"))],
                               "a int, b double")
    row = pf.duplicate_summary(df).first()
    assert (row["total_rows"], row["distinct_rows"], row["surplus_rows"], row["repeated_groups"]) == (4, 2, 2, 2)
    assert pf.drop_duplicates(df).count() == 2
    with pytest.raises(pf.DuplicateRowsError):
        pf.check_duplicates(df, fail=True)


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 1.0)], "x double, k double")
    got = {(r["var_a"], r["var_b"]): r["r"] for r in pf.correlation_matrix(df, ["x", "k"]).collect()}
    assert got[("x", "x")] == 1.0 and got[("x", "k")] is None and got[("k", "x")] is None
    assert len(got) == 4


def test_quantile_ends_are_exact(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 1001)] + [(float("nan"),), (None,)], "v double")
    got = {r["probability"]: r["value"] for r in pf.approx_quantiles(df, ["v"]).collect()}
    assert got[0.0] == 1.0 and got[1.0] == 1000.0 and abs(got[0.5] - 500) <= 10


def test_approx_distinct_within_bound(spark):
    df = spark.range(20000).selectExpr("id", "id % 97 AS m", "CAST(NULL AS string) AS n")
    got = {r["column_name"]: r["approx_distinct"] for r in pf.approx_distinct_counts(df).collect()}
    assert abs(got["id"] - 20000) <= 2000 and abs(got["m"] - 97) <= 10 and got["n"] == 0


def test_select_and_drop_ignore_case(spark):
    df = spark.createDataFrame([(1, 2, 3)], "id long, Exited int, Age int")
    assert select_columns(df, ["age", "ID"]).columns == ["Age", "id"]
    assert drop_columns(df, ["EXITED", "missing"]).columns == ["id", "Age"]
    with pytest.raises(ValueError):
        select_columns(df, ["nope"])


def test_frequent_values_ties_by_value(spark):
    df = spark.createDataFrame([(5,), (3,), (3,), (5,), (1,), (None,), (None,), (None,)], "v long")
    got = [(r["rank"], r["value"], r["row_count"]) for r in pf.frequent_values(df, ["v"], 2).orderBy("rank").collect()]
    assert got == [(1, "3", 2), (2, "5", 2)]


def test_population_stability(spark):
    import math
    import random

    rng = random.Random(1)
    base = spark.createDataFrame([(rng.random(), 1.0) for _ in range(4000)] + [(None, float("nan"))], "x double, k double")
    same = spark.createDataFrame([(rng.random(), 1.0) for _ in range(4000)], "x double, k double")
    shifted = spark.createDataFrame([(rng.random() * 0.5, 1.0) for _ in range(4000)], "x double, k double")
    low = {r["column_name"]: r for r in pf.population_stability(base, same, ["x", "k"]).collect()}
    high = {r["column_name"]: r for r in pf.population_stability(base, shifted, ["x", "k"]).collect()}
    assert low["x"]["baseline_rows"] == 4000 and low["x"]["current_rows"] == 4000
    assert low["x"]["psi"] < 0.02 < 0.25 < high["x"]["psi"]
    assert math.isclose(low["k"]["psi"], 0.0, abs_tol=1e-12)
