"""Training rows are dealt over tasks of bounded size, whatever the layout of the source."""

from __future__ import annotations
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from churnlab.operators import boosting
from churnlab.plans.training import prepare
from churnlab.spec import FeatureSpec


def _rows(spark, n):
    rows = spark.range(0, n, 1, 1).select("id", (F.col("id") % 7).alias("x"), (F.col("id") % 7 > 3).cast("int").alias("y"))
    return VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)


def _largest(rows):
    return rows.groupBy(F.spark_partition_id().alias("p")).count().agg(F.max("count")).first()[0]


def test_one_large_partition_is_split_without_losing_or_repeating_rows(spark):
    dealt = boosting.in_small_tasks(_rows(spark, 5000), most=500)
    assert _largest(dealt) <= 500
    assert sorted(r["id"] for r in dealt.select("id").collect()) == list(range(5000))


def test_small_and_empty_tables_stay_as_they_are(spark):
    for n in (0, 500):
        rows = _rows(spark, n)
        assert boosting.in_small_tasks(rows, most=500) is rows


def test_rows_that_reach_the_same_leaves_are_scored_together(spark):
    rows = _rows(spark, 5000).withColumn("y", ((F.col("x") > 3) != (F.col("id") % 5 == 0)).cast("int"))
    model = boosting.fit_gbt(rows, "y", maxIter=3, maxDepth=2)
    found = boosting.prefix_margins(model, rows, "y").collect()
    # x has seven values and y two, so there are at most 14 kinds of rows.
    assert len(found) <= 14 and sum(r["records"] for r in found) == 5000
    whole = model.transform(rows).groupBy("y", boosting.margin_of().alias("m")).count().collect()
    want, got = {(r["y"], round(r["m"], 12)): r["count"] for r in whole}, {}
    for r in found:
        key = (r["y"], round(r["margin_3"], 12))
        got[key] = got.get(key, 0) + r["records"]
    assert got == want


def test_checked_rows_of_one_large_part_are_dealt_before_they_are_encoded(spark, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 500)
    spec = FeatureSpec(key="id", label="y", features=("x", "c"), categorical=("c",))
    rows = _rows(spark, 5000).select("id", "x", "y", F.when(F.col("x") > 2, "a").otherwise("b").alias("c"))
    prepared = prepare(rows, spec, read_once=True)
    assert _largest(prepared.train) <= 500
    assert sorted(r["id"] for r in prepared.labelled.select("id").collect()) == list(range(5000))
