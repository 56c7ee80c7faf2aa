"""Explanations against plain rescoring: every listed value in every row, every set of features."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators import boosting, score_reasons
from churnlab.operators.quantiles import column_limits
from churnlab.operators.score_reasons import explain_scores
from churnlab.operators.segments import weak_segments
from churnlab.operators.tree_leaves import Leaf, leaves_of
from churnlab.plans import explain_jobs
from churnlab.plans.training import fit_unit, prepare, score_raw
from churnlab.sources.tables import read_table
from churnlab.spec import CUSTOMER_SPEC as SPEC
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def prepared(spark):
    return prepare(read_table(spark, tables_dir("sf0.001"), "bank_customers"), SPEC, read_once=True)


@pytest.fixture(scope="module")
def unit(prepared):
    return fit_unit(prepared, maxIter=6, maxDepth=4)


def test_limits_equal_sorting(spark):
    rows = spark.createDataFrame([(float(i * i % 97), i % 3) for i in range(1, 1001)], "a double, b int")
    limits = column_limits(rows, ("a", "b"), buckets=8)
    for column in ("a", "b"):
        values = sorted(r[column] for r in rows.collect())
        want = {values[0], *(next(v for i, v in enumerate(values, 1) if 100 * i >= p * 1000) for p in range(10, 101, 10))}
        assert limits[column] == sorted(want)
    assert column_limits(rows.limit(0), ("a", "b")) == {"a": [], "b": []}


def test_partial_dependence_equals_rescoring(spark, prepared):
    found = {tuple(r)[:3]: r["mean_probability"] for r in explain_jobs.partial_dependence_report(spark, tables_dir("sf0.001")).collect()}
    default, rows = fit_unit(prepared), prepared.holdout.select("id", *SPEC.features)
    assert {f for f, _, _ in found} == set(SPEC.features) and len({round(p, 9) for p in found.values()}) > 10
    everyone = None
    for feature, category, number in found:
        value = F.lit(category if number is None else number).alias(feature)
        kind = rows.schema[feature].dataType
        changed = rows.select("id", *[value.cast(kind).alias(c) if c == feature else c for c in SPEC.features],
                              F.lit(feature).alias("feature"), F.lit(category).cast("string").alias("category"), F.lit(number).cast("double").alias("number"))
        everyone = changed if everyone is None else everyone.unionByName(changed)
    scores = score_raw(default, everyone, ["feature", "category", "number"])
    for r in scores.groupBy("feature", "category", "number").agg(F.avg("probability").alias("p")).collect():
        assert found[r["feature"], r["category"], r["number"]] == pytest.approx(r["p"], abs=1e-12)


def _meets(leaf, column, value):
    if column in leaf.categories:
        return value in leaf.categories[column]
    lower, upper = leaf.ranges[column]
    return lower < value <= upper


def test_reasons_equal_all_sets_of_features(prepared, unit):
    leaves, features = leaves_of(unit, SPEC), ("Age", "Geography", "NumOfProducts", "Balance", "IsActiveMember")
    leaves = [leaf for leaf in leaves if set(leaf.columns) <= set(features)]
    background, records = prepared.train.orderBy("id").limit(200), prepared.holdout.dropDuplicates(["id"]).limit(6)
    rows = [r.asDict() for r in background.select(*features).collect()]
    found = explain_scores(records, background, leaves, ["id"], features).collect()
    own = {r["id"]: r for r in records.collect()}
    sets = [set(s) for n in range(len(features) + 1) for s in combinations(features, n)]
    for r in found:
        value = {}
        for chosen in sets:
            mixed = [{f: own[r["id"]][f] if f in chosen else row[f] for f in features} for row in rows]
            value[frozenset(chosen)] = np.mean([sum(x.value for x in leaves if all(_meets(x, c, m[c]) for c in x.columns)) for m in mixed])
        assert r["baseline"] == pytest.approx(value[frozenset()]) and r["margin"] == pytest.approx(value[frozenset(features)])
        for f in features:
            want = sum(math.factorial(len(s)) * math.factorial(len(features) - len(s) - 1) / math.factorial(len(features))
                       * (value[frozenset(s | {f})] - value[frozenset(s)]) for s in sets if f not in s)
            assert r[f] == pytest.approx(want, abs=1e-12)


def test_background_rows_are_worked_out_once_and_dealt(spark, monkeypatch):
    monkeypatch.setattr(score_reasons, "COUNTS_AT_ONCE", 1)
    monkeypatch.setattr(boosting, "TASK_ROWS", 500)
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        worked_out.add(1)
        return value

    background = spark.range(0, 2000, 1, 1).select(counted("id").alias("x"))
    parts, frame = [], type(background)
    persist = frame.persist

    def kept(rows, *level):
        parts.extend(r["count"] for r in rows.groupBy(F.spark_partition_id().alias("part")).count().collect())
        return persist(rows, *level)

    monkeypatch.setattr(frame, "persist", kept)
    leaves = [Leaf(1.0, {"x": (-math.inf, limit)}) for limit in (499.0, 999.0, 1499.0)]
    assert [s["x",] for s in score_reasons.background_shares(background, leaves)] == [0.25, 0.5, 0.75]
    assert worked_out.value == sum(parts) == 2000 and max(parts) <= 500


def test_reasons_add_up_to_the_margin(spark, prepared, unit, tmp_path):
    pending = read_table(spark, tables_dir("sf0.001"), "pending_customers")
    reasons = explain_jobs.write_score_reasons(pending, prepared.train, unit, SPEC, str(tmp_path))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert reasons.count() + rejected.count() == pending.select("id").distinct().count() and rejected.count() > 0
    scored = score_raw(unit, pending.join(reasons.select("id"), "id", "left_semi").dropDuplicates(["id"]), ["id"])
    total = F.col("baseline") + sum(F.col(c) for c in SPEC.features)
    both = reasons.select("id", F.col("margin").alias("told"), total.alias("total")).join(scored, "id")
    assert both.count() == reasons.count()
    assert both.where("abs(told - margin) > 1e-9 or abs(total - margin) > 1e-9").isEmpty()


def _segments_by_hand(rows, features, depth, size_weight=0.05):
    """All combinations in plain Python, without leaving any out early."""
    overall, found = sum(r["loss"] for r in rows) / len(rows), {}
    for size in range(1, depth + 1):
        for chosen in combinations(features, size):
            groups = {}
            for r in rows:
                groups.setdefault(tuple(x for c in chosen for x in (c, str(r[c]))), []).append(r)
            for key, members in groups.items():
                mean = sum(r["loss"] for r in members) / len(members)
                score = (1 - size_weight) * (mean / overall - 1) - size_weight * (len(rows) / len(members) - 1)
                if score > 1e-12:
                    found[key + (None,) * 2 * (depth - size)] = (len(members), sum(r["y"] for r in members), mean, score)
    return found


@pytest.mark.parametrize("size_weight", [0.05, 0.002])
def test_weak_segments_equal_all_combinations(spark, size_weight):
    rng = np.random.default_rng(3)
    # Made-up records; one combination of three columns has much larger losses than its parts, and c never changes.
    rows = [{"a": int(a), "b": str(b), "c": 1, "d": int(d), "e": int(e), "y": int(y), "loss": float(x + 3 * (a == 1 and b == 2 and d == 0))}
            for a, b, d, e, y, x in zip(*[rng.integers(0, k, 3000) for k in (4, 5, 3, 40, 2)], rng.exponential(0.3, 3000))]
    table = spark.createDataFrame(rows, "a int, b string, c int, d int, e int, y int, loss double")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in weak_segments(table, ("a", "b", "c", "d", "e"), "y", "loss", 3, size_weight).collect()}
    want = _segments_by_hand(rows, ("a", "b", "c", "d", "e"), 3, size_weight)
    assert found.keys() == want.keys() and ("a", "1", "b", "2", "d", "0") in want
    assert all(found[k] == pytest.approx(want[k]) for k in want)
    assert weak_segments(table.limit(0), ("a", "b"), "y", "loss").isEmpty()


def test_weak_segments_of_customers(spark, prepared):
    found = {tuple(r)[:6]: tuple(r)[6:] for r in explain_jobs.weak_segments_job(spark, tables_dir("sf0.001")).collect()}
    trained = [r.asDict() for r in prepared.train.select(*SPEC.numeric).collect()]
    limits = {}
    for c in SPEC.numeric:
        values = sorted(r[c] for r in trained)
        limits[c] = sorted({values[-(-p * len(values) // 100) - 1] for p in range(10, 101, 10)})
    rows = []
    for r in score_raw(fit_unit(prepared), prepared.holdout.select(*SPEC.features, SPEC.target), [*SPEC.features, SPEC.target]).collect():
        band = {c: next((i for i, x in enumerate(limits[c], 1) if r[c] <= x), len(limits[c])) for c in SPEC.numeric}
        right = r["probability"] if r[SPEC.target] else 1 - r["probability"]
        rows.append({**{c: r[c] for c in SPEC.categorical}, **band, "y": r[SPEC.target], "loss": -math.log(right)})
    want = _segments_by_hand(rows, SPEC.features, 3)
    assert found.keys() == want.keys() and found
    assert all(found[k] == pytest.approx(want[k]) for k in want)
