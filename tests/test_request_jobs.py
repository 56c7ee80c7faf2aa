"""Daily profiles against sorting the records, and retraining against outcomes followed by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from churnlab.operators import boosting
from churnlab.operators.daily_profiles import FIGURES, merge_profiles
from churnlab.plans import request_jobs as rj
from churnlab.sources.requests import decode_requests
from churnlab.sources.tables import read_table
from churnlab.spec import CUSTOMER_SPEC as SPEC
from churnlab.spec import feature_types
from tests.conftest import tables_dir


def _rank_is_near(values, value, percent, allowed=0.01):
    n = len(values)
    return (sum(v <= value for v in values) >= (percent / 100 - allowed) * n
            and sum(v >= value for v in values) >= (1 - percent / 100 - allowed) * n)


def _by_day(requests):
    days = {}
    for r in decode_requests(requests, feature_types(SPEC), also=("sent_at",)).withColumn("sent", F.unix_seconds("sent_at")).collect():
        days.setdefault(date(1970, 1, 1) + timedelta(days=r["sent"] // 86400), []).append(r)
    return days


def test_profiles_equal_sorting(spark):
    days = _by_day(read_table(spark, tables_dir("sf0.01"), "score_requests"))
    days[None] = [r for rows in days.values() for r in rows]
    found = {(r["day"], r["feature"]): r for r in rj.request_profile_job(spark, tables_dir("sf0.01")).collect()}
    assert found.keys() == {(day, feature) for day in days for feature in SPEC.features}
    for (day, feature), r in found.items():
        values = [row[feature] for row in days[day]]
        assert r["records"] == len(values)
        assert abs(r["distinct_values"] - len(set(values))) <= (0 if day else 0.1 * len(set(values)))
        if feature in SPEC.categorical:
            assert [r[c] for c in FIGURES[2:]] == [None] * 5
        else:
            assert (r["min_value"], r["max_value"]) == (min(values), max(values))
            assert all(_rank_is_near(values, r[f"p{p}"], p, 0.005) for p in (25, 50, 75)), (day, feature)


def test_a_day_profiled_again_replaces_itself(spark, tmp_path):
    requests, path = read_table(spark, tables_dir("sf0.001"), "score_requests"), str(tmp_path / "profiles")
    rj.write_request_profiles(requests, SPEC, path)

    def stored():
        # A sketch's bytes depend on the order of its values, what it tells about them does not.
        profiles = rj.read_request_profiles(spark, path)
        return {(r["day"], r["feature"]): r for r in profiles.drop("sketch").collect()}, sorted(merge_profiles(profiles).collect())

    before, whole = stored()
    span = date(2026, 3, 4), date(2026, 3, 6)
    rj.write_request_profiles(requests.repartition(5), SPEC, path, span)
    assert stored() == (before, whole)
    some = merge_profiles(rj.read_request_profiles(spark, path, span)).where("feature = 'Age'").first()
    assert some["records"] == sum(r["records"] for (day, feature), r in before.items() if feature == "Age" and span[0] <= day <= span[1])
    # Days that turn out to have no requests lose their profile; the others keep theirs.
    rj.write_request_profiles(requests.limit(0), SPEC, path, span)
    left = stored()[0].keys()
    assert left == {key for key in before if not span[0] <= key[0] <= span[1]} and len(left) < len(before)


def test_outcomes_are_split_at_the_cutoff(spark):
    cutoff = datetime(2026, 4, 15, tzinfo=timezone.utc)
    early, late = cutoff - timedelta(days=3), cutoff + timedelta(days=3)
    day = timedelta(days=1)
    outcomes = [
        (1, 0, early, 0), (1, 0, early + day, 1), (1, 0, late, 0),   # corrected before the cutoff, and again after it
        (2, 0, cutoff, 0), (2, 0, late, 1),                          # first observed at the cutoff
        (3, 0, early, 1), (3, 0, early + day, None),                 # withdrawn before the cutoff
        (4, 0, early, None), (4, 0, late, 1),                        # known only later, but looked at before
        (5, 0, late, 2), (9, 0, early, 1),                           # no valid outcome; no such record
    ]
    outcomes = spark.createDataFrame(outcomes, "request_id bigint, position bigint, observed_at timestamp, Exited int")
    records = spark.createDataFrame([(i, 0) for i in range(1, 7)], "request_id bigint, position int")
    found = rj.labelled_by_outcomes(records, outcomes.union(outcomes), "Churned", cutoff).collect()
    assert {(r["request_id"], r["later"], r["Churned"]) for r in found} == {(1, False, 1), (2, True, 1)} and len(found) == 2


def test_retraining_is_recorded_and_blind_to_later_outcomes(spark, tmp_path):
    from churnlab.plans.jobs import load_unit, train_job
    from churnlab.plans.training import score_raw

    customers, requests, outcomes = (read_table(spark, tables_dir("sf0.001"), t) for t in ("bank_customers", "score_requests", "request_outcomes"))
    trained = train_job(spark, customers, SPEC, str(tmp_path / "served"), str(tmp_path / "runs"))
    served = load_unit(trained.unit_path)
    # Made-up outcomes: everything observed from the cutoff on turns out the other way.
    turned = outcomes.withColumn("Exited", F.when(F.col("observed_at") >= F.lit(rj.CUTOFF), 1 - F.col("Exited")).otherwise(F.col("Exited")))
    results = []
    for name, table in (("as_observed", outcomes), ("turned", turned)):
        report = rj.retrain_on_outcomes(customers, requests, table, served, SPEC, str(tmp_path / name), str(tmp_path / "runs"))
        results.append({r["model"]: r for r in report.collect()})
    first, second = results
    known = spark.read.parquet(str(tmp_path / "as_observed" / "known"))
    assert first["served"]["train_rows"] == trained.summary.first()["train_rows"]
    assert first["retrained"]["train_rows"] == first["served"]["train_rows"] + known.count() > first["served"]["train_rows"]
    for model in ("served", "retrained"):
        assert first[model]["test_records"] == second[model]["test_records"] == first[model]["test_leavers"] + second[model]["test_leavers"]
        assert first[model]["auc"] + second[model]["auc"] == pytest.approx(1)
    runs = spark.read.parquet(str(tmp_path / "runs")).where("experiment = 'attrition_retraining'").collect()
    assert len(runs) == 2 and first["retrained"]["auc"] in {dict(r["metrics"])["test_roc"] for r in runs}
    margins = [score_raw(load_unit(r["artifact_path"]), known, ["request_id", "position"]).orderBy("request_id", "position").collect() for r in runs]
    assert margins[0] == margins[1]


def test_customers_in_one_large_part_are_dealt_before_retraining(spark, tmp_path, monkeypatch):
    tables = [read_table(spark, tables_dir("sf0.001"), t) for t in ("bank_customers", "score_requests", "request_outcomes")]
    customers = tables[0].coalesce(1)
    served = rj.fit_rows(rj.training_rows(rj.checked_rows(customers, SPEC)), SPEC, maxIter=1)
    monkeypatch.setattr(boosting, "TASK_ROWS", 500)
    parts, fit = [], rj.fit_rows

    def seen(rows, spec):
        parts.extend(rows.where("known = 0").groupBy(F.spark_partition_id().alias("part")).count().collect())
        return fit(rows, spec, maxIter=1)

    monkeypatch.setattr(rj, "fit_rows", seen)
    report = rj.retrain_on_outcomes(customers, *tables[1:], served, SPEC, str(tmp_path / "out"), str(tmp_path / "runs"))
    assert max(r["count"] for r in parts) <= 500
    assert sum(r["count"] for r in parts) == report.where("model = 'served'").first()["train_rows"] > 500
