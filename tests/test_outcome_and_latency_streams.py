"""Streams of outcomes and delays give the figures of the whole tables, in any order of files and after stops."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnlab.plans.jobs import train_job
from churnlab.sources.tables import read_table
from churnlab.spec import CUSTOMER_SPEC, feature_types
from churnlab.streaming import latency_stream as ls
from churnlab.streaming import outcome_stream as oc
from churnlab.streaming.scoring_stream import StreamSettings, read_output
from tests.conftest import tables_dir

FEATURES, CATEGORIES = feature_types(CUSTOMER_SPEC), list(CUSTOMER_SPEC.categorical)


@pytest.fixture(scope="module")
def unit_path(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("unit"))
    return train_job(spark, read_table(spark, tables_dir("sf0.001"), "bank_customers"), CUSTOMER_SPEC, folder, f"{folder}/runs").unit_path


def _publish(table, folder, part, parts):
    """Let one part of a table arrive as a file of its own; copies of a row may come with other parts."""
    row = F.xxhash64("request_id", F.spark_partition_id(), F.monotonically_increasing_id())
    table.where(F.pmod(row, F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)


def _daily_by_hand(scored, outcomes):
    """The figures in plain Python; the AUC compares all pairs of a leaver and a stayer."""
    latest = {}
    for r in outcomes:
        key = r["request_id"], r["position"]
        if key not in latest or r["observed_at"] > latest[key]["observed_at"]:
            latest[key] = r
    days = {}
    for r in scored:
        label = latest[key]["Exited"] if (key := (r["request_id"], r["position"])) in latest else None
        days.setdefault(r["day"], []).append((r["margin"], label if label in (0, 1) else None))
    result = {}
    for day, records in days.items():
        known = [(m, y) for m, y in records if y is not None]
        leavers, stayers = [m for m, y in known if y], [m for m, y in known if not y]
        wins = sum((a > b) + (a == b) / 2 for a in leavers for b in stayers)
        mean = sum(1 / (1 + math.exp(-2 * m)) for m, _ in known) / len(known) if known else None
        auc = wins / (len(leavers) * len(stayers)) if leavers and stayers else None
        result[day] = (len(records), len(known), len(leavers), mean, auc)
    return result


@pytest.mark.parametrize("order", ["rqrq", "qqrr"])
def test_outcomes_in_any_order(spark, unit_path, tmp_path, order):
    requests, outcomes = (read_table(spark, tables_dir("sf0.001"), t) for t in ("score_requests", "request_outcomes"))
    # Made-up corrections: some outcomes turn out the other way later, or become unknown.
    corrected = outcomes.where("request_id % 7 = 0").withColumn("observed_at", F.expr("observed_at + interval 100 days"))
    outcomes = outcomes.unionByName(corrected.withColumn("Exited", F.when(F.col("position") % 2 == 0, 1 - F.col("Exited"))))
    folders = {"r": str(tmp_path / "requests"), "q": str(tmp_path / "outcomes")}
    out, checkpoint, seen = str(tmp_path / "out"), str(tmp_path / "checkpoint"), {"r": 0, "q": 0}
    for table, folder in ((requests, folders["r"]), (outcomes, folders["q"])):
        table.limit(0).write.parquet(folder)
    for which in order:
        _publish(requests if which == "r" else outcomes, folders[which], seen[which], 2)
        seen[which] += 1
        oc.outcome_stream(spark, (folders["r"], requests.schema), (folders["q"], outcomes.schema), FEATURES, CATEGORIES,
                          unit_path, out, checkpoint)
    scored = oc.scored_records(requests.dropDuplicates(["request_id"]), FEATURES, CATEGORIES, PipelineModel.load(unit_path))
    want = _daily_by_hand(scored.collect(), outcomes.collect())
    found = {r["day"]: tuple(r)[1:] for r in oc.read_daily(spark, out).collect()}
    assert found.keys() == want.keys() and len(want) > 20
    for day, figures in want.items():
        assert found[day][:3] == figures[:3] and found[day][3:] == pytest.approx(figures[3:])


def test_delays_equal_sorting_the_whole_table(spark, tmp_path):
    requests = read_table(spark, tables_dir("sf0.01"), "score_requests")
    # Some made-up requests carry a clock that runs ahead, in an hour and channel of their own.
    ahead = requests.limit(3).select(F.col("request_id") * 0 - 1 - F.monotonically_increasing_id(), F.expr("timestamp'2026-05-01 10:20:00'"),
                                     F.expr("timestamp'2026-05-01 10:19:00'"), F.lit(None).cast("string"), "payload").toDF(*requests.columns)
    requests = requests.unionByName(ahead)
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    for part in range(3):
        _publish(requests, source, part, 3)
        ls.latency_stream(spark, source, requests.schema, out, checkpoint, StreamSettings(max_files_per_trigger=1))
    groups = {}
    for r in requests.dropDuplicates(["request_id"]).collect():
        hour = r["sent_at"].replace(minute=0, second=0, microsecond=0)
        groups.setdefault((hour, r["channel"]), []).append((r["received_at"] - r["sent_at"]).total_seconds())
    found = {(r[0], r[1]): tuple(r)[2:] for r in ls.latency_quantiles(read_output(spark, out, "delays", ls.DELAY_COUNTS)).collect()}
    assert found.keys() == groups.keys()
    for key, delays in groups.items():
        fine = sorted(d for d in delays if d >= 0)
        values = [next(d for i, d in enumerate(fine, 1) if 100 * i >= p * len(fine)) for p in (50, 95, 99, 100)] if fine else [None] * 4
        assert found[key] == (len(delays), len(delays) - len(fine), *values), key
