"""Streams give the batch result whatever the micro-batches, and restart without loss or duplicates."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlab.plans import catalog
from churnlab.operators.boosting import add_scores
from churnlab.plans.jobs import load_unit, train_job
from churnlab.sources.requests import decode_requests, explode_records, check_requests
from churnlab.spec import CUSTOMER_SPEC, feature_types
from churnlab.streaming import scoring_stream as ss
from tests.conftest import tables_dir

FEATURES = feature_types(CUSTOMER_SPEC)


def _split_into_files(spark, folder, parts):
    """Write the request table as ``parts`` files in arrival order; returns their names."""
    df = spark.read.parquet(f"{tables_dir('sf0.01')}/score_requests.parquet")
    staged = os.path.join(folder, "staged")
    (df.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "request_id")))
       .repartition(parts, "_part").sortWithinPartitions("received_at")
       .write.partitionBy("_part").parquet(staged))
    return df.schema, [os.path.join(staged, f"_part={i}") for i in range(1, parts + 1)]


def _publish(spark, schema, part_dir, source_dir, name):
    spark.read.schema(schema).parquet(part_dir).coalesce(1).write.parquet(os.path.join(source_dir, name))


@pytest.fixture(scope="module")
def stream_dirs(spark):
    folder = tempfile.mkdtemp(prefix="churnlab-stream-")
    schema, parts = _split_into_files(spark, folder, 4)
    return folder, schema, parts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_decode_stream_restart_equals_batch(spark, stream_dirs):
    folder, schema, parts = stream_dirs
    source = os.path.join(folder, "decode_source")
    out, ckpt = os.path.join(folder, "decode_out"), os.path.join(folder, "decode_ckpt")
    settings = ss.StreamSettings(max_files_per_trigger=1)
    for i, part in enumerate(parts[:2]):
        _publish(spark, schema, part, source, f"batch{i}")
    ss.decode_stream(spark, f"{source}/*", schema, FEATURES, out, ckpt, settings)
    first = ss.read_output(spark, out, "records", ss.RECORD_COLUMNS).count()
    # Restart from the same checkpoint after more files arrive.
    for i, part in enumerate(parts[2:], start=2):
        _publish(spark, schema, part, source, f"batch{i}")
    ss.decode_stream(spark, f"{source}/*", schema, FEATURES, out, ckpt, settings)
    # A third start with nothing new adds nothing.
    ss.decode_stream(spark, f"{source}/*", schema, FEATURES, out, ckpt, settings)
    records = ss.read_output(spark, out, "records", ss.RECORD_COLUMNS)
    batch = catalog.request_decode(spark, tables_dir("sf0.01"))
    assert 0 < first < records.count()
    assert _rows(records) == _rows(batch.select(*records.columns))
    rejects = ss.read_output(spark, out, "rejects", ss.REJECT_COLUMNS)
    assert _rows(rejects) == _rows(catalog.request_rejects(spark, tables_dir("sf0.01")))


def test_score_stream_equals_batch_scoring(spark, stream_dirs):
    folder, schema, parts = stream_dirs
    bank = spark.read.parquet(f"{tables_dir('sf0.01')}/bank_customers.parquet")
    trained = train_job(spark, bank, CUSTOMER_SPEC, os.path.join(folder, "train"), os.path.join(folder, "runs"))
    source = os.path.join(folder, "score_source")
    for i, part in enumerate(parts):
        _publish(spark, schema, part, source, f"batch{i}")
    out, ckpt = os.path.join(folder, "score_out"), os.path.join(folder, "score_ckpt")
    ss.score_stream(spark, f"{source}/*", schema, FEATURES, list(CUSTOMER_SPEC.categorical), trained.unit_path,
                    out, ckpt, ss.StreamSettings(max_files_per_trigger=2))
    scores = ss.read_output(spark, out, "scores", ss.SCORE_COLUMNS)
    assert scores.groupBy("request_id", "position").count().where("count > 1").count() == 0

    unit = load_unit(trained.unit_path)
    requests = spark.read.parquet(f"{tables_dir('sf0.01')}/score_requests.parquet")
    checked_requests = ss.vocabulary_check(check_requests(requests.dropDuplicates(["request_id"]), FEATURES), unit,
                                 list(CUSTOMER_SPEC.categorical))
    expected = add_scores(unit.transform(explode_records(checked_requests, FEATURES, ["request_id"])),
                          ["request_id", "position"]).select(*scores.columns)
    assert _rows(scores) == _rows(expected)
    rejects = ss.read_output(spark, out, "rejects", ss.REJECT_COLUMNS)
    decoded_ids = {r["request_id"] for r in decode_requests(requests, FEATURES).select("request_id").distinct().collect()}
    unseen = {r["request_id"] for r in rejects.where("reason = 'unseen'").collect()}
    assert unseen <= decoded_ids
    assert rejects.count() + scores.select("request_id").distinct().count() == requests.select("request_id").distinct().count()

    monitor_out, monitor_ckpt = os.path.join(folder, "mon_out"), os.path.join(folder, "mon_ckpt")
    ss.monitor_stream(spark, f"{source}/*", schema, FEATURES, list(CUSTOMER_SPEC.categorical), trained.unit_path,
                      monitor_out, monitor_ckpt, ss.StreamSettings(max_files_per_trigger=1))
    totals = ss.monitor_totals(ss.read_output(spark, monitor_out, "monitor", ss.MONITOR_PARTS))
    agg = totals.agg(F.sum("requests"), F.sum("scored_records"), F.sum("rejected_requests")).first()
    assert agg[0] == requests.select("request_id").distinct().count()
    assert agg[1] == scores.count() and agg[2] == rejects.count()

    # Row by row, from the scores and rejects of the other stream.
    sums, want = {}, {}
    for r in scores.collect():
        n, p, leavers = sums.get(r["request_id"], (0, 0.0, 0))
        sums[r["request_id"]] = (n + 1, p + r["probability"], leavers + int(r["prediction"]))
    rejected = {r["request_id"] for r in rejects.collect()}
    seconds = F.unix_seconds("sent_at").alias("sent")
    for r in requests.select("request_id", "channel", seconds).distinct().collect():
        n, p, leavers = sums.get(r["request_id"], (0, 0.0, 0))
        old = want.get((r["sent"] // 3600, r["channel"]), (0, 0, 0, 0.0, 0))
        new = (1, n, int(r["request_id"] in rejected), p, leavers)
        want[r["sent"] // 3600, r["channel"]] = tuple(a + b for a, b in zip(old, new))
    columns = ("requests", "scored_records", "rejected_requests", "predicted_leavers", "mean_probability")
    rows = totals.select(F.unix_seconds("window_start").alias("start"), "channel", *columns).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert r["start"] % 3600 == 0
        count, n, bad, p, leavers = want[r["start"] // 3600, r["channel"]]
        assert tuple(r)[2:6] == (count, n, bad, leavers)
        assert r["mean_probability"] == (pytest.approx(p / n) if n else None)


def test_files_out_of_order_lose_no_request(spark, stream_dirs, tmp_path):
    source = tmp_path / "late"
    source.mkdir()
    requests = spark.createDataFrame(
        [(1, "2026-03-02 09:00:00"), (2, "2026-03-02 10:00:00"), (3, "2026-03-01 00:00:00"), (1, "2026-03-02 09:00:00")],
        "request_id long, received_at string",
    ).selectExpr("request_id", "cast(received_at as timestamp) sent_at", "cast(received_at as timestamp) received_at",
                 "'web' channel", "'no json' payload")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for ids in ([1, 2], [3], [1]):  # a day late, then a resent copy
        requests.where(requests.request_id.isin(ids)).coalesce(1).write.mode("append").parquet(str(source))
        ss.decode_stream(spark, str(source), requests.schema, FEATURES, out, ckpt)
    rejects = ss.read_output(spark, out, "rejects", ss.REJECT_COLUMNS)
    assert sorted(r["request_id"] for r in rejects.collect()) == [1, 2, 3]
