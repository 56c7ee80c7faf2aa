"""Jobs that watch the scoring service: how good its scores were and how long requests took."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.plans.jobs import train_job
from churnlab.sources.tables import new_run_folder, read_table, stream_source
from churnlab.spec import CUSTOMER_SPEC, feature_types
from churnlab.streaming.latency_stream import DELAY_COUNTS, latency_quantiles, latency_stream
from churnlab.streaming.outcome_stream import outcome_stream, read_daily
from churnlab.streaming.scoring_stream import read_output


def outcome_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily AUC of the served model over scored records whose customers' outcomes are known."""
    out = new_run_folder(spark, "outcome_evaluation")
    customers = read_table(spark, tables_dir, "bank_customers")
    unit = train_job(spark, customers, CUSTOMER_SPEC, f"{out}/train", f"{out}/runs").unit_path
    sources = [stream_source(spark, tables_dir, name) for name in ("score_requests", "request_outcomes")]
    outcome_stream(spark, *sources, feature_types(CUSTOMER_SPEC), list(CUSTOMER_SPEC.categorical), unit, f"{out}/out", f"{out}/checkpoint")
    return read_daily(spark, f"{out}/out")


def request_latency_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly quantiles of the delay between sending and receiving a request, per channel."""
    out = new_run_folder(spark, "request_latency")
    latency_stream(spark, *stream_source(spark, tables_dir, "score_requests"), f"{out}/out", f"{out}/checkpoint")
    return latency_quantiles(read_output(spark, f"{out}/out", "delays", DELAY_COUNTS))
