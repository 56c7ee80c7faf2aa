"""How long scoring requests take to arrive, as exact quantiles per hour and channel.

Every batch writes how many of its requests had which delay.  Such counts add up, so the
quantiles are those of all requests, whatever the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.operators.quantiles import quantiles_of_counts
from churnlab.streaming.scoring_stream import StreamSettings, new_requests, request_stream, run_batches, write_batch

DELAY_COUNTS = "window_start timestamp, channel string, delay_us bigint, requests bigint"
PERCENTS = (50, 95, 99)


def delay_counts(requests: DataFrame, settings: StreamSettings = StreamSettings()) -> DataFrame:
    """Requests per hour (UTC) of sending, channel and delay in microseconds.

    The delay is null for a request that a client's clock dates after its arrival.
    """
    delay = F.unix_micros(settings.arrival) - F.unix_micros(settings.sent)
    return requests.groupBy(
        F.window(settings.sent, "1 hour")["start"].alias("window_start"), F.col(settings.channel).alias("channel"),
        F.when(delay >= 0, delay).alias("delay_us"),
    ).agg(F.count(F.lit(1)).alias("requests"))


def latency_stream(spark: SparkSession, source: str, schema: T.StructType, out_dir: str, checkpoint: str,
                   settings: StreamSettings = StreamSettings()) -> None:
    """Count the delays of requests as they arrive into the ``delays`` output; resent copies count once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        columns = batch.select(settings.key, settings.arrival, settings.sent, settings.channel)
        with new_requests(columns, batch_id, out_dir, settings) as requests:
            write_batch(delay_counts(requests, settings), out_dir, "delays", batch_id)

    run_batches(request_stream(spark, source, schema, settings), handle, checkpoint)


def latency_quantiles(counts: DataFrame, percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """Requests, skewed requests and delay quantiles in seconds per hour and channel.

    The p-percent value is the smallest delay that at least p percent of the requests do not exceed.
    It is looked for first among whole seconds, then among the delays of that second only, so no
    task sorts all delays of a busy hour.
    """
    group = ["window_start", "channel"]
    totals = counts.groupBy(*group).agg(
        F.sum("requests").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("delay_us").isNull(), F.col("requests"))), F.lit(0)).alias("skewed_requests"),
        F.max("delay_us").alias("longest"),
    )
    delays = counts.where("delay_us is not null").groupBy(*group, F.col("delay_us").alias("value")).agg(F.sum("requests").alias("n"))
    found = quantiles_of_counts(delays.withColumn("bucket", F.floor(F.col("value") / 1_000_000)), group, percents)
    values = found.groupBy(*group).agg(
        *[(F.min(F.when(F.col("percent") == p, F.col("value"))) / 1_000_000).alias(f"p{p}_seconds") for p in percents])
    same = (F.col("t.window_start") == F.col("v.window_start")) & F.col("t.channel").eqNullSafe(F.col("v.channel"))
    return totals.alias("t").join(values.alias("v"), same, "left").select(
        "t.window_start", "t.channel", "requests", "skewed_requests", *[f"p{p}_seconds" for p in percents],
        (F.col("longest") / 1_000_000).alias("max_seconds"))
