"""Decode, score and monitor scoring requests as they arrive.

Every job has the same shape:

    file stream -> foreachBatch: drop resent copies, decode, write

Resent requests are exact copies (same id and arrival time).  Each batch records the
ids it took by the day they arrived, and later batches leave those out.  They read only
the days that their own requests arrived on, so this does not grow with the stream's age.
Requests are never dropped for arriving late or out of order.

Each micro-batch writes its outputs to folders named after the batch id, in
overwrite mode.  The file source logs its offsets before a batch runs, so after
a stop the restarted query replays exactly the unfinished batch into the same
folders: nothing is written twice and nothing is lost.  The monitor writes
additive partial counts per batch and sums them when read, so its result does
not depend on where batches start and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.operators.boosting import add_scores
from churnlab.operators.encoding import vocabulary_of
from churnlab.sources.requests import explode_records, check_requests, only_rejected
from churnlab.sources.tables import path_exists


@dataclass(frozen=True)
class StreamSettings:
    key: str = "request_id"
    arrival: str = "received_at"
    sent: str = "sent_at"
    channel: str = "channel"
    max_files_per_trigger: int = 64


def request_stream(spark: SparkSession, source: str, schema: T.StructType, settings: StreamSettings) -> DataFrame:
    """Requests read from Parquet files arriving under ``source``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", settings.max_files_per_trigger).parquet(source)


def write_batch(df: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    """Write one batch's part of an output; a replayed batch replaces it."""
    df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")


@contextmanager
def new_requests(batch: DataFrame, batch_id: int, out_dir: str, settings: StreamSettings) -> Iterator[DataFrame]:
    """The batch's requests that no earlier batch took, each once; records them under ``taken``.

    The batch is read once and kept until the block ends.  Only earlier batches count, so a
    batch that is replayed after a stop gives the same rows.
    """
    spark, key, path = batch.sparkSession, settings.key, f"{out_dir}/taken"
    day = F.floor(F.unix_seconds(settings.arrival) / 86400).cast("int")
    fresh = batch.dropDuplicates([key]).withColumn("arrival_day", day).persist()
    try:
        days = [f"{path}/arrival_day={r[0]}" for r in fresh.select("arrival_day").distinct().collect()]
        if known := [folder for folder in days if path_exists(spark, folder)]:
            schema = T.StructType([batch.schema[key]]).add("arrival_day", T.IntegerType()).add("batch_id", T.LongType())
            taken = spark.read.schema(schema).option("basePath", path).parquet(*known).where(F.col("batch_id") < batch_id)
            new = fresh.join(taken, [key, "arrival_day"], "left_anti")
        else:
            new = fresh
        # A replayed batch takes the same requests, so it replaces just its own folders.
        new.select(key, "arrival_day", F.lit(batch_id).alias("batch_id")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("arrival_day", "batch_id").parquet(path)
        yield new.select(*batch.columns)
    finally:
        fresh.unpersist()


def read_output(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """All batches of one output folder (empty with ``schema`` if nothing was written)."""
    path = f"{out_dir}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).drop("batch_id")


def run_batches(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Handle all batches that are there now, going on where the checkpoint ends."""
    query = (
        stream.writeStream.outputMode(mode).foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def vocabulary_check(checked_requests: DataFrame, unit: PipelineModel, categorical: list[str]) -> DataFrame:
    """Set reason ``unseen`` on decoded requests holding a category the unit never saw."""
    vocabulary = vocabulary_of(unit)
    unseen = F.lit(False)
    for c in categorical:
        labels = vocabulary.labels(c)
        unseen = unseen | ~F.forall(F.col(f"_typed_{c}"), lambda x: x.isin(labels))
    return checked_requests.withColumn(
        "reason", F.when(F.col("reason").isNull() & unseen, F.lit("unseen")).otherwise(F.col("reason"))
    )


RECORD_COLUMNS = (
    "request_id bigint, position int, CreditScore int, Geography string, Gender string, Age double, Tenure int, "
    "Balance double, NumOfProducts int, HasCrCard double, IsActiveMember double, EstimatedSalary double"
)
REJECT_COLUMNS = "request_id bigint, channel string, reason string"
SCORE_COLUMNS = "request_id bigint, position int, probability double, prediction double"
MONITOR_PARTS = (
    "window_start timestamp, channel string, requests bigint, scored_records bigint, rejected_requests bigint, "
    "probability_sum double, predicted_leavers bigint"
)


def decode_stream(spark: SparkSession, source: str, schema: T.StructType, features: list[tuple[str, str]],
                  out_dir: str, checkpoint: str, settings: StreamSettings = StreamSettings()) -> None:
    """Decode requests into ``records`` and ``rejects`` outputs below ``out_dir``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with new_requests(batch, batch_id, out_dir, settings) as requests:
            checked_requests = check_requests(requests, features).persist()
            write_batch(explode_records(checked_requests, features, [settings.key]), out_dir, "records", batch_id)
            write_batch(only_rejected(checked_requests, [settings.key, settings.channel]), out_dir, "rejects", batch_id)
            checked_requests.unpersist()

    run_batches(request_stream(spark, source, schema, settings), handle, checkpoint)


def score_stream(spark: SparkSession, source: str, schema: T.StructType, features: list[tuple[str, str]],
                 categorical: list[str], unit_path: str, out_dir: str, checkpoint: str,
                 settings: StreamSettings = StreamSettings()) -> None:
    """Score requests into ``scores`` (one row per record) and ``rejects`` (one per request)."""
    unit = PipelineModel.load(unit_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with new_requests(batch, batch_id, out_dir, settings) as requests:
            checked_requests = vocabulary_check(check_requests(requests, features), unit, categorical).persist()
            scores = add_scores(unit.transform(explode_records(checked_requests, features, [settings.key])),
                                [settings.key, "position"]).select(settings.key, "position", "probability", "prediction")
            write_batch(scores, out_dir, "scores", batch_id)
            write_batch(only_rejected(checked_requests, [settings.key, settings.channel]), out_dir, "rejects", batch_id)
            checked_requests.unpersist()

    run_batches(request_stream(spark, source, schema, settings), handle, checkpoint)


def monitor_stream(spark: SparkSession, source: str, schema: T.StructType, features: list[tuple[str, str]],
                   categorical: list[str], unit_path: str, out_dir: str, checkpoint: str,
                   settings: StreamSettings = StreamSettings()) -> None:
    """Hourly (send time) partial counts per channel into the ``monitor`` output."""
    unit = PipelineModel.load(unit_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with new_requests(batch, batch_id, out_dir, settings) as taken:
            checked_requests = vocabulary_check(check_requests(taken, features), unit, categorical).persist()
            # window() aligns to the epoch, so hours are UTC hours whatever the session time zone.
            hour = F.window(F.col(settings.sent), "1 hour")["start"].alias("window_start")
            requests = checked_requests.select(settings.key, settings.channel, hour, "reason")
            scores = add_scores(unit.transform(explode_records(checked_requests, features, [settings.key])), [settings.key])
            per_request = scores.groupBy(settings.key).agg(
                F.count(F.lit(1)).alias("n"), F.sum("probability").alias("p"),
                F.count_if(F.col("prediction") == 1.0).alias("leavers"),
            )
            joined = requests.join(per_request, settings.key, "left")
            parts = joined.groupBy("window_start", settings.channel).agg(
                F.count(F.lit(1)).alias("requests"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("scored_records"),
                F.count_if(F.col("reason").isNotNull()).cast("long").alias("rejected_requests"),
                F.sum("p").alias("probability_sum"),
                F.coalesce(F.sum("leavers"), F.lit(0)).cast("long").alias("predicted_leavers"),
            )
            write_batch(parts, out_dir, "monitor", batch_id)
            checked_requests.unpersist()

    run_batches(request_stream(spark, source, schema, settings), handle, checkpoint)


def monitor_totals(parts: DataFrame, channel: str = "channel") -> DataFrame:
    """Sum the per-batch partial counts into one row per hour and channel."""
    totals = parts.groupBy("window_start", channel).agg(
        F.sum("requests").cast("long").alias("requests"),
        F.sum("scored_records").cast("long").alias("scored_records"),
        F.sum("rejected_requests").cast("long").alias("rejected_requests"),
        F.sum("probability_sum").alias("probability_sum"),
        F.sum("predicted_leavers").cast("long").alias("predicted_leavers"),
    )
    return totals.select(
        "window_start", channel, "requests", "scored_records", "rejected_requests",
        F.when(F.col("scored_records") > 0, F.col("probability_sum") / F.col("scored_records")).alias(
            "mean_probability"),
        "predicted_leavers",
    )
