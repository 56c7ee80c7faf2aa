"""Check a served model against what became of the customers it scored.

Scoring requests and outcomes are two streams that arrive in any order.  They meet in the state of
one streaming aggregation, keyed by the scored record: its margin on the one side, its latest outcome
on the other.  Copies leave that state as it is, and a corrected outcome replaces the earlier one.

Each batch gives the records that changed.  They are written under the day their request was sent,
and the figures of just these days are made anew.  State and outputs go by the stream's checkpoint, so
a batch that is replayed after a stop replaces its own files.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions.columns import utc_day
from churnlab.operators.boosting import add_scores, probability_of
from churnlab.operators.evaluation import auc_by_group
from churnlab.sources.requests import check_requests, explode_records
from churnlab.sources.tables import path_exists, write_parts
from churnlab.streaming.scoring_stream import StreamSettings, request_stream, run_batches, vocabulary_check

#: Keeps the state on the executors' disks instead of in their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
RECORDS = "request_id bigint, position bigint, margin double, label int, day date, batch_id bigint"
DAILY = "scored_records bigint, labelled_records bigint, leavers bigint, mean_probability double, auc double, day date"


def scored_records(requests: DataFrame, features: list[tuple[str, str]], categorical: list[str], unit: PipelineModel,
                   settings: StreamSettings = StreamSettings()) -> DataFrame:
    """(request_id, position, day, margin) of every record that the unit can score; ``day`` is the UTC day of sending."""
    checked = vocabulary_check(check_requests(requests, features), unit, categorical)
    records = explode_records(checked, features, [settings.key, settings.sent])
    scores = add_scores(unit.transform(records), [settings.key, "position", settings.sent])
    return scores.select(F.col(settings.key).alias("request_id"), F.col("position").cast("long"), utc_day(settings.sent).alias("day"), "margin")


def daily_evaluation(records: DataFrame) -> DataFrame:
    """Counts, mean probability and AUC per day, from one row per scored record (day, margin, label)."""
    labelled = F.col("label").isin(0, 1)
    counts = records.groupBy("day").agg(
        F.count(F.lit(1)).alias("scored_records"), F.count_if(labelled).alias("labelled_records"),
        F.count_if(F.col("label") == 1).alias("leavers"),
        F.avg(F.when(labelled, probability_of(F.col("margin")))).alias("mean_probability"))
    return counts.join(auc_by_group(records, "margin", "label", ["day"]).select("day", "auc"), "day", "left").select(
        "day", "scored_records", "labelled_records", "leavers", "mean_probability", "auc")


def current_records(spark: SparkSession, out_dir: str, days: list | None = None, batch_id: int | None = None) -> DataFrame:
    """Each scored record as the last batch that changed it left it, of all days or of ``days`` only."""
    path = f"{out_dir}/records"
    folders = [path] if days is None else [f"{path}/day={d}" for d in days]
    folders = [folder for folder in folders if path_exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], RECORDS).drop("batch_id")
    written = spark.read.schema(RECORDS).option("basePath", path).parquet(*folders)
    if batch_id is not None:
        written = written.where(F.col("batch_id") <= batch_id)
    last = F.max_by(F.struct("margin", "label"), "batch_id").alias("last")
    return written.groupBy("request_id", "position", "day").agg(last).select("request_id", "position", "day", "last.*")


def outcome_stream(spark: SparkSession, requests: tuple[str, T.StructType], outcomes: tuple[str, T.StructType],
                   features: list[tuple[str, str]], categorical: list[str], unit_path: str, out_dir: str, checkpoint: str,
                   settings: StreamSettings = StreamSettings()) -> None:
    """Keep ``records`` and ``daily`` below ``out_dir`` up to date with both streams.

    ``requests`` and ``outcomes`` are (source, schema) of Parquet files that arrive; outcomes have
    request_id, position, observed_at and Exited.  Outcomes without a scored record count nowhere, and
    a record whose latest outcome is neither 0 nor 1 has no label.
    """
    unit = PipelineModel.load(unit_path)
    scores = scored_records(request_stream(spark, *requests, settings), features, categorical, unit, settings)
    known = request_stream(spark, *outcomes, settings).select(
        "request_id", F.col("position").cast("long"), "observed_at", F.col("Exited").cast("int").alias("label"))
    state = scores.unionByName(known, allowMissingColumns=True).groupBy("request_id", "position").agg(
        F.max("day").alias("day"), F.max("margin").alias("margin"), F.max_by("label", "observed_at").alias("label"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed = changed.where("day is not null").withColumn("batch_id", F.lit(batch_id)).persist()
        if days := [row["day"] for row in changed.select("day").distinct().collect()]:
            write_parts(changed, f"{out_dir}/records", ["day", "batch_id"])
            records = current_records(changed.sparkSession, out_dir, days, batch_id)
            write_parts(daily_evaluation(records), f"{out_dir}/daily", ["day"])
        changed.unpersist()

    configured = spark.conf.get(STATE_STORE_SETTING, None)
    spark.conf.set(STATE_STORE_SETTING, configured or STATE_STORE)
    try:
        run_batches(state, handle, checkpoint, "update")
    finally:
        if configured is None:
            spark.conf.unset(STATE_STORE_SETTING)


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """The figures of all days so far."""
    path = f"{out_dir}/daily"
    found = spark.read.schema(DAILY).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], DAILY)
    return found.select("day", "scored_records", "labelled_records", "leavers", "mean_probability", "auc")
