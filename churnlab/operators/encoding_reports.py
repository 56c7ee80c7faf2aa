"""Encoding as tables: codes, one-hot arrays and assembled vectors per row."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.columns import first_failure
from churnlab.operators.encoding import Vocabulary, as_arrays, build_encoder, category_counts, fit_vocabulary
from churnlab.sources.tables import BROADCAST_BYTES, ensure_checkpoint_dir, written_once
from churnlab.spec import FeatureSpec


def index_codes(df: DataFrame, spec: FeatureSpec, vocabulary: Vocabulary) -> DataFrame:
    """Add each category's code as a double; a null category gets a null code."""
    out = df
    for c in spec.categorical:
        indexer = StringIndexerModel.from_labels(
            vocabulary.labels(c), inputCol=c, outputCol=spec.code_col(c), handleInvalid="keep"
        )
        out = indexer.transform(out)
        out = out.withColumn(spec.code_col(c), F.when(F.col(c).isNotNull(), F.col(spec.code_col(c))))
    return out


def category_codes(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """(column_name, category, code) of each distinct value but null, as ``fit_vocabulary`` codes them.

    Codes are places in a sort that is spread over the cluster, so there may be as many values as
    there are rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = [F.desc("row_count"), F.asc("category")]
    counts = category_counts(df, columns).repartitionByRange("column_name", *order)
    # Written, so that a lost executor does not cut the sort differently.
    counts = counts.withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = counts.groupBy("column_name", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("column_name").orderBy("part")) - F.col("n")
    # One row for each column and partition.
    starts = F.broadcast(sizes.select("column_name", "part", before.alias("start")))
    place = F.row_number().over(Window.partitionBy("column_name", "part").orderBy(*order)) - 1
    placed = counts.withColumn("place", place).join(starts, ["column_name", "part"])
    return placed.select("column_name", "category", (F.col("start") + F.col("place")).cast("double").alias("code"))


def with_category_codes(df: DataFrame, spec: FeatureSpec, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add each category's code as ``index_codes`` does, fitted on the rows themselves, without collecting the categories."""
    codes, size = written_once(category_codes(df, spec.categorical))
    out = df
    for c in spec.categorical:
        own = codes.where(F.col("column_name") == c).select(F.col("category").alias("_category"), F.col("code").alias(spec.code_col(c)))
        own = F.broadcast(own) if size <= broadcast_bytes else own
        out = out.join(own, F.col(c).cast("string") == F.col("_category"), "left").drop("_category")
    return out


def onehot_arrays(df: DataFrame, spec: FeatureSpec, vocabulary: Vocabulary) -> DataFrame:
    """Add each category's k-1 slot indicator array from its code; null stays null.

    Code c < k-1 sets slot c; the last category (code k-1) is all zeros.  This is
    the dense form of what ``OneHotEncoder(dropLast=True)`` produces.
    """
    out = df
    for c in spec.categorical:
        slots = vocabulary.block_size(c)
        code = F.col(spec.code_col(c))
        if slots == 0:
            block = F.array().cast("array<double>")
        else:
            block = F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda i: (i.cast("double") == code).cast("double"))
        out = out.withColumn(spec.onehot_col(c), F.when(code.isNotNull(), block))
    return out


def valid_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows whose features are all non-null and not NaN."""
    _, reason = first_failure(df, spec.features)
    return df.where(reason.isNull())


def encode_valid(df: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """Fit encoders on the rows with valid features and encode them (vectors as arrays)."""
    rows = valid_features(df, spec)
    vocabulary = fit_vocabulary(rows, list(spec.categorical))
    encoder = build_encoder(rows, spec, vocabulary)
    return as_arrays(encoder.transform(rows), spec, keep)
