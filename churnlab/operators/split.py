"""Repeatable holdout and fold assignment from a hash of the record key.

A seeded ``randomSplit`` changes with partitioning; a hash of the key does not.
Rows are assigned without any shuffle: the bucket is a per-row expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.columns import hash_bucket

HOLDOUT_SALT = "split:"
FOLD_SALT = "fold:"


def with_side(df: DataFrame, key: str, holdout_percent: int = 10, salt: str = HOLDOUT_SALT) -> DataFrame:
    """Add ``bucket`` and ``side`` ('train' or 'holdout'); about ``holdout_percent``% are held out."""
    bucket = hash_bucket(key, salt)
    return df.withColumn("bucket", bucket).withColumn(
        "side",
        F.when(F.col("bucket") % 100 >= 100 - holdout_percent, F.lit("holdout")).otherwise(F.lit("train")),
    )


def with_fold(df: DataFrame, key: str, folds: int = 3, salt: str = FOLD_SALT) -> DataFrame:
    """Add ``fold`` in 0..folds-1 from a second, differently salted hash of the key."""
    return df.withColumn("fold", (hash_bucket(key, salt) % folds).cast("int"))


def holdout_split(df: DataFrame, key: str, holdout_percent: int = 10) -> DataFrame:
    """One row per distinct key: (key, bucket, side)."""
    return with_side(df.select(key).distinct(), key, holdout_percent).select(key, "bucket", "side")


def fold_assignment(df: DataFrame, key: str, folds: int = 3, holdout_percent: int = 10) -> DataFrame:
    """One row per distinct key on the train side: (key, fold)."""
    keys = with_side(df.select(key).distinct(), key, holdout_percent)
    return with_fold(keys.where(F.col("side") == "train"), key, folds).select(key, "fold")
