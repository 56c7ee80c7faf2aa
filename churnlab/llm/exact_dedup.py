"""Exact duplicates of texts, safe for groups of any size.

1. Equal texts with the same salt are combined, first within each task, then across tasks.
2. The few salt winners of each text are combined into one global winner.
3. Every document takes its group's result from the winner of its own digest and salt.

Grouping compares the digest and then the whole text, so texts only share a group when they
are identical.  A text's documents are spread over ``SALTS`` keys in every join, so a text
held by a third of all documents loads no task more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 256


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The duplicate group of each row of ``docs`` (doc_id, text).

    Returns doc_id, keep_id (largest doc_id of the equal texts), group_size, kept and text_sha256.
     Null text equals empty text.  Rows that repeat a doc_id and its text all count
    in group_size, and one of them at most is kept.  A null doc_id never wins over another; a
    group of null doc_ids alone has a null keep_id and keeps one row.  Other columns are ignored;
    an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
        text.alias("text"),
    )
    salted = rows.groupBy("text_sha256", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    same_text = Window.partitionBy("text_sha256", "text")
    winners = salted.select(
        "text_sha256",
        "salt",
        F.max("keep_id").over(same_text).alias("keep_id"),
        F.sum("group_size").over(same_text).alias("group_size"),
    )
    repeats = Window.partitionBy("text_sha256", "salt", "doc_id").orderBy("doc_id")
    return (
        rows.drop("text")
        .join(winners, ["text_sha256", "salt"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    kept = exact_duplicates(docs, salts).where("kept").select(F.struct("doc_id", "text_sha256").alias("kept_key"))
    rows = docs.select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")).alias("key"),
        F.struct(*docs.columns).alias("row"),
    )
    # Of rows that repeat both id and text, one stays.
    order = Window.partitionBy("key").orderBy("key")
    first = rows.join(kept, F.col("key") == F.col("kept_key"), "left_semi").withColumn("n", F.row_number().over(order))
    return first.where("n = 1").select("row.*")
