"""Labelled training rows for text classifiers: a repeatable sample of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents a classifier is fitted on at most; scoring always covers every document.
SAMPLE_ROWS = 12_000
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept out of training, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, text and label (0.0 or 1.0) of up to ``rows`` labelled documents outside the held-out fold.

    The sample is the ids of smallest hash, so it is the same on every run and spread over all
    of ``labels``.  Null ids and labels are left out; an id with several labels counts once.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
