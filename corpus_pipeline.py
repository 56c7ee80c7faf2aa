"""Turn a folder of documents into packed training sequences.

Toxic documents go, then exact copies, then near copies; personal data is replaced by its kind;
what is left is packed.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.exact_dedup import drop_exact_duplicates
from churnlab.llm.ngram_join import near_duplicates
from churnlab.llm.packing import pack_documents
from churnlab.llm.personal_data import fit_entity_field, redact_personal_data
from churnlab.llm.toxicity import drop_toxic, fit_toxicity
from churnlab.llm.word_tokenizer import default_tokenizer_path
from churnlab.sources.tables import new_run_folder, read_table, write_parquet


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the folder's labels calls toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels"), "toxic"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the largest doc_id of those with equal text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    copies = near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = redact_personal_data(docs, fit_entity_field(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return pack_documents(docs, default_tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; their tables go to a fresh shared folder."""
    folder, docs = new_run_folder(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_parquet(stage(spark, docs, tables_dir), f"{folder}/{name}"))
    return docs
