"""Encoded tables survive a Parquet round trip; write modes guard existing folders."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array

from churnlab.operators.encoding import slot_names_from_metadata
from churnlab.plans.jobs import encoded_holdout_table
from churnlab.plans.training import prepare
from churnlab.sources.tables import write_parquet
from churnlab.spec import CUSTOMER_SPEC
from tests.conftest import tables_dir


def test_encoded_holdout_roundtrip(spark, scratch_dir):
    bank = spark.read.parquet(f"{tables_dir('sf0.001')}/bank_customers.parquet")
    table = encoded_holdout_table(prepare(bank, CUSTOMER_SPEC))
    path = os.path.join(scratch_dir, "holdout")
    write_parquet(table, path)
    back = spark.read.parquet(path)
    assert slot_names_from_metadata(back) == slot_names_from_metadata(table)
    before = sorted((r["id"], tuple(r["f"]), r["churned"]) for r in table.select(
        "id", vector_to_array("features").alias("f"), "churned").collect())
    after = sorted((r["id"], tuple(r["f"]), r["churned"]) for r in back.select(
        "id", vector_to_array("features").alias("f"), "churned").collect())
    assert before == after
    with pytest.raises(AnalysisException):
        write_parquet(table, path)
    write_parquet(table, path, "append")
    assert spark.read.parquet(path).count() == 2 * len(before)
    write_parquet(table, path, "overwrite")
    assert spark.read.parquet(path).count() == len(before)
    with pytest.raises(ValueError):
        write_parquet(table, path, "sometimes")
