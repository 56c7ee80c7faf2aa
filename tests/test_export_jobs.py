"""Exports in files and in a table of lines give the same rows, quarantine and models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from churnlab.plans import export_jobs
from churnlab.plans.jobs import load_unit
from churnlab.sources.csv_export import csv_file_lines, ingest, split_fields, with_headers
from churnlab.sources.tables import read_table
from churnlab.spec import CUSTOMER_COLUMNS
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def lines(spark):
    return read_table(spark, tables_dir("sf0.001"), "customer_csv")


@pytest.fixture(scope="module")
def export(lines, tmp_path_factory):
    """The lines as files, one of them with a byte-order mark and one without an end of line."""
    folder = tmp_path_factory.mktemp("export")
    files: dict[str, list] = {}
    for row in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(row["file_name"], []).append(row["line"])
    for i, (name, text) in enumerate(files.items()):
        mark, end = ("﻿" if i == 0 else ""), ("" if i == 1 else "\n")
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes((mark + "\n".join(text) + end).encode())
    return str(folder)


def _rows(table):
    """Rows as text, with files named by the end of their path."""
    named = table.withColumn("file_name", F.element_at(F.split("file_name", "/"), -1))
    return sorted(map(str, named.collect()))


def test_files_read_like_the_table_of_lines(spark, lines, export):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # several splits for each file
    try:
        found = csv_file_lines(spark, export)
        assert found.rdd.getNumPartitions() > found.select("file_name").distinct().count()
        assert _rows(found) == _rows(lines)
        assert _rows(csv_file_lines(spark, export, broadcast_bytes=0)) == _rows(lines)
        for of_files, of_table in zip(ingest(found, CUSTOMER_COLUMNS), ingest(lines, CUSTOMER_COLUMNS)):
            assert _rows(of_files) == _rows(of_table) != []
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_headers_reach_every_line_without_a_broadcast(lines):
    split = split_fields(lines)
    joined = with_headers(split, broadcast_bytes=0, stretch_lines=100)
    assert "BroadcastHashJoin" in with_headers(split)._jdf.queryExecution().executedPlan().toString()
    assert _rows(joined) == _rows(with_headers(split))


def test_damaged_lines_never_reach_the_model(spark, lines, export, tmp_path):
    from_files = export_jobs.train_from_csv(spark, export, str(tmp_path / "files")).first()
    from_table = export_jobs.train_from_lines(spark, lines, str(tmp_path / "table")).first()
    assert from_files.asDict() | {"run_id": ""} == from_table.asDict() | {"run_id": ""}
    assert from_table["parsed_rows"] == sum(from_table[c] for c in ("rejected_rows", "train_rows", "holdout_rows"))
    written = spark.read.parquet(str(tmp_path / "files" / "lines")).where("rejected = 'true'")
    assert written.count() == from_files["quarantined_lines"] > 0
    assert written.where("line is null or reason is null or line_no < 2").isEmpty()
