"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import pytest

TABLES = (
    "bank_customers",
    "pending_customers",
    "score_requests",
    "customer_csv",
    "model_runs",
    "customer",
    "orders",
    "documents",
    "labels",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="churnlab-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("churnlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="churnlab-out-")


def duck_connection(scale: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = tables_dir(scale)
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_connection("sf0.01")


def normalise(value, places: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        r = round(value, places)
        return 0.0 if r == 0 else r
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, places)) for k, v in value.items()))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if hasattr(value, "asDict"):
        return normalise(tuple(value), places)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def rows_of_spark(df, places: int = 6):
    return sorted((tuple(normalise(v, places) for v in r) for r in df.collect()), key=sort_key)


def rows_of_duck(con, sql: str, places: int = 6):
    return sorted((tuple(normalise(v, places) for v in r) for r in con.execute(sql).fetchall()), key=sort_key)


def assert_same_rows(df, con, sql: str, places: int = 6):
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, places)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
