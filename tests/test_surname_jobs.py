"""Rates of surnames against a plain computation; no row's rate may depend on its own fold's labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlab.operators.rate_encoding import fit_rates, with_rate
from churnlab.operators.split import with_fold
from churnlab.plans.surname_jobs import surname_encoding_job
from churnlab.plans.training import prepare
from churnlab.sources.tables import read_table, shared_folder
from churnlab.spec import CUSTOMER_SPEC
from tests.conftest import tables_dir


def _rate(sources, surname):
    if not sources:
        return None
    share = sum(y for _, y in sources) / len(sources)
    own = [y for s, y in sources if s == surname]
    return (sum(own) + 20 * share) / (len(own) + 20)


def test_rates_equal_a_plain_computation(spark):
    folder = tables_dir("sf0.001")
    found = {(r["side"], r["id"]): r["surname_rate"] for r in surname_encoding_job(spark, folder).collect()}
    rows = prepare(read_table(spark, folder, "bank_customers"), CUSTOMER_SPEC, also=("Surname",)).labelled.where("reject_reason is null")
    train = with_fold(rows.where("side = 'train'"), "id").select("id", "Surname", "Churned", "fold").collect()
    every = [(r["Surname"], r["Churned"]) for r in train]
    apart = {f: [(r["Surname"], r["Churned"]) for r in train if r["fold"] != f] for f in {r["fold"] for r in train}}
    want = {("train", r["id"]): _rate(apart[r["fold"]], r["Surname"]) for r in train[:300]}
    others = {"holdout": rows.where("side = 'holdout'"), "pending": read_table(spark, folder, "pending_customers")}
    for side, table in others.items():
        want |= {(side, r["id"]): _rate(every, r["Surname"]) for r in table.select("id", "Surname").collect()}
    assert len(found) == len({r["id"] for r in train}) + sum(side != "train" for side, _ in want)
    for key, rate in want.items():
        assert found[key] == pytest.approx(rate, abs=1e-12)
    runs = spark.read.parquet(f"{shared_folder(spark)}/surname_encoding-*/runs").collect()
    assert {r["experiment"] for r in runs} == {"with_surnames", "without_surnames"}


def test_own_labels_and_joins_without_broadcast(spark):
    rows = [("a", 1, 0), ("a", 0, 1), ("a", 1, 2), (None, 1, 0), (None, 0, 1), ("", 0, 2), ("once", 1, 1)]
    train = spark.createDataFrame(rows, "name string, y int, fold int")

    def rates(table, limit):
        return sorted(map(str, with_rate(train.drop("y"), fit_rates(table, "name", "y", "fold"), "name", "fold", "rate", limit).where("fold = 1").collect()))

    other_labels = train.withColumn("y", F.when(F.col("fold") == 1, 1 - F.col("y")).otherwise(F.col("y")))
    assert rates(train, 0) == rates(train, 1 << 20) == rates(other_labels, 1 << 20)
    nothing = fit_rates(train.where("fold > 5"), "name", "y", "fold")
    assert {r["rate"] for r in with_rate(train, nothing, "name", None, "rate").collect()} == {None}
