"""Jobs on customer tables: spellings against a plain computation, and figures that must add up."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.__main__ import resolve
from churnlab.operators.evaluation import compare_aucs
from churnlab.operators.spellings import canonical_spellings, with_canonical
from churnlab.plans import catalog, export_jobs
from churnlab.plans.training import prepare
from churnlab.spec import CUSTOMER_SPEC


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_names_on_the_command_line():
    assert resolve("top_runs") is catalog.top_runs_report
    assert resolve("holdout_split") is catalog.holdout_split_report
    assert resolve("csv_train_job") is export_jobs.csv_train_job
    with pytest.raises(SystemExit):
        resolve("no_such_job")


def test_canonical_spellings(spark):
    # Made-up spellings: accents, a no-break space, case, ties and nulls.
    labelled = spark.createDataFrame([(v,) for v in ["France", "France", "Françe", None, "M", "b", "B"]], "g string")
    pending = spark.createDataFrame([(v,) for v in [" FRANCE ", "Franc\u0327e", "Male", "M", None]], "g string")
    found = canonical_spellings(labelled, pending, ["g"])
    assert {(r["value"], r["canonical"], r["labelled_rows"], r["pending_rows"]) for r in found.collect()} == {
        ("France", "France", 2, 0), ("Françe", "France", 1, 0), (" FRANCE ", "France", 0, 1),
        ("Franc\u0327e", "France", 0, 1), ("M", "M", 1, 1), ("Male", "Male", 0, 1), ("b", "B", 1, 0), ("B", "B", 1, 0),
    }
    clean = Counter(r["g"] for r in with_canonical(labelled, found, ["g"]).collect())
    assert clean == {"France": 3, None: 1, "M": 1, "B": 2}
    assert canonical_spellings(labelled.limit(0), pending.limit(0), ["g"]).count() == 0


def test_rows_without_a_key_are_rejected(spark, tables):
    customers = catalog.bank_customers(spark, tables)
    keyless = customers.withColumn("id", F.when(F.col("id") % 2 == 0, F.col("id")))
    counts = prepare(keyless, CUSTOMER_SPEC).counts()
    assert counts["train_rows"] + counts["holdout_rows"] + counts["rejected_rows"] == customers.count()


def test_paired_aucs_equal_all_pairs(spark):
    random = np.random.default_rng(6)
    rows = [(float(a), float(a + random.integers(-2, 3)), int(a + random.normal() > 4), "x") for a in random.integers(0, 8, 300)]
    table = spark.createDataFrame(rows, "margin_a double, margin_b double, churned int, score string")
    found = compare_aucs(table, "churned").first()
    a, b, y = (np.array([r[i] for r in rows]) for i in range(3))
    wins = [np.sign(m[y == 1][:, None] - m[y == 0]) / 2 + 0.5 for m in (a, b)]
    change = wins[1] - wins[0]
    error = np.sqrt(change.mean(axis=1).var(ddof=1) / (y == 1).sum() + change.mean(axis=0).var(ddof=1) / (y == 0).sum())
    assert tuple(found)[:2] == ((y == 1).sum(), (y == 0).sum())
    want = (wins[0].mean(), wins[1].mean(), change.mean(), error, math.erfc(abs(change.mean()) / error / math.sqrt(2)))
    assert tuple(found)[2:] == pytest.approx(want)
    swapped = compare_aucs(table.toDF("margin_b", "margin_a", "churned", "score"), "churned").first()
    assert (swapped["difference"], swapped["p_value"]) == pytest.approx((-found["difference"], found["p_value"]))
    assert tuple(compare_aucs(table.where("churned = 1"), "churned").first())[2:] == (None,) * 5
    assert compare_aucs(table.withColumn("margin_b", F.col("margin_a")), "churned").first()["p_value"] is None
