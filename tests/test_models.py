"""Properties of splits, encoders, boosted trees, AUC and the search."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from churnlab.operators.boosting import importance_by_column
from churnlab.operators.encoding import build_encoder, fit_vocabulary, slot_names_from_metadata, slot_sources
from churnlab.operators.encoding_reports import index_codes, onehot_arrays, with_category_codes
from churnlab.operators.evaluation import auc_by_group, binned_auc, lift_table
from churnlab.operators.split import with_side
from churnlab.operators.stump import best_stump
from churnlab.plans.jobs import load_unit, save_unit
from churnlab.plans.training import fit_unit, gbt_of, holdout_auc, prepare, score_encoded, score_raw
from churnlab.spec import CUSTOMER_SPEC, FeatureSpec
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def bank(spark):
    return spark.read.parquet(f"{tables_dir('sf0.01')}/bank_customers.parquet")


@pytest.fixture(scope="module")
def trained(bank):
    prepared = prepare(bank, CUSTOMER_SPEC)
    return prepared, fit_unit(prepared)


def test_split_ignores_order_and_partitioning(bank):
    a = {(r["id"], r["side"]) for r in with_side(bank.select("id"), "id").collect()}
    shuffled = bank.select("id").repartition(7).orderBy(F.rand(3))
    b = {(r["id"], r["side"]) for r in with_side(shuffled, "id").collect()}
    assert a == b
    share = sum(1 for _, s in a if s == "holdout") / len(a)
    assert 0.08 < share < 0.12


def test_vocabulary_order_and_null(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "g string")
    assert fit_vocabulary(df, ["g"]).labels("g") == ["c", "a", "b"]


def test_codes_by_sort_equal_the_fitted_ones(spark):
    # Many values of equal count, a frequent one, nulls and a column without values.
    values = [f"v{i % 700}" for i in range(1000)] + ["hot"] * 300 + [None] * 5
    df = spark.createDataFrame([(i, v, "b" if i % 3 else "a", None) for i, v in enumerate(values)], "id int, g string, h string, n string")
    spec = FeatureSpec(key="id", label="y", features=("g", "h", "n"), categorical=("g", "h", "n"))
    want = {tuple(r) for r in index_codes(df, spec, fit_vocabulary(df, ["g", "h", "n"])).select("id", "g_code", "h_code", "n_code").collect()}
    for broadcast_bytes in (1 << 20, 0):
        coded = with_category_codes(df, spec, broadcast_bytes).select("id", "g_code", "h_code", "n_code").collect()
        assert len(coded) == len(values) and {tuple(r) for r in coded} == want


def test_onehot_report_matches_ml_encoder(spark):
    spec = FeatureSpec(key="id", label="y", features=("g", "x"), categorical=("g",))
    df = spark.createDataFrame([(i, g, float(i)) for i, g in enumerate("aabbbcx")], "id int, g string, x double")
    vocab = fit_vocabulary(df, ["g"])
    ml = {r["id"]: r["features"].toArray().tolist() for r in build_encoder(df, spec, vocab).transform(df).collect()}
    coded = onehot_arrays(index_codes(df, spec, vocab), spec, vocab)
    for r in coded.collect():
        assert ml[r["id"]] == r["g_onehot"] + [float(r["id"])]
    assert all(len(v) == 1 + vocab.block_size("g") for v in ml.values())


def test_trained_model_properties(spark, trained, scratch_dir):
    prepared, unit = trained
    scored = score_encoded(unit, prepared.holdout, ["id", "Churned"])
    auc = holdout_auc(scored, "Churned").first()["auc"]
    assert auc > 0.75
    assert scored.where((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).count() == 0
    slots = slot_sources(CUSTOMER_SPEC, prepared.vocabulary)
    assert len(slot_names_from_metadata(prepared.train)) == len(slots)
    imp = importance_by_column(spark, gbt_of(unit), slots, list(CUSTOMER_SPEC.features)).collect()
    raw = gbt_of(unit).featureImportances.toArray()
    assert abs(sum(raw) - 1.0) < 1e-9 and all(r["importance"] >= 0 for r in imp)
    assert max(imp, key=lambda r: r["importance"])["feature"] in ("Age", "NumOfProducts")
    path = f"{scratch_dir}/unit"
    save_unit(spark, unit, path)
    with pytest.raises(FileExistsError):
        save_unit(spark, unit, path)
    again = score_encoded(load_unit(path), prepared.holdout, ["id"]).withColumnRenamed("probability", "p2")
    joined = scored.select("id", "probability").distinct().join(again.select("id", "p2").distinct(), "id")
    assert joined.where(F.col("probability") != F.col("p2")).count() == 0


def test_refit_gives_identical_trees(trained):
    prepared, unit = trained
    again = fit_unit(prepared)
    def trees(u):
        return gbt_of(u).toDebugString.split("\n", 1)[1]

    assert trees(again) == trees(unit)


def test_scoring_plan_without_limit_has_no_exchange(trained, spark):
    prepared, unit = trained
    pending = spark.read.parquet(f"{tables_dir('sf0.01')}/pending_customers.parquet").dropna()
    plan = score_raw(unit, pending, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 3, 1024])
def test_exact_auc_matches_brute_force(spark, buckets):
    rng = random.Random(buckets)
    rows = []
    for g in range(4):
        for _ in range(300):
            rows.append((g, float(rng.randint(0, 40)) / (g + 1) - 10, rng.random() < 0.3 + 0.1 * g))
    rows += [(9, 1.0, True), (9, 1.0, False), (9, 1.0, True)]   # all scores equal
    rows += [(8, 1.0, True), (8, 2.0, True)]                      # one class only
    df = spark.createDataFrame([(g, s, int(y)) for g, s, y in rows], "g int, s double, y int")
    got = {r["g"]: r["auc"] for r in auc_by_group(df, "s", "y", ["g"], buckets=buckets).collect()}
    for g in {r[0] for r in rows}:
        want = _brute_auc([(s, int(y)) for gg, s, y in rows if gg == g])
        assert (got[g] is None and want is None) or abs(got[g] - want) < 1e-12
    assert got[9] == 0.5 and got[8] is None


def test_binned_auc_close_to_exact(spark, bank):
    cols = ["CreditScore", "Age", "Balance", "EstimatedSalary"]
    labelled = bank.where(F.col("Exited").isNotNull())
    binned = {r["column_name"]: r["auc"] for r in binned_auc(labelled, cols, "Exited").collect()}
    for c in cols:
        sub = labelled.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
        exact = auc_by_group(sub, c, "Exited").first()["auc"]
        assert abs(binned[c] - exact) <= 0.01 * exact


def test_stump_matches_mllib(spark, bank):
    feats = ["Tenure", "NumOfProducts", "HasCrCard", "IsActiveMember"]
    train = with_side(bank, "id").where(F.col("side") == "train").dropna(subset=[*feats, "Exited"])
    train = train.where(~F.isnan("HasCrCard") & ~F.isnan("IsActiveMember"))
    ours = best_stump(train, feats, "Exited").first()
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(train).select(
        "features", F.col("Exited").cast("double").alias("label"))
    model = GBTClassifier(maxIter=1, maxDepth=1, seed=0, maxBins=32).fit(data)
    text = model.trees[0].toDebugString
    m = re.search(r"If \(feature (\d+) <= ([-0-9.E]+)\)\s+Predict: ([-0-9.E]+)\s+Else .*?\s+Predict: ([-0-9.E]+)", text,
                  re.S)
    feature, threshold, left, right = feats[int(m.group(1))], float(m.group(2)), float(m.group(3)), float(m.group(4))
    assert ours["feature"] == feature and math.isclose(ours["threshold"], threshold)
    assert math.isclose(ours["left_value"], left, rel_tol=1e-9) and math.isclose(ours["right_value"], right, rel_tol=1e-9)


def test_lift_table_laws(spark):
    rng = random.Random(7)
    rows = [(i, p, int(rng.random() < p)) for i, p in enumerate(rng.random() for _ in range(5000))]
    rows += [(9000 + i, 0.5, 1) for i in range(300)]   # a block of tied scores
    df = spark.createDataFrame(rows, "id int, probability double, churned int")
    table = lift_table(df, "probability", "churned").orderBy("band").collect()
    assert sum(r["customers"] for r in table) == len(rows)
    assert sum(r["leavers"] for r in table) == sum(y for _, _, y in rows)
    assert abs(table[-1]["capture"] - 1.0) < 1e-12
    assert table[0]["lift"] > 1.5 > table[-1]["lift"]
    banded = {}
    edges = df.agg(F.percentile_approx("probability", [i / 10 for i in range(1, 10)], 10000)).first()[0]
    for _, p, _ in rows:
        band = 10 - sum(1 for e in edges if e <= p)
        banded[band] = banded.get(band, 0) + 1
    assert {r["band"]: r["customers"] for r in table} == banded


def test_calibration_bands(spark):
    from churnlab.plans.jobs import calibration

    rows = [(0.05, 0), (0.15, 1), (0.15, 0), (0.999, 1), (1.0, 1)]
    df = spark.createDataFrame(rows, "probability double, churned int")
    got = {r["band"]: r for r in calibration(spark, df, "churned").collect()}
    assert len(got) == 10 and got[1]["customers"] == 2 and got[1]["observed_rate"] == 0.5
    assert got[9]["customers"] == 2 and got[5]["customers"] == 0 and got[5]["mean_probability"] is None


def test_train_job_rerun(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    from churnlab.plans.jobs import train_job

    bank = spark.read.parquet(f"{tables_dir('sf0.001')}/bank_customers.parquet")
    out, runs = f"{scratch_dir}/train_rerun", f"{scratch_dir}/train_rerun_runs"
    first = train_job(spark, bank, CUSTOMER_SPEC, out, runs).summary.first()
    with pytest.raises(AnalysisException):
        train_job(spark, bank, CUSTOMER_SPEC, out, runs)
    again = train_job(spark, bank, CUSTOMER_SPEC, out, runs, holdout_mode="overwrite").summary.first()
    keys = ("train_rows", "holdout_rows", "holdout_positives", "rejected_rows")
    assert [first[k] for k in keys] == [again[k] for k in keys]
    recorded = spark.read.parquet(runs)
    assert recorded.count() == 2 and recorded.where(F.col("artifact_path") == f"{out}/model").count() == 2
    assert load_unit(f"{out}/model") is not None
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.count() == first["rejected_rows"]
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0
