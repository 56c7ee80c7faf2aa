"""Do surnames tell anything about leaving?  Encode them without leaking labels, and try the model with them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.rate_encoding import fit_rates, with_rate
from churnlab.operators.split import with_fold
from churnlab.plans.jobs import train_job
from churnlab.plans.training import prepare
from churnlab.sources.tables import new_run_folder, read_table, write_parquet
from churnlab.spec import CUSTOMER_SPEC

RATE = "surname_rate"


def surname_encoding_job(spark: SparkSession, tables_dir: str, weight: float = 20.0) -> DataFrame:
    """(side, id, surname_rate) of every training, held-out and unlabelled customer.

    Writes the rates as a table and records the default model's holdout AUC with and without them.
    """
    out, customers = new_run_folder(spark, "surname_encoding"), read_table(spark, tables_dir, "bank_customers")
    key, target = CUSTOMER_SPEC.key, CUSTOMER_SPEC.target
    rows = prepare(customers, CUSTOMER_SPEC, read_once=True, also=("Surname",)).labelled.where("reject_reason is null")
    train = with_fold(rows.where("side = 'train'"), key)
    rates = spark.read.parquet(write_parquet(fit_rates(train, "Surname", target, "fold", weight), f"{out}/rates"))
    sides = [
        ("train", with_rate(train.select(key, "Surname", "fold"), rates, "Surname", "fold", RATE)),
        ("holdout", with_rate(rows.where("side = 'holdout'").select(key, "Surname"), rates, "Surname", None, RATE)),
        ("pending", with_rate(read_table(spark, tables_dir, "pending_customers").select(key, "Surname"), rates, "Surname", None, RATE)),
    ]
    encoded = None
    for side, table in sides:
        table = table.select(F.lit(side).alias("side"), key, RATE)
        encoded = table if encoded is None else encoded.union(table)
    encoded = spark.read.parquet(write_parquet(encoded.dropDuplicates(["side", key]), f"{out}/encoded"))

    labelled = customers.join(encoded.where("side <> 'pending'").select(key, RATE), key, "left")
    with_surnames = replace(CUSTOMER_SPEC, features=(*CUSTOMER_SPEC.features, RATE))
    for name, spec in (("without", CUSTOMER_SPEC), ("with", with_surnames)):
        train_job(spark, labelled, spec, f"{out}/{name}", f"{out}/runs", f"{name}_surnames")
    return encoded
