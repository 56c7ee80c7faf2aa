"""Named reports and jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the tables, reads what it
needs and returns a DataFrame.  Where a plain SQL statement can state the same
result, it sits beside the function as a constant named for what it computes;
the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import encoding_reports as er
from churnlab.operators import profile as pf
from churnlab.operators import runs as rn
from churnlab.operators import table as tb
from churnlab.operators.boosting import importance_by_column, margin_of, prediction_of, probability_of, tree_summary
from churnlab.operators.encoding import fit_vocabulary, slot_sources
from churnlab.operators.evaluation import auc_by_group, with_every_column, binned_auc, confusion_matrix, lift_table
from churnlab.operators.split import fold_assignment, holdout_split, with_side
from churnlab.operators.stump import best_stump
from churnlab.operators.tuning import cross_validate, search_results
from churnlab.plans import jobs, tuning_jobs
from churnlab.plans.experiments import ablation_study as run_ablation
from churnlab.plans.experiments import train_summary
from churnlab.plans.jobs import encoded_holdout_table, save_unit
from churnlab.plans.serving import (
    evaluate_and_record,
    fit_and_save_encoders,
    fit_and_save_encoders_unit,
    unseen_values,
)
from churnlab.plans.training import fit_unit, gbt_of, prepare, score_encoded
from churnlab.plans.tuning_jobs import tune
from churnlab.sources.csv_export import infer_schema, ingest, write_ingested
from churnlab.sources.requests import decode_requests, rejected_requests
from churnlab.sources.tables import new_run_folder, read_table, stream_source, write_parquet
from churnlab.spec import CUSTOMER_COLUMNS, CUSTOMER_SPEC, FeatureSpec, feature_types
from churnlab.streaming import scoring_stream as ss

BANK = "bank_customers"
PENDING = "pending_customers"


def bank_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BANK)


# ---------------------------------------------------------------- entry report

def holdout_risk_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out customers ranked by falling probability of leaving under the default model."""
    prepared = prepare(bank_customers(spark, tables_dir), CUSTOMER_SPEC)
    unit = fit_unit(prepared)
    scored = score_encoded(unit, prepared.holdout, ["id", "Churned"])
    distinct = scored.select(
        "id", "probability", "prediction", F.col("Churned").cast("int").alias("churned")
    ).dropDuplicates(["id"])
    return distinct.orderBy(F.desc("probability"), F.asc("id"))


# ------------------------------------------------------------------- splitting

HOLDOUT_SPLIT_SQL = """
SELECT id, bucket, CASE WHEN bucket % 100 >= 90 THEN 'holdout' ELSE 'train' END AS side
FROM (
  SELECT DISTINCT id,
         CAST(('0x' || substr(md5('split:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) AS bucket
  FROM bank_customers
) AS k
"""


def holdout_split_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer record on the training or the 10% holdout side, by key hash."""
    return holdout_split(bank_customers(spark, tables_dir), CUSTOMER_SPEC.key)


FOLD_ASSIGNMENT_SQL = """
SELECT id,
       CAST(CAST(('0x' || substr(md5('fold:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) % 3 AS INTEGER) AS fold
FROM (SELECT DISTINCT id FROM bank_customers) AS k
WHERE CAST(('0x' || substr(md5('split:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 90
"""


def fold_assignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training record's cross-validation fold (0, 1 or 2), by a second key hash."""
    return fold_assignment(bank_customers(spark, tables_dir), CUSTOMER_SPEC.key)


# -------------------------------------------------------------------- encoding

_CODES_CTE = """
geo AS (
  SELECT v, CAST(row_number() OVER (ORDER BY n DESC, v) - 1 AS DOUBLE) AS code, count(*) OVER () AS k
  FROM (SELECT Geography AS v, count(*) AS n FROM {src} WHERE Geography IS NOT NULL GROUP BY 1) AS g
),
gen AS (
  SELECT v, CAST(row_number() OVER (ORDER BY n DESC, v) - 1 AS DOUBLE) AS code, count(*) OVER () AS k
  FROM (SELECT Gender AS v, count(*) AS n FROM {src} WHERE Gender IS NOT NULL GROUP BY 1) AS g
)
"""

STRING_INDEX_SQL = (
    "WITH " + _CODES_CTE.format(src="bank_customers") + """
SELECT b.id, geo.code AS geography_code, gen.code AS gender_code
FROM bank_customers AS b
LEFT JOIN geo ON b.Geography = geo.v
LEFT JOIN gen ON b.Gender = gen.v
"""
)


def string_index_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geography and Gender codes 0..k-1, most frequent first, fitted on all rows."""
    df = bank_customers(spark, tables_dir)
    coded = er.with_category_codes(df.select("id", *CUSTOMER_SPEC.categorical), CUSTOMER_SPEC)
    return coded.select("id", "geography_code", "gender_code")


ONE_HOT_ENCODE_SQL = (
    "WITH " + _CODES_CTE.format(src="bank_customers") + """
SELECT b.id,
       CASE WHEN geo.code IS NOT NULL THEN
         list_transform(range(0, CAST(geo.k AS BIGINT) - 1), lambda i: CASE WHEN i = geo.code THEN 1.0 ELSE 0.0 END::DOUBLE)
       END AS geography_onehot,
       CASE WHEN gen.code IS NOT NULL THEN
         list_transform(range(0, CAST(gen.k AS BIGINT) - 1), lambda i: CASE WHEN i = gen.code THEN 1.0 ELSE 0.0 END::DOUBLE)
       END AS gender_onehot
FROM bank_customers AS b
LEFT JOIN geo ON b.Geography = geo.v
LEFT JOIN gen ON b.Gender = gen.v
"""
)


def one_hot_encode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator blocks of k-1 slots per category column; the last category is all zeros."""
    df = bank_customers(spark, tables_dir)
    vocabulary = fit_vocabulary(df, list(CUSTOMER_SPEC.categorical))
    coded = er.index_codes(df.select("id", *CUSTOMER_SPEC.categorical), CUSTOMER_SPEC, vocabulary)
    return er.onehot_arrays(coded, CUSTOMER_SPEC, vocabulary).select("id", "geography_onehot", "gender_onehot")


_VALID_FEATURES = """
valid AS (
  SELECT * FROM bank_customers
  WHERE CreditScore IS NOT NULL AND Geography IS NOT NULL AND Gender IS NOT NULL
    AND Age IS NOT NULL AND NOT isnan(Age) AND Tenure IS NOT NULL
    AND Balance IS NOT NULL AND NOT isnan(Balance) AND NumOfProducts IS NOT NULL
    AND HasCrCard IS NOT NULL AND NOT isnan(HasCrCard)
    AND IsActiveMember IS NOT NULL AND NOT isnan(IsActiveMember)
    AND EstimatedSalary IS NOT NULL AND NOT isnan(EstimatedSalary)
)
"""

_ENCODED_SELECT = """
SELECT b.id, b.Geography, b.Gender, geo.code AS geography_code, gen.code AS gender_code,
       list_transform(range(0, CAST(geo.k AS BIGINT) - 1), lambda i: CASE WHEN i = geo.code THEN 1.0 ELSE 0.0 END::DOUBLE) AS geography_onehot,
       list_transform(range(0, CAST(gen.k AS BIGINT) - 1), lambda i: CASE WHEN i = gen.code THEN 1.0 ELSE 0.0 END::DOUBLE) AS gender_onehot,
       b.CreditScore, b.Age, b.Tenure, b.Balance, b.NumOfProducts, b.HasCrCard, b.IsActiveMember, b.EstimatedSalary
       {extra}
FROM {src} AS b JOIN geo ON b.Geography = geo.v JOIN gen ON b.Gender = gen.v
"""

_FEATURES_ARRAY = """
list_concat([CAST(CreditScore AS DOUBLE)], geography_onehot, gender_onehot,
            [Age, CAST(Tenure AS DOUBLE), Balance, CAST(NumOfProducts AS DOUBLE), HasCrCard,
             IsActiveMember, EstimatedSalary])
"""

ASSEMBLE_FEATURES_SQL = (
    "WITH " + _VALID_FEATURES + "," + _CODES_CTE.format(src="valid") + ", enc AS ("
    + _ENCODED_SELECT.format(src="valid", extra="") + ")\nSELECT id, " + _FEATURES_ARRAY + " AS features FROM enc"
)

FEATURE_ENCODING_SQL = (
    "WITH " + _VALID_FEATURES + "," + _CODES_CTE.format(src="valid") + ", enc AS ("
    + _ENCODED_SELECT.format(src="valid", extra="") + ")\nSELECT id, Geography, Gender, geography_code, gender_code, "
    "geography_onehot, gender_onehot, " + _FEATURES_ARRAY + " AS features FROM enc"
)


def assemble_features_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscaled feature vector per row with valid features, in declared slot order."""
    out = er.encode_valid(bank_customers(spark, tables_dir), CUSTOMER_SPEC, ["id"])
    return out.select("id", "features")


def feature_encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes, indicator blocks and assembled vector side by side for rows with valid features."""
    out = er.encode_valid(bank_customers(spark, tables_dir), CUSTOMER_SPEC, ["id", "Geography", "Gender"])
    return out.select(
        "id", "Geography", "Gender", "geography_code", "gender_code", "geography_onehot", "gender_onehot", "features"
    )


_VALID_LABELLED = _VALID_FEATURES.replace(
    "AND EstimatedSalary IS NOT NULL AND NOT isnan(EstimatedSalary)",
    "AND EstimatedSalary IS NOT NULL AND NOT isnan(EstimatedSalary) AND Exited IN (0, 1)",
)

TRAINING_TABLE_SQL = (
    "WITH " + _VALID_LABELLED + "," + _CODES_CTE.format(src="valid") + ", enc AS ("
    + _ENCODED_SELECT.format(src="valid", extra=", b.Exited") + ")\nSELECT id, " + _FEATURES_ARRAY
    + " AS features, CAST(Exited AS INTEGER) AS churned FROM enc"
)


def training_table_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid labelled rows as (id, features, churned), encoders fitted on those rows."""
    df = bank_customers(spark, tables_dir).withColumnsRenamed({"Exited": "Churned"})
    rows = df.where(F.col("Churned").isin(0, 1))
    out = er.encode_valid(rows, CUSTOMER_SPEC, ["id", "Churned"])
    return out.select("id", "features", F.col("Churned").cast("int").alias("churned"))


# --------------------------------------------------------------- table shaping

_ALL = ", ".join(c for c, _ in CUSTOMER_COLUMNS)
_NUMERIC = [c for c, t in CUSTOMER_COLUMNS if t != "string"]
_TEXT = [c for c, t in CUSTOMER_COLUMNS if t == "string"]
_DOUBLE = {c for c, t in CUSTOMER_COLUMNS if t == "double"}


def _clean(c: str) -> str:
    """SQL for a numeric column with NaN read as missing."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS DOUBLE) END" if c in _DOUBLE else f"CAST({c} AS DOUBLE)"


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM bank_customers"


def row_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the labelled customer table, every copy counted."""
    return tb.row_count(bank_customers(spark, tables_dir))


SELECT_COLUMNS_SQL = "SELECT CreditScore, Gender, Age, Tenure FROM bank_customers"


def select_columns_report(spark: SparkSession, tables_dir: str, names=("CreditScore", "Gender", "Age", "Tenure")) -> DataFrame:
    """The asked columns in the asked order (names match ignoring case)."""
    return tb.select_columns(bank_customers(spark, tables_dir), list(names))


RENAME_LABEL_SQL = f"SELECT {_ALL.replace('Exited', 'Exited AS Churned')} FROM bank_customers"


def rename_label_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table with Exited renamed Churned."""
    return tb.rename_label(bank_customers(spark, tables_dir), "exited", "Churned")


DROP_COLUMNS_SQL = (
    "SELECT CreditScore, Geography, Gender, Age, Tenure, Balance, NumOfProducts, HasCrCard, "
    "IsActiveMember, EstimatedSalary FROM pending_customers"
)


def drop_columns_report(spark: SparkSession, tables_dir: str,
                        names=("id", "CustomerId", "Surname", "Exited")) -> DataFrame:
    """Unlabelled customers without identifiers and label (absent names ignored)."""
    return tb.drop_columns(read_table(spark, tables_dir, PENDING), list(names))


HEAD_ROWS_SQL = f"SELECT {_ALL} FROM bank_customers ORDER BY id LIMIT 5"


def head_rows_report(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """First n customer records in id order."""
    return tb.head_rows(bank_customers(spark, tables_dir), "id", n)


TAIL_ROWS_SQL = f"SELECT {_ALL} FROM (SELECT * FROM bank_customers ORDER BY id DESC LIMIT 2) AS t ORDER BY id"


def tail_rows_report(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Last n customer records in id order."""
    return tb.tail_rows(bank_customers(spark, tables_dir), "id", n)


# ------------------------------------------------------------------- profiling

SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({_clean(c)}) AS mean, "
        f"stddev_samp({_clean(c)}) AS stddev, min({_clean(c)}) AS min_value, max({_clean(c)}) AS max_value, "
        f"CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM bank_customers"
        for c in _NUMERIC
    ]
    + [
        f"SELECT '{c}', count({c}), NULL, NULL, NULL, NULL, min({c}), max({c}) FROM bank_customers"
        for c in _TEXT
    ]
)


def summary_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every column."""
    return pf.summary_stats(bank_customers(spark, tables_dir))


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM bank_customers"
    for c, _ in CUSTOMER_COLUMNS
)


def null_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every column, in one pass."""
    return pf.null_counts(bank_customers(spark, tables_dir))


DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS row_count "
    f"FROM bank_customers GROUP BY {c}"
    for c in ("Exited", "Geography", "Gender")
)


def distinct_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the label and the category columns, with row counts."""
    return pf.distinct_values(bank_customers(spark, tables_dir), ["Exited", "Geography", "Gender"])


DROP_DUPLICATES_SQL = f"SELECT DISTINCT {_ALL} FROM bank_customers"


def drop_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct customer row once."""
    return pf.drop_duplicates(bank_customers(spark, tables_dir))


DUPLICATE_CHECK_SQL = f"""
SELECT sum(copies) AS total_rows, count(*) AS distinct_rows, sum(copies) - count(*) AS surplus_rows,
       count(*) FILTER (WHERE copies > 1) AS repeated_groups, sum(copies) > count(*) AS has_duplicates
FROM (SELECT count(*) AS copies FROM bank_customers GROUP BY {_ALL}) AS g
"""


def duplicate_check_report(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Fully repeated rows, identifiers included; raise on request."""
    return pf.check_duplicates(bank_customers(spark, tables_dir), fail=fail)


CORRELATION_VARIABLES = ("CreditScore", "Geography", "Gender", "Age", "Tenure", "Balance", "NumOfProducts",
                         "HasCrCard", "IsActiveMember", "EstimatedSalary")


def _corr_sql() -> str:
    coded = {c: _clean(c) for c in CORRELATION_VARIABLES}
    coded["Geography"] = "geo.code"
    coded["Gender"] = "gen.code"
    parts = []
    for a in CORRELATION_VARIABLES:
        for b in CORRELATION_VARIABLES:
            x, y = coded[a], coded[b]
            both = f"({x}) IS NOT NULL AND ({y}) IS NOT NULL"
            r = (f"CASE WHEN stddev_samp({x}) FILTER (WHERE {both}) > 0 AND stddev_samp({y}) FILTER (WHERE {both}) > 0 "
                 f"THEN greatest(-1.0, least(1.0, {'1.0' if a == b else f'corr({x}, {y}) FILTER (WHERE {both})'})) END")
            parts.append(f"SELECT '{a}' AS var_a, '{b}' AS var_b, {r} AS r FROM coded")
    return (
        "WITH " + _CODES_CTE.format(src="bank_customers")
        + ", coded AS (SELECT b.*, geo.code, gen.code FROM bank_customers AS b "
        "LEFT JOIN geo ON b.Geography = geo.v LEFT JOIN gen ON b.Gender = gen.v)\n"
        + "\nUNION ALL\n".join(p.replace("geo.code", "coded.code").replace("gen.code", "coded.code_1") for p in parts)
    )


CORRELATION_MATRIX_SQL = _corr_sql()


def correlation_matrix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r between the ten features (categories as frequency codes), label excluded."""
    df = bank_customers(spark, tables_dir)
    vocabulary = fit_vocabulary(df, list(CUSTOMER_SPEC.categorical))
    coded = er.index_codes(df, CUSTOMER_SPEC, vocabulary)
    variables = coded.select(
        *[F.col(CUSTOMER_SPEC.code_col(c)).alias(c) if c in CUSTOMER_SPEC.categorical else F.col(c)
          for c in CORRELATION_VARIABLES]
    )
    return pf.correlation_matrix(variables, list(CORRELATION_VARIABLES))


LABEL_RATE_BY_CATEGORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows, count(Exited) AS labelled, "
    f"count(*) FILTER (WHERE Exited = 1) AS churned, "
    f"CASE WHEN count(Exited) > 0 THEN (count(*) FILTER (WHERE Exited = 1)) / count(Exited) END AS rate "
    f"FROM bank_customers GROUP BY {c}"
    for c in ("Geography", "Gender")
)


def label_rate_by_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers who left, per value of each category column."""
    return pf.label_rate(bank_customers(spark, tables_dir), ["Geography", "Gender"], "Exited")


def approx_distinct_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per column in one bounded-memory pass."""
    return pf.approx_distinct_counts(bank_customers(spark, tables_dir))


QUANTILE_COLUMNS = ("CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember",
                    "EstimatedSalary")


def approx_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the numeric columns, rank error well under 1%."""
    return pf.approx_quantiles(bank_customers(spark, tables_dir), list(QUANTILE_COLUMNS))


FREQUENT_VALUES_SQL = """
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, row_count FROM (
  SELECT 'CustomerId' AS column_name, row_number() OVER (ORDER BY count(*) DESC, CustomerId) AS rank,
         CAST(CustomerId AS VARCHAR) AS value, count(*) AS row_count
  FROM bank_customers WHERE CustomerId IS NOT NULL GROUP BY CustomerId
  UNION ALL
  SELECT 'Surname', row_number() OVER (ORDER BY count(*) DESC, Surname), Surname, count(*)
  FROM bank_customers WHERE Surname IS NOT NULL GROUP BY Surname
) AS t WHERE rank <= 10
"""


def frequent_values_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Most frequent customer numbers and surnames, exposing placeholder values."""
    return pf.frequent_values(bank_customers(spark, tables_dir), ["CustomerId", "Surname"], k)


def _profile_sql() -> str:
    parts = []
    for pos, (c, t) in enumerate(CUSTOMER_COLUMNS, start=1):
        numeric = t != "string"
        stats = (f"avg({_clean(c)}), stddev_samp({_clean(c)}), min({_clean(c)}), max({_clean(c)})"
                 if numeric else "NULL, NULL, NULL, NULL")
        parts.append(
            f"SELECT '{c}' AS column_name, {pos} AS position, '{t}' AS data_type, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count, "
            f"{stats.replace(', ', ' AS mean, ', 1) if numeric else 'NULL AS mean, NULL, NULL, NULL'}, "
            f"(SELECT sum(copies) - count(*) FROM (SELECT count(*) AS copies FROM bank_customers GROUP BY {_ALL}) AS g) "
            f"AS duplicate_rows FROM bank_customers"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_JOB_SQL = _profile_sql()


def profile_job(spark: SparkSession, tables_dir: str, fail_on_duplicates: bool = False) -> DataFrame:
    """Per column type, counts, nulls, distinct values and numeric statistics, plus duplicates."""
    df = bank_customers(spark, tables_dir)
    if fail_on_duplicates:
        pf.check_duplicates(df, fail=True)
    return pf.column_profile(df)


# -------------------------------------------------------------------- run table

RUNS = "model_runs"

TOP_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY v DESC, run_id) AS INTEGER) AS rank, run_id, v AS metric_value, artifact_path
FROM (
  SELECT run_id, artifact_path, list_filter(metrics, lambda m: m.key = 'test_roc')[1].value AS v
  FROM model_runs WHERE experiment = 'attrition_training' AND lifecycle = 'active'
) AS c WHERE v IS NOT NULL AND NOT isnan(v)
ORDER BY v DESC, run_id LIMIT 5
"""


def top_runs_report(spark: SparkSession, tables_dir: str, experiment: str = "attrition_training",
                    metric_name: str = "test_roc", n: int = 5) -> DataFrame:
    """The best n active runs of an experiment and their model paths."""
    return rn.top_runs(read_table(spark, tables_dir, RUNS), experiment, metric_name, n)


BEST_RUN_PER_EXPERIMENT_SQL = """
SELECT experiment, arg_min(run_id, (-v, run_id)) AS run_id, max(v) AS test_roc,
       arg_min(artifact_path, (-v, run_id)) AS artifact_path, count(*) AS candidates
FROM (
  SELECT experiment, run_id, artifact_path, list_filter(metrics, lambda m: m.key = 'test_roc')[1].value AS v
  FROM model_runs WHERE lifecycle = 'active'
) AS c WHERE v IS NOT NULL AND NOT isnan(v)
GROUP BY experiment
"""


def best_run_per_experiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every experiment, its best active run by test AUC and the model path."""
    return rn.best_run_per_experiment(read_table(spark, tables_dir, RUNS))


RUN_COMPARISON_SQL = """
SELECT run_id,
       TRY_CAST(trim(list_filter(params, lambda p: p.key = 'maxIter')[1].value) AS INTEGER) AS max_iter,
       TRY_CAST(trim(list_filter(params, lambda p: p.key = 'maxDepth')[1].value) AS INTEGER) AS max_depth,
       TRY_CAST(trim(list_filter(params, lambda p: p.key = 'stepSize')[1].value) AS DOUBLE) AS step_size,
       list_filter(metrics, lambda m: m.key = 'test_roc')[1].value AS test_roc,
       start_time
FROM model_runs
WHERE experiment = 'attrition_training' AND lifecycle = 'active' AND status = 'FINISHED'
"""


def run_comparison_report(spark: SparkSession, tables_dir: str, experiment: str = "attrition_training") -> DataFrame:
    """Finished runs of an experiment side by side: parameters and test AUC."""
    return rn.run_comparison(read_table(spark, tables_dir, RUNS), experiment)


# ------------------------------------------------------------------ evaluation

AUC_SCORE_COLUMNS = QUANTILE_COLUMNS

ROC_AUC_SQL = (
    "WITH s AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {_clean(c)} AS score, Exited AS y FROM bank_customers "
        f"WHERE Exited IS NOT NULL AND ({_clean(c)}) IS NOT NULL"
        for c in AUC_SCORE_COLUMNS
    )
    + """
), g AS (
  SELECT column_name, score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM s GROUP BY column_name, score
), c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY column_name ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g
)
SELECT column_name, coalesce(sum(pos), 0) AS positives, coalesce(sum(neg), 0) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM (VALUES """
    + ", ".join(f"('{c}')" for c in AUC_SCORE_COLUMNS)
    + """) AS every_column(column_name) LEFT JOIN c USING (column_name) GROUP BY column_name
"""
)


def _scores_long(df: DataFrame) -> DataFrame:
    labelled = df.where(F.col("Exited").isNotNull())
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("score")) for c in AUC_SCORE_COLUMNS]
    long = labelled.select(F.col("Exited").alias("y"), F.explode(F.array(*cells)).alias("s")).select("s.*", "y")
    return long.where(F.col("score").isNotNull() & ~F.isnan("score"))


def roc_auc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of each numeric feature used as a score for the label."""
    aucs = auc_by_group(_scores_long(bank_customers(spark, tables_dir)), "score", "y", ["column_name"])
    return with_every_column(aucs, AUC_SCORE_COLUMNS)


def binned_roc_auc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of each numeric feature from at most 1000 equal-count score bins."""
    df = bank_customers(spark, tables_dir).where(F.col("Exited").isNotNull())
    return with_every_column(binned_auc(df, list(AUC_SCORE_COLUMNS), "Exited"), AUC_SCORE_COLUMNS)


STUMP_FEATURES = ("Tenure", "NumOfProducts", "HasCrCard", "IsActiveMember")

GBT_STUMP_SQL = """
WITH t AS (
  SELECT * FROM bank_customers
  WHERE CAST(('0x' || substr(md5('split:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 90
    AND Tenure IS NOT NULL AND NumOfProducts IS NOT NULL
    AND HasCrCard IS NOT NULL AND NOT isnan(HasCrCard)
    AND IsActiveMember IS NOT NULL AND NOT isnan(IsActiveMember) AND Exited IS NOT NULL
), f AS (
  SELECT 0 AS o, 'Tenure' AS feature, CAST(Tenure AS DOUBLE) AS v, 2.0 * Exited - 1 AS y FROM t
  UNION ALL SELECT 1, 'NumOfProducts', CAST(NumOfProducts AS DOUBLE), 2.0 * Exited - 1 FROM t
  UNION ALL SELECT 2, 'HasCrCard', HasCrCard, 2.0 * Exited - 1 FROM t
  UNION ALL SELECT 3, 'IsActiveMember', IsActiveMember, 2.0 * Exited - 1 FROM t
), g AS (
  SELECT o, feature, v, count(*) AS n, sum(y) AS s FROM f GROUP BY o, feature, v
), c AS (
  SELECT o, feature, v,
         sum(n) OVER (PARTITION BY o ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nl,
         sum(s) OVER (PARTITION BY o ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sl,
         lead(v) OVER (PARTITION BY o ORDER BY v) AS nv,
         sum(n) OVER (PARTITION BY o) AS na, sum(s) OVER (PARTITION BY o) AS sa
  FROM g
), k AS (
  SELECT o, feature, (v + nv) / 2.0 AS threshold, nl, sl, na - nl AS nr, sa - sl AS sr,
         sl * sl / nl + (sa - sl) * (sa - sl) / (na - nl) AS gain
  FROM c WHERE nv IS NOT NULL
)
SELECT feature, threshold, sl / nl AS left_value, sr / nr AS right_value, nl AS left_rows, nr AS right_rows
FROM k ORDER BY gain DESC, o, threshold LIMIT 1
"""


def gbt_stump_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First split of a one-tree, depth-1 boosted model on four low-cardinality features."""
    train = with_side(bank_customers(spark, tables_dir), "id").where(F.col("side") == "train")
    return best_stump(train, list(STUMP_FEATURES), "Exited")


# ---------------------------------------------------------------------- models

def _encoded_table(spark: SparkSession, tables_dir: str):
    """The training table, encoded by all its valid rows and split."""
    return prepare(bank_customers(spark, tables_dir), CUSTOMER_SPEC, encode_all=True, read_once=True)


def _trained(spark: SparkSession, tables_dir: str):
    prepared = prepare(bank_customers(spark, tables_dir), CUSTOMER_SPEC)
    return prepared, fit_unit(prepared)


def gbt_fit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trees of the default model fitted on the training rows: index, weight, depth, nodes."""
    return tree_summary(spark, gbt_of(fit_unit(_encoded_table(spark, tables_dir))))


def gbt_predict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, raw prediction, probability and class of every encoded holdout row."""
    prepared = _encoded_table(spark, tables_dir)
    scored = gbt_of(fit_unit(prepared)).transform(prepared.holdout)
    m = F.col("margin")

    return scored.select("id", margin_of().alias("margin"), F.col("Churned")).select(
        "id", "margin", F.array(-m, m).alias("raw_prediction"), probability_of(m).alias("probability"),
        prediction_of(m).alias("prediction"), F.col("Churned").cast("int").alias("churned"),
    )


def feature_importance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split-gain importance of each input column, one-hot slots summed back to their column."""
    prepared, unit = _trained(spark, tables_dir)
    slots = slot_sources(CUSTOMER_SPEC, prepared.vocabulary)
    return importance_by_column(spark, gbt_of(unit), slots, list(CUSTOMER_SPEC.features))


# ------------------------------------------------------------------------ jobs

def train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the default model end to end and record the run (outputs in a fresh shared folder)."""
    out = new_run_folder(spark, "train_job")
    result = jobs.train_job(spark, bank_customers(spark, tables_dir), CUSTOMER_SPEC, out, f"{out}/runs")
    return result.summary


def _train_and_save(spark: SparkSession, tables_dir: str, name: str):

    out = new_run_folder(spark, name)
    result = jobs.train_job(spark, bank_customers(spark, tables_dir), CUSTOMER_SPEC, f"{out}/train", f"{out}/runs")
    return out, result


_VALID_TRAIN = _VALID_LABELLED.replace(
    "WHERE CreditScore IS NOT NULL",
    "WHERE CAST(('0x' || substr(md5('split:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 90\n"
    "    AND CreditScore IS NOT NULL",
)

ENCODER_FIT_JOB_SQL = (
    "WITH " + _VALID_TRAIN + """,
cats AS (
  SELECT 'Geography' AS column_name, Geography AS category, count(*) AS row_count FROM valid GROUP BY 2
  UNION ALL SELECT 'Gender', Gender, count(*) FROM valid GROUP BY 2
), coded AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category) - 1 AS INTEGER) AS code,
         count(*) OVER (PARTITION BY column_name) AS k
  FROM cats
)
SELECT column_name, category, code, row_count, CASE WHEN code < k - 1 THEN code END AS indicator_slot FROM coded
"""
)


def encoder_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the category encoders on valid training rows, save, reload and report the codes."""
    out = new_run_folder(spark, "encoder_fit_job")
    return fit_and_save_encoders(spark, bank_customers(spark, tables_dir), CUSTOMER_SPEC, f"{out}/encoders")


_TRAIN_VOCAB = "WITH " + _VALID_TRAIN + """,
vocab AS (
  SELECT DISTINCT 'Geography' AS column_name, Geography AS category FROM valid
  UNION ALL SELECT DISTINCT 'Gender', Gender FROM valid
)"""

VOCABULARY_DRIFT_SQL = _TRAIN_VOCAB + """
SELECT p.column_name, p.value, count(*) AS rows
FROM (SELECT 'Geography' AS column_name, Geography AS value FROM pending_customers WHERE Geography IS NOT NULL
      UNION ALL SELECT 'Gender', Gender FROM pending_customers WHERE Gender IS NOT NULL) AS p
LEFT JOIN vocab ON p.column_name = vocab.column_name AND p.value = vocab.category
WHERE vocab.category IS NULL
GROUP BY p.column_name, p.value
"""


def vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values arriving for scoring that training never saw, with row counts."""
    return unseen_values(read_table(spark, tables_dir, PENDING), bank_customers(spark, tables_dir), CUSTOMER_SPEC)


_FIRST_FAILURE_SQL = """
CASE
  WHEN CreditScore IS NULL THEN 'CreditScore|null'
  WHEN Geography IS NULL THEN 'Geography|null'
  WHEN Geography NOT IN (SELECT category FROM vocab WHERE column_name = 'Geography') THEN 'Geography|unseen'
  WHEN Gender IS NULL THEN 'Gender|null'
  WHEN Gender NOT IN (SELECT category FROM vocab WHERE column_name = 'Gender') THEN 'Gender|unseen'
  WHEN Age IS NULL THEN 'Age|null' WHEN isnan(Age) THEN 'Age|nan'
  WHEN Tenure IS NULL THEN 'Tenure|null'
  WHEN Balance IS NULL THEN 'Balance|null' WHEN isnan(Balance) THEN 'Balance|nan'
  WHEN NumOfProducts IS NULL THEN 'NumOfProducts|null'
  WHEN HasCrCard IS NULL THEN 'HasCrCard|null' WHEN isnan(HasCrCard) THEN 'HasCrCard|nan'
  WHEN IsActiveMember IS NULL THEN 'IsActiveMember|null' WHEN isnan(IsActiveMember) THEN 'IsActiveMember|nan'
  WHEN EstimatedSalary IS NULL THEN 'EstimatedSalary|null' WHEN isnan(EstimatedSalary) THEN 'EstimatedSalary|nan'
END
"""

SCORE_INPUT_VALIDATION_SQL = _TRAIN_VOCAB + f"""
, f AS (SELECT DISTINCT id, {_FIRST_FAILURE_SQL} AS failure FROM pending_customers)
SELECT id, split_part(failure, '|', 1) AS column_name, split_part(failure, '|', 2) AS reason
FROM f WHERE failure IS NOT NULL
"""


def score_input_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled rows that the saved encoders cannot encode, with the first reason."""
    encoders = fit_and_save_encoders_unit(spark, bank_customers(spark, tables_dir), CUSTOMER_SPEC)
    return jobs.score_input_validation(read_table(spark, tables_dir, PENDING), CUSTOMER_SPEC, encoders)


INFERENCE_TABLE_SQL = _TRAIN_VOCAB.replace("SELECT DISTINCT 'Geography' AS column_name, Geography AS category FROM valid\n  UNION ALL SELECT DISTINCT 'Gender', Gender FROM valid", "SELECT 'Geography' AS column_name, Geography AS category, count(*) AS n FROM valid GROUP BY 2\n  UNION ALL SELECT 'Gender', Gender, count(*) FROM valid GROUP BY 2") + f""",
geo AS (SELECT category AS v, CAST(row_number() OVER (ORDER BY n DESC, category) - 1 AS DOUBLE) AS code,
               count(*) OVER () AS k FROM vocab WHERE column_name = 'Geography'),
gen AS (SELECT category AS v, CAST(row_number() OVER (ORDER BY n DESC, category) - 1 AS DOUBLE) AS code,
               count(*) OVER () AS k FROM vocab WHERE column_name = 'Gender'),
ok AS (SELECT * FROM pending_customers WHERE ({_FIRST_FAILURE_SQL}) IS NULL),
enc AS ({_ENCODED_SELECT.format(src="ok", extra="")})
SELECT id, {_FEATURES_ARRAY} AS features FROM enc
"""


def inference_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled customers encoded with the saved encoders, ready for scoring."""
    encoders = fit_and_save_encoders_unit(spark, bank_customers(spark, tables_dir), CUSTOMER_SPEC)
    rows = tb.drop_columns(read_table(spark, tables_dir, PENDING), ["CustomerId", "Surname", "Exited"])
    return jobs.inference_table(rows, CUSTOMER_SPEC, encoders)


def batch_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every unlabelled customer with a unit saved by training."""
    out, result = _train_and_save(spark, tables_dir, "batch_score_job")
    scores_path, _ = jobs.batch_score(spark, read_table(spark, tables_dir, PENDING), CUSTOMER_SPEC,
                                      result.unit_path, f"{out}/score")
    return spark.read.parquet(scores_path)


def score_distribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored unlabelled customers per tenth of the probability of leaving."""
    return jobs.score_distribution(spark, batch_score_job(spark, tables_dir))


def model_persist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the holdout from the unit in memory and after a save and load: identical."""
    prepared, unit = _trained(spark, tables_dir)
    path = f"{new_run_folder(spark, 'model_persist')}/unit"
    jobs.save_unit(spark, unit, path)
    loaded = jobs.load_unit(path)
    rows = prepared.holdout.dropDuplicates(["id"])
    before = score_encoded(unit, rows, ["id"]).select("id", F.col("probability").alias("probability_before"))
    after = score_encoded(loaded, rows, ["id"]).select("id", F.col("probability").alias("probability_after"))
    both = before.join(after, "id")
    return both.withColumn("equal", F.col("probability_before") == F.col("probability_after"))


def encoded_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded holdout written to Parquet and read back with its slot metadata."""
    prepared = prepare(bank_customers(spark, tables_dir), CUSTOMER_SPEC)
    path = f"{new_run_folder(spark, 'encoded_holdout')}/holdout"
    write_parquet(encoded_holdout_table(prepared), path, "errorifexists")
    back = spark.read.parquet(path)

    return back.select("id", vector_to_array("features").alias("features"), "churned")


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the default model on the holdout and append its run record to a run table."""
    out = new_run_folder(spark, "run_metrics")
    runs_path = f"{out}/runs"
    write_parquet(read_table(spark, tables_dir, RUNS), runs_path, "errorifexists")
    prepared, unit = _trained(spark, tables_dir)
    return evaluate_and_record(spark, prepared, unit, f"{out}/unit", runs_path)


# ------------------------------------------------------------------ CSV export

CSV = "customer_csv"


def csv_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV export lines read by their headers into the typed customer table.

    Writes the typed rows and the quarantined lines as Parquet in a fresh shared
    folder and returns the typed table read back.
    """
    out = new_run_folder(spark, "csv_ingest_job")
    return write_ingested(read_table(spark, tables_dir, CSV), CUSTOMER_COLUMNS, out)[0]


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines that cannot become customer rows, with the reason."""
    return ingest(read_table(spark, tables_dir, CSV), CUSTOMER_COLUMNS)[1]


def schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exported column's position, name and type inferred from the CSV text."""
    return infer_schema(read_table(spark, tables_dir, CSV))


# ------------------------------------------------------------ scoring requests

REQUESTS = "score_requests"


def request_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per record of every valid JSON scoring request."""
    return decode_requests(read_table(spark, tables_dir, REQUESTS), feature_types(CUSTOMER_SPEC))


def request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scoring request that cannot be decoded, with the first reason."""
    return rejected_requests(read_table(spark, tables_dir, REQUESTS), feature_types(CUSTOMER_SPEC))


# ---------------------------------------------------------------------- tuning

def grid_search_cv(spark: SparkSession, tables_dir: str, method: str = "refit") -> DataFrame:
    """Every fold AUC of the 54-setting grid.

    Each (setting, fold) AUC is that of a model fitted on the other two folds.
    By default all 162 are fitted; ``method="prefix"`` reads the n-tree models off
    18 fits of 9 trees.
    """
    prepared = _encoded_table(spark, tables_dir)
    train = prepared.train.select("id", "features", F.col("Churned").alias("label"))
    return cross_validate(train, "id", "label", method=method)


def search_results_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of fold AUC per setting, in grid order."""
    return search_results(grid_search_cv(spark, tables_dir)).drop("grid_order")


def prefix_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search results from 18 fits, scoring every tree-count prefix of each."""
    return search_results(grid_search_cv(spark, tables_dir, method="prefix")).drop("grid_order")


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best setting by mean fold AUC, refitted on all training rows, with its holdout AUC."""
    prepared = _encoded_table(spark, tables_dir)
    result = tune(prepared)
    save_unit(spark, result.unit, f"{new_run_folder(spark, 'best_model')}/model")
    counts = prepared.counts()
    b = result.best
    return spark.createDataFrame(
        [(b["maxIter"], b["maxDepth"], b["stepSize"], b["mean_auc"], result.holdout_auc, counts["train_rows"],
          counts["holdout_rows"])],
        "max_iter int, max_depth int, step_size double, mean_auc double, holdout_auc double, train_rows bigint, "
        "holdout_rows bigint",
    )


def tune_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune the attrition model: ranked settings of the search; the best is refitted and recorded."""
    out = new_run_folder(spark, "tune_job")
    result = tuning_jobs.tune_job(spark, bank_customers(spark, tables_dir), CUSTOMER_SPEC, out, f"{out}/runs")
    return result.ranked.select("max_iter", "max_depth", "step_size", "mean_auc", "std_auc", "rank")


def train_and_tune_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw labelled customers to a tuned, saved model with its holdout AUC and path."""
    out = new_run_folder(spark, "train_and_tune_job")
    summary = tuning_jobs.train_and_tune_job(spark, bank_customers(spark, tables_dir), CUSTOMER_SPEC, out)
    return summary.select("train_rows", "holdout_rows", "rejected_rows", "best_max_iter", "best_max_depth",
                          "best_step_size", "holdout_auc", "model_path")


# ------------------------------------------------------------------- streaming

def request_decode_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests decoded as a stream into typed records (rejects to their own output)."""
    out = new_run_folder(spark, "request_decode_stream")
    source, schema = stream_source(spark, tables_dir, REQUESTS)
    ss.decode_stream(spark, source, schema, feature_types(CUSTOMER_SPEC), f"{out}/out", f"{out}/checkpoint")
    return ss.read_output(spark, f"{out}/out", "records", ss.RECORD_COLUMNS)


def stream_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests scored as they arrive with a unit saved by training."""
    out, result = _train_and_save(spark, tables_dir, "stream_score_job")
    source, schema = stream_source(spark, tables_dir, REQUESTS)
    ss.score_stream(spark, source, schema, feature_types(CUSTOMER_SPEC), list(CUSTOMER_SPEC.categorical),
                    result.unit_path, f"{out}/out", f"{out}/checkpoint")
    return ss.read_output(spark, f"{out}/out", "scores", ss.SCORE_COLUMNS)


def stream_score_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests, scored records and rejects per channel over the scoring stream."""
    out, result = _train_and_save(spark, tables_dir, "stream_score_monitor")
    source, schema = stream_source(spark, tables_dir, REQUESTS)
    ss.monitor_stream(spark, source, schema, feature_types(CUSTOMER_SPEC), list(CUSTOMER_SPEC.categorical),
                      result.unit_path, f"{out}/out", f"{out}/checkpoint")
    return ss.monitor_totals(ss.read_output(spark, f"{out}/out", "monitor", ss.MONITOR_PARTS))


# ----------------------------------------------------------------- experiments

ABLATIONS = {
    "all": (),
    "no_balance": ("Balance",),
    "no_geography": ("Geography",),
    "no_balance_no_geography": ("Balance", "Geography"),
}


def ablation_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout AUC with and without the correlated Balance and Geography features."""
    return run_ablation(spark, bank_customers(spark, tables_dir), CUSTOMER_SPEC, ABLATIONS)


# Documents with quality labels: key doc_id, categories lang and source, number n_chars.
DOCUMENT_SPEC = FeatureSpec(
    key="doc_id", label="quality", features=("lang", "source", "n_chars"), categorical=("lang", "source")
)


def document_quality_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training job on a second schema: documents joined to their quality labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "n_chars")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    return train_summary(spark, documents.join(labels, "doc_id"), DOCUMENT_SPEC)


def lift_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out leavers per tenth of predicted probability under the default model, with lift."""
    ranked = holdout_risk_ranking(spark, tables_dir)
    return lift_table(ranked, "probability", "churned").orderBy("band")


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out mean predicted probability against the observed leaving rate, per tenth."""
    ranked = holdout_risk_ranking(spark, tables_dir)
    return jobs.calibration(spark, ranked, "churned").orderBy("band")


def drift_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability of each numeric feature: valid training rows against customers to score."""
    prepared = prepare(bank_customers(spark, tables_dir), CUSTOMER_SPEC)
    train = prepared.labelled.where(F.col("reject_reason").isNull() & (F.col("side") == "train"))
    return pf.population_stability(train, read_table(spark, tables_dir, PENDING), list(CUSTOMER_SPEC.numeric))


# The placeholder customer number left on many records by a migration.
PLACEHOLDER_CUSTOMER_IDS = (999999999,)


def customer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer numbers whose records disagree on any feature, placeholder numbers left out."""
    return pf.conflicting_keys(bank_customers(spark, tables_dir), "CustomerId", "id",
                               list(CUSTOMER_SPEC.features), PLACEHOLDER_CUSTOMER_IDS)


CUSTOMER_CONFLICTS_SQL = """
WITH r AS (SELECT * FROM bank_customers WHERE CustomerId <> 999999999),
v AS (SELECT CustomerId, count(*) AS versions FROM (
        SELECT DISTINCT CustomerId, CreditScore, Geography, Gender, Age, Tenure, Balance, NumOfProducts,
               HasCrCard, IsActiveMember, EstimatedSalary FROM r) AS d GROUP BY CustomerId),
k AS (SELECT CustomerId, count(DISTINCT id) AS records FROM r GROUP BY CustomerId)
SELECT v.CustomerId, k.records, v.versions FROM v JOIN k ON v.CustomerId = k.CustomerId WHERE v.versions > 1
"""


def holdout_confusion_matrix(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Held-out true and false positives and negatives of the default model, with precision and recall."""
    return confusion_matrix(holdout_risk_ranking(spark, tables_dir), "probability", "churned", threshold)
