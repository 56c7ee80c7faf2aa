"""Each report equals its SQL statement run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from churnlab.plans import catalog
from tests.conftest import assert_same_rows, tables_dir

CHECKS = [
    (catalog.holdout_split_report, catalog.HOLDOUT_SPLIT_SQL),
    (catalog.fold_assignment_report, catalog.FOLD_ASSIGNMENT_SQL),
    (catalog.string_index_report, catalog.STRING_INDEX_SQL),
    (catalog.one_hot_encode_report, catalog.ONE_HOT_ENCODE_SQL),
    (catalog.assemble_features_report, catalog.ASSEMBLE_FEATURES_SQL),
    (catalog.feature_encoding_report, catalog.FEATURE_ENCODING_SQL),
    (catalog.training_table_report, catalog.TRAINING_TABLE_SQL),
    (catalog.row_count_report, catalog.ROW_COUNT_SQL),
    (catalog.select_columns_report, catalog.SELECT_COLUMNS_SQL),
    (catalog.rename_label_report, catalog.RENAME_LABEL_SQL),
    (catalog.drop_columns_report, catalog.DROP_COLUMNS_SQL),
    (catalog.head_rows_report, catalog.HEAD_ROWS_SQL),
    (catalog.tail_rows_report, catalog.TAIL_ROWS_SQL),
    (catalog.summary_stats_report, catalog.SUMMARY_STATS_SQL),
    (catalog.null_counts_report, catalog.NULL_COUNTS_SQL),
    (catalog.distinct_values_report, catalog.DISTINCT_VALUES_SQL),
    (catalog.drop_duplicates_report, catalog.DROP_DUPLICATES_SQL),
    (catalog.duplicate_check_report, catalog.DUPLICATE_CHECK_SQL),
    (catalog.correlation_matrix_report, catalog.CORRELATION_MATRIX_SQL),
    (catalog.label_rate_by_category_report, catalog.LABEL_RATE_BY_CATEGORY_SQL),
    (catalog.frequent_values_report, catalog.FREQUENT_VALUES_SQL),
    (catalog.profile_job, catalog.PROFILE_JOB_SQL),
    (catalog.top_runs_report, catalog.TOP_RUNS_SQL),
    (catalog.best_run_per_experiment_report, catalog.BEST_RUN_PER_EXPERIMENT_SQL),
    (catalog.run_comparison_report, catalog.RUN_COMPARISON_SQL),
    (catalog.roc_auc_report, catalog.ROC_AUC_SQL),
    (catalog.gbt_stump_report, catalog.GBT_STUMP_SQL),
    (catalog.encoder_fit_job, catalog.ENCODER_FIT_JOB_SQL),
    (catalog.vocabulary_drift, catalog.VOCABULARY_DRIFT_SQL),
    (catalog.score_input_validation, catalog.SCORE_INPUT_VALIDATION_SQL),
    (catalog.inference_table, catalog.INFERENCE_TABLE_SQL),
    (catalog.customer_conflicts, catalog.CUSTOMER_CONFLICTS_SQL),
]


@pytest.mark.parametrize("report,sql", CHECKS, ids=[c[0].__name__ for c in CHECKS])
def test_report_matches_sql(spark, duck, report, sql):
    assert_same_rows(report(spark, tables_dir("sf0.01")), duck, sql)
