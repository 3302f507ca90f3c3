"""Each job with a SQL statement returns exactly what the SQL states, on the
sf0.01 tables (which include dirty rows: nulls, NaN, repeated rows)."""

import os

import pytest

from creditflow.jobs import features as jf
from creditflow.jobs import history as hj
from creditflow.jobs import models as jm
from creditflow.jobs import reports as rj
from creditflow.jobs import requests as jr
from creditflow.jobs import tables as jt
from tests.oracle import assert_same

CASES = {
    "installment_features": (jf.installment_features, jf.INSTALLMENT_FEATURES_SQL),
    "collapse_payments": (jf.collapse_payments, jf.COLLAPSE_PAYMENTS_SQL),
    "comparison_flags": (jf.comparison_flags, jf.COMPARISON_FLAGS_SQL),
    "bad_status_flag": (jf.bad_status_flag, jf.BAD_STATUS_FLAG_SQL),
    "balance_features": (jf.balance_features, jf.BALANCE_FEATURES_SQL),
    "join_child_rollup": (jf.join_child_rollup, jf.JOIN_CHILD_ROLLUP_SQL),
    "previous_features": (jf.previous_features, jf.PREVIOUS_FEATURES_SQL),
    "application_features": (jf.application_features, jf.APPLICATION_FEATURES_SQL),
    "aggregate_by_segment": (jf.overdue_and_debt_by_segment, jf.AGGREGATE_BY_SEGMENT_SQL),
    "join_active_closed": (jf.join_active_closed, jf.JOIN_ACTIVE_CLOSED_SQL),
    "rename_columns": (jf.debt_statistics_active, jf.RENAME_COLUMNS_SQL),
    "category_shares": (jf.category_shares, jf.CATEGORY_SHARES_SQL),
    "presence_flag": (jf.presence_flag, jf.PRESENCE_FLAG_SQL),
    "bureau_features": (jf.bureau_features, jf.BUREAU_FEATURES_SQL),
    "join_feature_blocks": (jf.join_feature_blocks, jf.JOIN_FEATURE_BLOCKS_SQL),
    "build_training_tables": (jf.build_training_tables, jf.BUILD_TRAINING_TABLES_SQL),
    "split_by_history": (jf.split_by_history, jf.SPLIT_BY_HISTORY_SQL),
    "load_credit_tables": (jt.load_credit_tables, jt.LOAD_CREDIT_TABLES_SQL),
    "keep_columns": (jt.keep_columns, jt.KEEP_COLUMNS_SQL),
    "drop_columns": (jt.drop_columns, jt.DROP_COLUMNS_SQL),
    "select_by_type": (jt.select_by_type, jt.SELECT_BY_TYPE_SQL),
    "filter_last_applications": (jt.filter_last_applications, jt.FILTER_LAST_APPLICATIONS_SQL),
    "split_by_presence": (jt.split_by_presence, jt.SPLIT_BY_PRESENCE_SQL),
    "normalize_null_tokens": (jt.normalize_null_tokens, jt.NORMALIZE_NULL_TOKENS_SQL),
    "replace_with_null": (jt.replace_with_null, jt.REPLACE_WITH_NULL_SQL),
    "sentinel_to_null": (jt.sentinel_to_null, jt.SENTINEL_TO_NULL_SQL),
    "drop_sparse_columns": (jt.drop_sparse_columns, jt.DROP_SPARSE_COLUMNS_SQL),
    "impute_mode": (jt.impute_mode, jt.IMPUTE_MODE_SQL),
    "impute_class_mean": (jt.impute_class_mean, jt.IMPUTE_CLASS_MEAN_SQL),
    "safe_ratio": (jt.credit_to_annuity_ratio, jt.SAFE_RATIO_SQL),
    "debt_to_income_ratio": (jt.debt_to_income_ratio, jt.DEBT_TO_INCOME_RATIO_SQL),
    "distinct_rows": (jt.distinct_rows, jt.DISTINCT_ROWS_SQL),
    "group_total": (jt.group_total, jt.GROUP_TOTAL_SQL),
    "count_distinct_previous": (jt.count_distinct_previous, jt.COUNT_DISTINCT_PREVIOUS_SQL),
    "aggregate_by_spec": (jt.aggregate_by_spec, jt.AGGREGATE_BY_SPEC_SQL),
    "value_counts": (jt.value_counts, jt.VALUE_COUNTS_SQL),
    "top_value": (jt.top_value, jt.TOP_VALUE_SQL),
    "missing_profile": (jt.missing_profile, jt.MISSING_PROFILE_SQL),
    "target_rate": (jt.target_rate, jt.TARGET_RATE_SQL),
    "categorical_target_report": (jt.categorical_target_report, jt.CATEGORICAL_TARGET_REPORT_SQL),
    "class_density": (jt.class_density, jt.CLASS_DENSITY_SQL),
    "data_quality_report": (jt.data_quality_report, jt.DATA_QUALITY_REPORT_SQL),
    "feature_correlations": (jt.feature_correlations, jt.FEATURE_CORRELATIONS_SQL),
    "parse_requests": (jr.parse_requests, jr.PARSE_REQUESTS_SQL),
    "request_reject_report": (jr.request_reject_report, jr.REQUEST_REJECT_REPORT_SQL),
    "coerce_numeric": (jr.coerce_numeric, jr.COERCE_NUMERIC_SQL),
    "truncated_ratio": (jr.request_annuity_ratio, jr.TRUNCATED_RATIO_SQL),
    "one_hot_exact": (jr.one_hot_exact, jr.ONE_HOT_EXACT_SQL),
    "one_hot_contains": (jr.one_hot_contains, jr.ONE_HOT_CONTAINS_SQL),
    "lookup_codes": (jr.lookup_codes, jr.LOOKUP_CODES_SQL),
    "organisation_dictionary": (jr.organisation_dictionary, jr.ORGANISATION_DICTIONARY_SQL),
    "append_rows": (jr.append_rows, jr.APPEND_ROWS_SQL),
    "fitted_one_hot": (jr.fitted_one_hot, jr.FITTED_ONE_HOT_SQL),
    "train_test_split": (jm.train_test_split, jm.TRAIN_TEST_SPLIT_SQL),
    "downcast_numeric": (jt.downcast_numeric, jt.DOWNCAST_NUMERIC_SQL),
    "low_variance_screen": (jm.low_variance_screen, jm.LOW_VARIANCE_SCREEN_SQL),
    "class_weights": (jm.class_weights, jm.CLASS_WEIGHTS_SQL),
    "class_rebalance_sample": (jm.class_rebalance_sample, jm.CLASS_REBALANCE_SAMPLE_SQL),
    "standardize_features": (jm.standardize_features, jm.STANDARDIZE_FEATURES_SQL),
    "preprocessor_roundtrip": (jm.preprocessor_roundtrip, jm.PREPROCESSOR_ROUNDTRIP_SQL),
    "column_transform": (jm.column_transform, jm.COLUMN_TRANSFORM_SQL),
    "column_transform_in_place": (jm.column_transform_in_place, jm.COLUMN_TRANSFORM_IN_PLACE_SQL),
    "ordinal_encode": (jm.ordinal_encode, jm.ORDINAL_ENCODE_SQL),
    "label_encode": (jm.label_encode, jm.LABEL_ENCODE_SQL),
    "one_hot": (jm.one_hot, jm.ONE_HOT_SQL),
    "link_integrity_report": (rj.link_integrity_report, rj.LINK_INTEGRITY_REPORT_SQL),
    "request_drift_report": (rj.request_drift_report, rj.REQUEST_DRIFT_REPORT_SQL),
    "history_default_report": (hj.history_default_report, hj.HISTORY_DEFAULT_REPORT_SQL),
    "time_delta_report": (hj.time_delta_report, hj.TIME_DELTA_REPORT_SQL),
    "risk_factor_report": (hj.risk_factor_report, hj.RISK_FACTOR_REPORT_SQL),
    "sort_by_metric": (jt.sort_by_metric, jt.SORT_BY_METRIC_SQL),
    "category_match_report": (jr.category_match_report, jr.CATEGORY_MATCH_REPORT_SQL),
    "join_before_after": (jm.join_before_after, jm.JOIN_BEFORE_AFTER_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    job, sql = CASES[name]
    sf = os.path.join(data_root, "sf0.01")
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """The odd table set holds nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), odd, sql)
