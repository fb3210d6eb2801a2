"""Each query with reference SQL returns exactly what the SQL returns over
the same tables, on the regular tables and on the copy with odd rows."""

from __future__ import annotations

import pytest

from oracle import assert_same
from txaudit.plans import audits, modeling, regulatory, serving

CASES = [
    (regulatory.period_stats, regulatory.LATEST_MONTH_STATS_SQL),
    (regulatory.all_period_stats, regulatory.MONTHLY_STATS_SQL),
    (regulatory.period_alerts, regulatory.LATEST_MONTH_ALERTS_SQL),
    (regulatory.structuring_alerts, regulatory.SPLIT_AMOUNTS_WITHIN_A_DAY_SQL),
    (regulatory.alert_prior_scores, regulatory.LAST_SCORE_BEFORE_ALERTS_SQL),
    (regulatory.retried_rejections, regulatory.APPROVED_WITHIN_AN_HOUR_SQL),
    (serving.ledger_subtotals, serving.LEDGER_SUBTOTALS_SQL),
    (regulatory.top_alerts, regulatory.TOP_ALERTS_SQL),
    (regulatory.alert_counts_by_period, regulatory.ALERT_COUNTS_BY_PERIOD_SQL),
    (regulatory.customer_alert_summary, regulatory.CUSTOMER_ALERT_SUMMARY_SQL),
    (serving.transaction_detail, serving.SMALLEST_EVENT_DETAIL_SQL),
    (serving.account_profile, serving.SMALLEST_ACCOUNT_PROFILE_SQL),
    (serving.account_stats, serving.SMALLEST_ACCOUNT_STATS_SQL),
    (serving.account_dashboard, serving.ACCOUNT_DASHBOARD_SQL),
    (serving.transaction_search, serving.NEWEST_TRANSACTIONS_PAGE_SQL),
    (serving.period_transactions, serving.LATEST_MONTH_TRANSACTIONS_SQL),
    (serving.model_summary, serving.MODEL_SUMMARY_SQL),
    (serving.daily_predictions, serving.DAILY_PREDICTIONS_SQL),
    (serving.risk_bands, serving.RISK_BANDS_SQL),
    (serving.monthly_trend, serving.MONTHLY_TREND_SQL),
    (serving.top_predictions, serving.TOP_PREDICTIONS_SQL),
    (serving.report_lookup, serving.NEWEST_REPORT_LOOKUP_SQL),
    (serving.report_status, serving.NEWEST_REPORT_STATUS_SQL),
    (serving.recent_reports, serving.RECENT_REPORTS_SQL),
    (serving.integrity_panel, serving.INTEGRITY_PANEL_SQL),
    (serving.report_reconciliation, serving.REPORT_RECONCILIATION_SQL),
    (serving.customer_risk_profile, serving.CUSTOMER_RISK_PROFILE_SQL),
    (serving.prediction_drift, serving.PREDICTION_DRIFT_SQL),
    (serving.account_velocity, serving.ACCOUNT_VELOCITY_SQL),
    (audits.constraint_violations, audits.CONSTRAINT_VIOLATIONS_SQL),
    (audits.duplicate_keys, audits.DUPLICATE_KEYS_SQL),
    (audits.orphan_keys, audits.ORPHAN_KEYS_SQL),
    (audits.immutability_diff, audits.IMMUTABILITY_DIFF_SQL),
    (audits.sensitive_columns, audits.SENSITIVE_COLUMNS_SQL),
    (audits.role_privileges, audits.ROLE_PRIVILEGES_SQL),
    (audits.privilege_violations, audits.PRIVILEGE_VIOLATIONS_SQL),
    (audits.direct_pii_check, audits.DIRECT_PII_CHECK_SQL),
    (audits.audit_summary, audits.AUDIT_SUMMARY_SQL),
    (audits.security_audit, audits.SECURITY_AUDIT_SQL),
    (modeling.training_set, modeling.TRAINING_SET_SQL),
    (modeling.label_suspicious, modeling.LABEL_SUSPICIOUS_SQL),
    (modeling.time_features, modeling.TIME_FEATURES_SQL),
    (modeling.impute_mode, modeling.IMPUTE_MODE_SQL),
    (modeling.one_hot, modeling.ONE_HOT_SQL),
    (modeling.standardize, modeling.STANDARDIZE_SQL),
    (modeling.class_weights, modeling.CLASS_WEIGHTS_SQL),
    (modeling.null_profile, modeling.NULL_PROFILE_SQL),
    (modeling.amount_profile, modeling.AMOUNT_PROFILE_SQL),
    (modeling.value_counts, modeling.VALUE_COUNTS_SQL),
    (modeling.confusion_matrix, modeling.CONFUSION_MATRIX_SQL),
    (modeling.binary_metrics, modeling.BINARY_METRICS_SQL),
    (modeling.auc_gini, modeling.AUC_GINI_SQL),
    (modeling.roc_points, modeling.ROC_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
