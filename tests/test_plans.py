"""Physical-plan properties: filters reach the scan, top-k stays top-k, and
no Python runs in the hot path outside the stored-report canonicaliser."""

from __future__ import annotations

import pytest

from txaudit.plans import audits, feed, modeling, regulatory, reporting, serving


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_scan(spark, sf01):
    text = plan_of(regulatory.period_alerts(spark, sf01, 2024, 5))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,2024-05-01" in text


def test_key_lookup_reaches_scan(spark, sf01):
    text = plan_of(serving.transaction_detail(spark, sf01, "x"))
    assert "EqualTo(event_id,x)" in text


def test_top_k_is_not_a_full_sort(spark, sf01):
    for df in (regulatory.top_alerts(spark, sf01), serving.top_predictions(spark, sf01),
               serving.transaction_search(spark, sf01)):
        assert "TakeOrderedAndProject" in plan_of(df)


@pytest.mark.parametrize("job", [
    regulatory.period_alerts, regulatory.all_period_stats, serving.account_dashboard,
    feed.event_verify, feed.ledger_seal_verify, feed.event_quarantine, audits.sensitive_columns,
    audits.constraint_violations, modeling.training_set, modeling.roc_points])
def test_no_python_in_plan(spark, sf01, job):
    text = plan_of(job(spark, sf01))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_report_verify_uses_arrow_batches(spark, sf01):
    assert "ArrowEvalPython" in plan_of(reporting.report_verify(spark, sf01))
