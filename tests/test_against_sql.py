"""Each job against an independently written DuckDB statement of its result.

The statements use plain windows and direct joins as the definitions read; the
jobs use the scalable plans (map-side combined aggregates, pre-reduced joins).
They run over the copy of the tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from ledgerlint.jobs import end_to_end, history, quality
from ledgerlint.jobs import reconciliation as rec
from ledgerlint.plans import issue_table, reconciliation, staging
from ledgerlint.sources.warehouse import Warehouse, workspace_for

from oracle import compare

CASES = {
    "stage_internal": (rec.stage_internal, staging.STAGE_INTERNAL_SQL),
    "stage_billing": (rec.stage_billing, staging.STAGE_BILLING_SQL),
    "stage_billing_reference": (rec.stage_billing_reference, staging.STAGE_BILLING_REFERENCE_SQL),
    "reconcile_subscriptions": (rec.reconcile_subscriptions, reconciliation.RECONCILE_SQL),
    "reconcile_subscriptions_reference": (rec.reconcile_subscriptions_reference, reconciliation.RECONCILE_REFERENCE_SQL),
    "classify_users": (rec.classify_users, reconciliation.CLASSIFY_USERS_SQL),
    "check_status_agreement": (rec.check_status_agreement, reconciliation.CHECK_STATUS_AGREEMENT_SQL),
    "check_timing": (rec.check_timing, reconciliation.CHECK_TIMING_SQL),
    "check_timing_reference": (rec.check_timing_reference, reconciliation.CHECK_TIMING_REFERENCE_SQL),
    "categorize_issues": (rec.categorize_issues, issue_table.CATEGORIZE_ISSUES_SQL),
    "categorize_issues_reference": (rec.categorize_issues_reference, issue_table.CATEGORIZE_ISSUES_REFERENCE_SQL),
    "severity_summary": (rec.severity_summary, issue_table.SEVERITY_SUMMARY_SQL),
    "issue_prevalence": (rec.issue_prevalence, issue_table.ISSUE_PREVALENCE_SQL),
    "missing_breakdown": (rec.missing_breakdown, issue_table.MISSING_BREAKDOWN_SQL),
    "mismatch_matrix": (rec.mismatch_matrix, issue_table.MISMATCH_MATRIX_SQL),
    "timeliness_distribution": (rec.timeliness_distribution, issue_table.TIMELINESS_DISTRIBUTION_SQL),
    "plan_status_overview": (rec.plan_status_overview, issue_table.PLAN_STATUS_OVERVIEW_SQL),
    "check_existence": (rec.check_existence, rec.CHECK_EXISTENCE_SQL),
    "issues_by_start_month": (rec.issues_by_start_month, rec.ISSUES_BY_START_MONTH_SQL),
    "lag_histogram": (rec.lag_histogram, rec.LAG_HISTOGRAM_SQL),
    "flag_duplicates": (rec.flag_duplicates, rec.FLAG_DUPLICATES_SQL),
    "latest_per_key": (rec.latest_per_key, rec.LATEST_PER_KEY_SQL),
    "key_uniqueness": (rec.key_uniqueness, rec.KEY_UNIQUENESS_SQL),
    "null_issues": (rec.null_issues, rec.NULL_ISSUES_SQL),
    "value_drift": (rec.value_drift, rec.VALUE_DRIFT_SQL),
    "vocabulary_drift_pairs": (rec.vocabulary_drift_pairs, rec.VOCABULARY_DRIFT_PAIRS_SQL),
    "missing_keys": (rec.missing_keys, rec.MISSING_KEYS_SQL),
    "near_key_matches": (rec.near_key_matches, rec.NEAR_KEY_MATCHES_SQL),
    "localize_timestamps": (rec.localize_timestamps, rec.LOCALIZE_TIMESTAMPS_SQL),
    "raw_check_suite": (quality.raw_check_suite, quality.RAW_CHECK_SUITE_SQL),
    "unaccepted_values": (quality.unaccepted_values, quality.UNACCEPTED_VALUES_SQL),
    "repeated_keys": (quality.repeated_keys, quality.REPEATED_KEYS_SQL),
    "quarantine_invalid_rows": (quality.quarantine_invalid_rows, quality.QUARANTINE_INVALID_ROWS_SQL),
    "timestamp_parse_failures": (quality.timestamp_parse_failures, quality.TIMESTAMP_PARSE_FAILURES_SQL),
    "column_profile": (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    "top_repeated_users": (quality.top_repeated_users, quality.TOP_REPEATED_USERS_SQL),
    "unmapped_vocabulary": (quality.unmapped_vocabulary, quality.UNMAPPED_VOCABULARY_SQL),
    "late_arrivals": (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "dedupe_reingested_rows": (quality.dedupe_reingested_rows, quality.DEDUPE_REINGESTED_ROWS_SQL),
    "replace_raw_tables": (quality.replace_raw_tables, quality.REPLACE_RAW_TABLES_SQL),
    "append_raw_restart": (end_to_end.append_raw_restart, end_to_end.APPEND_RAW_RESTART_SQL),
    "upsert_latest_billing": (end_to_end.upsert_latest_billing, staging.STAGE_BILLING_SQL),
    "reconcile_incremental_restart": (end_to_end.reconcile_incremental_restart, end_to_end.RECONCILE_INCREMENTAL_RESTART_SQL),
    "class_summary": (rec.class_summary, rec.CLASS_SUMMARY_SQL),
    "drift_by_plan": (rec.drift_by_plan, rec.DRIFT_BY_PLAN_SQL),
    "subscription_state_history": (history.subscription_state_history, history.SUBSCRIPTION_STATE_HISTORY_SQL),
    "double_billed_periods": (history.double_billed_periods, history.DOUBLE_BILLED_PERIODS_SQL),
    "reconciliation_delta": (history.reconciliation_delta, history.RECONCILIATION_DELTA_SQL),
}

ORDERED = {
    "issue_summary": (rec.issue_summary, issue_table.ISSUE_SUMMARY_SQL),
    "run_subscription_reconciliation": (end_to_end.run_subscription_reconciliation, issue_table.ISSUE_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, odd_dir), odd_dir, sql)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_matches_sql_in_order(spark, odd_dir, name):
    job, sql = ORDERED[name]
    ok, msg = compare(job(spark, odd_dir), odd_dir, sql, ordered=True)
    assert ok, msg


def test_small_scale_matches(spark, small_dir):
    ok, msg = compare(rec.categorize_issues(spark, small_dir), small_dir, issue_table.CATEGORIZE_ISSUES_SQL)
    assert ok, msg


def test_full_run_publishes_its_checks(spark, odd_dir):
    end_to_end.run_subscription_reconciliation(spark, odd_dir)
    wh = Warehouse(spark, workspace_for(spark, odd_dir, "full_run"))
    for name, sql in {
        "existence_check": rec.CHECK_EXISTENCE_SQL,
        "status_check": reconciliation.CHECK_STATUS_AGREEMENT_SQL,
        "timing_check": reconciliation.CHECK_TIMING_SQL,
    }.items():
        ok, msg = compare(wh.read("audit", name), odd_dir, sql)
        assert ok, f"{name}: {msg}"
