"""A 143-user cohort whose legacy-rule issue counts are the published ones.

Users are ``U`` + (1000 + n). Internal rows start on 2024-03-01; cancelled ones end
and update 20 days later; billing periods start ``lag`` seconds before 2024-03-01
00:00:00 local time and run 30 days. Values are made up to fit the counts.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlint.plans import issue_table, reconciliation, staging

from test_edge_cases import BILLING, CATALOGUE, INTERNAL, PLAN_MAPPING, STATUS_MAPPING

A = dt.datetime(2024, 3, 1)
LABEL = {"PRO_MONTHLY": "Pro Monthly", "TRIAL": "Trial", "PRO_ANNUAL": "Pro Annual", "BASIC_MONTHLY": "Basic Monthly"}

# (first n, last n, plan, internal status or None, billing status or None)
COHORTS = [
    (1, 57, "PRO_MONTHLY", "active", "active"),
    (58, 85, "PRO_MONTHLY", "canceled", "canceled"),
    (86, 91, "PRO_MONTHLY", "active", "canceled"),
    (92, 97, "PRO_MONTHLY", "canceled", "past_due"),
    (98, 125, "TRIAL", "trial", "active"),
    (126, 129, "PRO_MONTHLY", "active", None),
    (130, 135, "TRIAL", "trial", None),
    (136, 139, "PRO_ANNUAL", None, "active"),
    (140, 142, "PRO_MONTHLY", None, "active"),
    (143, 143, "BASIC_MONTHLY", None, "active"),
]


def lag(n: int) -> int:
    if n <= 45:
        return 1800
    if n <= 60:
        return -1800
    if n <= 107:
        return 21600
    if n <= 125:
        return -21600
    return 0


def text(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S")


def cohort_rows():
    internal, billing = [], []
    later = A + dt.timedelta(days=20)
    for first, last, plan, i_status, b_status in COHORTS:
        for n in range(first, last + 1):
            user = f"U{1000 + n}"
            if i_status:
                ended = i_status == "canceled"
                internal.append(
                    (user, plan, i_status, "2024-03-01", later.strftime("%Y-%m-%d") if ended else None, text(later if ended else A))
                )
                if 58 <= n <= 65:
                    internal.append((user, plan, "active", "2024-03-01", None, text(A)))
            if b_status:
                start = A - dt.timedelta(seconds=lag(n))
                cancelled = text(later) if b_status == "canceled" else None
                billing.append((user, LABEL[plan], b_status, text(start), text(start + dt.timedelta(days=30)), cancelled))
    return internal, billing


PUBLISHED = {
    "missing_in_billing": 10,
    "missing_in_internal": 8,
    "status_mismatch": 103,
    "timestamp_difference": 98,
    "duplicate_in_internal": 8,
    "null_values_in_internal": 109,
    "null_values_in_billing": 99,
    "plan_values_misaligned": 143,
    "status_values_misaligned": 58,
}


@pytest.mark.parametrize("mode", ["reference", "corrected"])
def test_cohort_counts(spark, mode):
    internal_rows, billing_rows = cohort_rows()
    assert (len(internal_rows), len(billing_rows)) == (143, 133)
    internal = spark.createDataFrame(internal_rows, INTERNAL)
    billing = spark.createDataFrame(billing_rows, BILLING)
    plans = F.broadcast(spark.createDataFrame(PLAN_MAPPING, "billing_plan string, internal_plan string"))
    statuses = F.broadcast(spark.createDataFrame(STATUS_MAPPING, "original_status string, mapped_status string"))
    catalogue = F.broadcast(spark.createDataFrame(CATALOGUE, "category string, dq_issue string, dq_issue_risk_level string"))
    si = staging.stage_internal(internal, statuses, mode)
    sb = staging.stage_billing_for(mode)(billing, plans, statuses)
    rec = reconciliation.reconcile(si, sb, mode).select(*reconciliation.RECONCILED_COLUMNS)
    issues = issue_table.categorize_issues(rec, internal, billing, catalogue, mode)
    counts = Counter(r["dq_issue"] for r in issues.collect())
    want = dict(PUBLISHED)
    if mode == "corrected":
        want.update(status_mismatch=40, timestamp_difference=65)
    assert dict(counts) == want
    if mode == "reference":
        pairs = Counter(r["status_pair"] for r in reconciliation.check_status_agreement(rec).collect())
        assert pairs == {"ACTIVE_CANCELED": 6, "CANCELED_PAST_DUE": 6, "TRIAL_ACTIVE": 28}
        assert sum(counts[c] for c in ("missing_in_billing", "missing_in_internal", "status_mismatch", "timestamp_difference")) == 219


def test_cohort_counts_through_user_state(spark):
    from ledgerlint.plans import user_state

    internal_rows, billing_rows = cohort_rows()
    internal = spark.createDataFrame(internal_rows, INTERNAL)
    billing = spark.createDataFrame(billing_rows, BILLING)
    plans = F.broadcast(spark.createDataFrame(PLAN_MAPPING, "billing_plan string, internal_plan string"))
    statuses = F.broadcast(spark.createDataFrame(STATUS_MAPPING, "original_status string, mapped_status string"))
    catalogue = F.broadcast(spark.createDataFrame(CATALOGUE, "category string, dq_issue string, dq_issue_risk_level string"))
    state = user_state.user_state(internal, billing)
    counts = Counter(r["dq_issue"] for r in user_state.issues_from_state(state, plans, statuses, catalogue).collect())
    assert dict(counts) == {**PUBLISHED, "status_mismatch": 40, "timestamp_difference": 65}


def test_legacy_cohort_counts_through_user_state(spark):
    from ledgerlint.plans import user_state

    internal_rows, billing_rows = cohort_rows()
    internal = spark.createDataFrame(internal_rows, INTERNAL)
    billing = spark.createDataFrame(billing_rows, BILLING)
    statuses = F.broadcast(spark.createDataFrame(STATUS_MAPPING, "original_status string, mapped_status string"))
    catalogue = F.broadcast(spark.createDataFrame(CATALOGUE, "category string, dq_issue string, dq_issue_risk_level string"))
    state = user_state.legacy_state(internal, billing, statuses)
    counts = Counter(r["dq_issue"] for r in user_state.legacy_issues_from_state(state, statuses, catalogue).collect())
    assert dict(counts) == PUBLISHED
