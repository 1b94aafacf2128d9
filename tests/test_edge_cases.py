"""Hand-built users at the edges of the rules, in corrected and reference mode.

Every user has the default pro monthly plan (spelled per side, so every user also
drifts on plan), is active on both sides, starts on 2024-03-01 with no end and no
cancellation, and pays for a period starting 2024-03-01 10:00:00, all local UTC+8
wall clock. Each row below changes what its comment says.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlint.plans import issue_table, reconciliation, staging

INTERNAL = "user_id string, plan string, status string, start_date string, end_date string, last_updated string"
BILLING = (
    "customer_id string, plan_name string, status string, current_period_start string, "
    "current_period_end string, canceled_at string"
)


def i_row(user, last_updated, status="active", end_date=None, plan="PRO_MONTHLY"):
    return (user, plan, status, "2024-03-01", end_date, last_updated)


def b_row(user, start="2024-03-01 10:00:00", status="active", canceled_at=None, plan="Pro Monthly", end="2024-03-31 10:00:00"):
    return (user, plan, status, start, end, canceled_at)


INTERNAL_ROWS = [
    i_row("E01", "2024-03-01 10:30:00"),  # lag 1800
    i_row("E02", "2024-03-01 12:00:00"),  # lag exactly 7200
    i_row("E03", "2024-03-01 12:00:01"),  # lag 7201
    i_row("E04", "2024-03-01 09:30:00"),  # activated before payment, within tolerance
    i_row("E05", "2024-03-01 04:00:00"),  # activated six hours before payment
    i_row("E06", "2024-03-01 08:30:00"),  # same local day, different UTC day
    i_row("E07", "2024-03-02 00:30:00"),  # different local day, same UTC day
    i_row("E08", "2024-03-21 09:00:00", status="canceled", end_date="2024-03-21"),
    i_row("E09", "2024-03-01 10:00:00"),
    i_row("E09", "2024-03-21 09:00:00", status="canceled", end_date="2024-03-21"),
    i_row("E10", "2024-03-01 10:00:00"),  # no billing row
    i_row("E12", "2024-03-01 10:30:00"),
    i_row("E13", "2024-03-01 10:30:00", status="paused"),  # status outside the mapping
    i_row("E14", "2024-03-01 10:30:00"),
    i_row("E14", None, status="trial"),  # NULL update time
]

BILLING_ROWS = [
    b_row("E01"),
    b_row("E02"),
    b_row("E03"),
    b_row("E04"),
    b_row("E05"),
    b_row("E06", start="2024-03-01 07:30:00"),
    b_row("E07", start="2024-03-01 23:30:00"),
    b_row("E08", start="2024-03-01 00:00:00", status="past_due"),
    b_row("E09", start="2024-03-01 00:00:00", status="canceled", canceled_at="2024-03-21 09:00:00"),
    b_row("E11"),  # no internal row
    b_row("E12"),
    b_row("E12", start="2024-02-01 10:00:00", status="past_due", end="2024-03-01 10:00:00"),  # earlier period
    b_row("E13", plan="Enterprise"),  # plan outside the mapping
    b_row("E14"),
]

# Lookup values as the subscription seeds define them.
PLAN_MAPPING = [("Trial", "TRIAL"), ("Basic Monthly", "BASIC_MONTHLY"), ("Pro Monthly", "PRO_MONTHLY"), ("Pro Annual", "PRO_ANNUAL")]
STATUS_MAPPING = [("active", "ACTIVE"), ("trial", "TRIAL"), ("canceled", "CANCELED"), ("past_due", "PAST_DUE")]
CATALOGUE = [
    ("p1", "missing_in_billing", "major_business_impact"),
    ("p1", "missing_in_internal", "major_business_impact"),
    ("p1", "status_mismatch", "major_business_impact"),
    ("p1", "timestamp_difference", "major_business_impact"),
    ("p1", "duplicate_in_billing", "major_business_impact"),
    ("p2", "duplicate_in_internal", "major_internal_impact"),
    ("p2", "null_values_in_internal", "minor_internal_impact"),
    ("p2", "null_values_in_billing", "minor_business_impact"),
    ("p2", "column_names_misaligned", "minor_business_impact"),
    ("p3", "plan_values_misaligned", "minor_internal_impact"),
    ("p3", "status_values_misaligned", "minor_internal_impact"),
]

CODES = {
    "MB": "missing_in_billing",
    "MI": "missing_in_internal",
    "SM": "status_mismatch",
    "TD": "timestamp_difference",
    "DB": "duplicate_in_billing",
    "DI": "duplicate_in_internal",
    "NI": "null_values_in_internal",
    "NB": "null_values_in_billing",
    "PV": "plan_values_misaligned",
    "SV": "status_values_misaligned",
}

# Issues beyond PV, NI and NB, and which of NI and NB a user lacks.
EXPECTED = {
    "reference": {
        "E01": "SM", "E02": "SM", "E03": "SM TD", "E04": "SM TD", "E05": "SM TD", "E06": "SM TD",
        "E07": "SM", "E08": "SV", "E09": "DI SM", "E10": "MB SM TD SV", "E11": "MI SM TD SV",
        "E12": "DB SM TD SV", "E13": "SM SV", "E14": "DI TD SV",
    },
    "corrected": {
        "E01": "", "E02": "", "E03": "TD", "E04": "", "E05": "TD", "E06": "", "E07": "",
        "E08": "SM SV", "E09": "DI", "E10": "MB SV", "E11": "MI SV", "E12": "DB SV", "E13": "SV", "E14": "DI",
    },
}
NO_NI = {"E08", "E11"}
NO_NB = {"E09", "E10"}

SPEEDS = {
    "corrected": {
        "E01": "same_day_activate", "E02": "same_day_activate", "E03": "same_day_activate",
        "E04": "late_payment", "E05": "late_payment", "E06": "same_day_activate", "E07": "cross_day_activate",
        "E08": "same_day_activate", "E09": "same_day_activate", "E10": "-", "E11": "-",
        "E12": "same_day_activate", "E13": "same_day_activate", "E14": "same_day_activate",
    },
    "reference": {"E06": "cross_day_activate", "E07": "same_day_activate", "E14": "-"},
}


@pytest.fixture(scope="module")
def inputs(spark):
    return {
        "internal": spark.createDataFrame(INTERNAL_ROWS, INTERNAL),
        "billing": spark.createDataFrame(BILLING_ROWS, BILLING),
        "plans": F.broadcast(spark.createDataFrame(PLAN_MAPPING, "billing_plan string, internal_plan string")),
        "statuses": F.broadcast(spark.createDataFrame(STATUS_MAPPING, "original_status string, mapped_status string")),
        "catalogue": F.broadcast(spark.createDataFrame(CATALOGUE, "category string, dq_issue string, dq_issue_risk_level string")),
    }


def _reconciled(inputs, mode):
    si = staging.stage_internal(inputs["internal"], inputs["statuses"], mode)
    sb = staging.stage_billing_for(mode)(inputs["billing"], inputs["plans"], inputs["statuses"])
    return reconciliation.reconcile(si, sb, mode).select(*reconciliation.RECONCILED_COLUMNS)


@pytest.mark.parametrize("mode", ["corrected", "reference"])
def test_issue_sets(spark, inputs, mode):
    rec = _reconciled(inputs, mode)
    issues = issue_table.categorize_issues(rec, inputs["internal"], inputs["billing"], inputs["catalogue"], mode)
    got: dict[str, set[str]] = {}
    for r in issues.collect():
        got.setdefault(r["user_id"], set()).add(r["dq_issue"])
    for user, extra in EXPECTED[mode].items():
        want = {CODES[c] for c in extra.split()} | {CODES["PV"]}
        if user not in NO_NI:
            want.add(CODES["NI"])
        if user not in NO_NB:
            want.add(CODES["NB"])
        assert got.get(user, set()) == want, user


@pytest.mark.parametrize("mode", ["corrected", "reference"])
def test_activation_speeds(spark, inputs, mode):
    rows = _reconciled(inputs, mode).collect()
    speeds: dict[str, set[str]] = {}
    for r in rows:
        speeds.setdefault(r["user_id"], set()).add(r["activation_speed"])
    for user, speed in SPEEDS[mode].items():
        assert speed in speeds[user], user
    if mode == "reference":
        # Both billing periods are kept: one same-day row, one a month late.
        assert speeds["E12"] == {"same_day_activate", "cross_day_activate"}
        lags = sorted(r["lag_seconds"] for r in rows if r["user_id"] == "E12")
        assert lags == [1800, 2507400]
    else:
        assert sum(1 for r in rows if r["user_id"] == "E12") == 1


def test_tolerance_is_inclusive(spark, inputs):
    rows = {r["user_id"]: r for r in _reconciled(inputs, "corrected").collect()}
    assert rows["E02"]["lag_seconds"] == 7200 and rows["E02"]["activation_timeliness"] == "reasonable_timeline"
    assert rows["E03"]["lag_seconds"] == 7201 and rows["E03"]["activation_timeliness"] == "late_activation"
    assert rows["E04"]["lag_seconds"] == -1800
    assert rows["E10"]["lag_seconds"] == 0 and rows["E10"]["missing_in_billing"]
    assert rows["E11"]["missing_in_internal"] and not rows["E11"]["missing_in_billing"]


@pytest.mark.parametrize("mode", ["corrected", "reference"])
def test_state_paths_agree_on_edge_users(spark, inputs, mode):
    from ledgerlint.plans import user_state

    rec = _reconciled(inputs, mode)
    joined = issue_table.categorize_issues(rec, inputs["internal"], inputs["billing"], inputs["catalogue"], mode)
    if mode == "corrected":
        state = user_state.user_state(inputs["internal"], inputs["billing"])
        from_state = user_state.issues_from_state(state, inputs["plans"], inputs["statuses"], inputs["catalogue"])
    else:
        state = user_state.legacy_state(inputs["internal"], inputs["billing"], inputs["statuses"])
        from_state = user_state.legacy_issues_from_state(state, inputs["statuses"], inputs["catalogue"])
    assert sorted(tuple(r) for r in from_state.collect()) == sorted(tuple(r) for r in joined.collect())


def test_columns_with_different_names_are_listed(spark, small_dir):
    from ledgerlint.jobs import quality

    assert {tuple(r) for r in quality.column_name_drift(spark, small_dir).collect()} == {
        ("user_id", "customer_id"),
        ("plan", "plan_name"),
        ("start_date", "current_period_start"),
        ("end_date", "current_period_end"),
        ("last_updated", None),
        (None, "canceled_at"),
    }


def test_raw_tables_lose_their_copies(spark, odd_dir):
    from ledgerlint.jobs import quality
    from ledgerlint.sources.warehouse import Warehouse, workspace_for

    kept = quality.dedupe_reingested_rows(spark, odd_dir).groupBy("table_name").count().collect()
    raw = Warehouse(spark, workspace_for(spark, odd_dir))
    assert {r["table_name"]: r["count"] for r in kept} == {t: raw.read("raw", t).count() for t in ("internal_subscriptions", "billing_subscriptions")}


def test_runs_are_told_apart_by_snapshot_date(spark, odd_dir):
    from ledgerlint.jobs import history
    from ledgerlint.sources.warehouse import Warehouse, workspace_for

    history.reconciliation_delta(spark, odd_dir)
    runs = Warehouse(spark, workspace_for(spark, odd_dir, "reconciliation_runs"))
    days = [str(runs.read("core", f"cleaned_subscriptions{end}").first()["dw_snapshot_date"]) for end in ("_2025_03_31", "")]
    assert days[0] == "2025-03-31" != days[1]
