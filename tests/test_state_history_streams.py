"""Per-user state, the history by extract day, approximate reports and streaming jobs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerlint.jobs import reconciliation as rec
from ledgerlint.plans import issue_table, reconciliation, staging, user_state
from ledgerlint.plans.models import SubscriptionModels


def _issues(ri, rb, m):
    si = staging.stage_internal(ri, m.status_mapping)
    sb = staging.stage_billing(rb, m.plan_mapping, m.status_mapping)
    r = reconciliation.reconcile(si, sb).select(*reconciliation.RECONCILED_COLUMNS)
    return issue_table.categorize_issues(r, ri, rb, m.catalogue)


def test_state_gives_the_issue_table(spark, small_dir):
    m = SubscriptionModels(spark, small_dir)
    state = user_state.user_state(m.raw_internal, m.raw_billing)
    got = Counter(tuple(r) for r in user_state.issues_from_state(state, m.plan_mapping, m.status_mapping, m.catalogue).collect())
    assert got == Counter(tuple(r) for r in m.issues.collect())


def test_approximate_users_per_issue(spark, small_dir):
    exact = {r[0]: r[1] for r in rec.categorize_issues(spark, small_dir).groupBy("dq_issue").count().collect()}
    approx = {r[0]: r[1] for r in rec.approx_users_per_issue(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for code, n in exact.items():
        if n < 1000:
            assert approx[code] == n
        else:
            assert abs(approx[code] - n) <= 0.05 * n


def test_approximate_lag_quantiles_rank_error(spark, small_dir):
    r = rec.reconcile_subscriptions(spark, small_dir).where(F.col("activation_speed") != "-")
    lags: dict = {}
    for row in r.select("plan", "lag_seconds").collect():
        lags.setdefault(row[0], []).append(row[1])
    for row in rec.approx_lag_quantiles(spark, small_dir).collect():
        values = sorted(lags[row["plan"]])
        assert row["n"] == len(values)
        target = row["p"] * len(values)
        below = sum(v < row["lag_seconds"] for v in values)
        at_or_below = sum(v <= row["lag_seconds"] for v in values)
        assert below - 0.01 * len(values) - 1 <= target <= at_or_below + 0.01 * len(values) + 1


def _land(df, folder, files=3):
    df.repartition(files, "dw_id").write.parquet(folder)
    return folder


def test_alerts_are_given_once_and_withdrawn(spark, workspace):
    """Late and replayed rows of customers made up for the test."""
    from ledgerlint.streaming.alerts import activation_alerts_stream

    internal = "user_id string, start_date string, end_date string, last_updated string"
    billing = "customer_id string, current_period_start string"
    folders = {name: f"{workspace}/landing/{name}" for name in ("internal", "billing")}

    def arrive(users, payments):
        spark.createDataFrame(users, internal).coalesce(1).write.mode("append").parquet(folders["internal"])
        spark.createDataFrame(payments, billing).coalesce(1).write.mode("append").parquet(folders["billing"])
        found = activation_alerts_stream(spark, *folders.values(), f"{workspace}/s", max_files_per_trigger=1)
        return sorted((r["customer_id"], str(r["paid_at"]), r["activated_at"] and str(r["activated_at"])) for r in found.collect())

    paid = [(c, "2024-03-01 10:00:00") for c in "abcde"] + [(None, "2024-03-01 10:00:00"), ("a", "2024-02-30 10:00:00")]
    users = [
        ("a", None, None, "2024-03-01 12:00:00"),
        ("b", None, "9999-12-31", "2024-03-01 12:00:01"),
        ("c", "2024-03-02", "2024-04-01", "2024-03-01 09:00:00"),
        ("d", "2024-3-1", "2024-04-01", "2024-03-01 09:00:00"),
    ]
    at = "2024-03-01 02:00:00"
    expected = [("b", at, "2024-03-01 04:00:01"), ("c", at, "2024-03-01 16:00:00"), ("d", at, None), ("e", at, None)]
    assert arrive(users, paid) == expected
    assert arrive(users[1:3], paid[:5]) == expected  # replayed
    late = [("b", None, None, "2024-03-01 11:59:59"), ("c", None, None, "2024-03-01 15:00:00")]
    assert arrive(late, [("e", "2024-01-01 00:00:00")]) == [
        ("c", at, "2024-03-01 07:00:00"), ("d", at, None), ("e", "2023-12-31 16:00:00", None), ("e", at, None)
    ]
