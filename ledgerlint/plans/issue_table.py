"""The graded data-quality issue table and the reports built on it.

Issue rules (corrected mode): the two missing flags and the two duplicate flags of
the reconciliation; ``status_mismatch`` when the mapped statuses disagree;
``timestamp_difference`` for a late activation; NULL end dates and cancellation
times in any raw row; and drift between the raw plan and status text of a user's
latest internal row and any of its billing rows. Reference mode inverts the status
rule and flags every row that is not both same-day and reasonable (the legacy
rules).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.operators.issues import explode_issues, null_issues, union_issues, value_drift
from ledgerlint.operators.lookups import attach_severity
from ledgerlint.plans.reconciliation import RECONCILE_REFERENCE_SQL, RECONCILE_SQL
from ledgerlint.plans.staging import (
    CORRECTED,
    LATEST_INTERNAL_REFERENCE_SQL,
    LATEST_INTERNAL_SQL,
    _check_mode,
    latest_internal,
)

ISSUE_COLUMNS = ("user_id", "category", "dq_issue", "dq_issue_risk_level")

DRIFT_PAIRS = (
    ("plan", "plan_name", vocab.PLAN_VALUES_MISALIGNED),
    ("status", "status", vocab.STATUS_VALUES_MISALIGNED),
)


def reconciliation_issues(reconciled: DataFrame, mode: str = CORRECTED) -> DataFrame:
    """Issues read off reconciled rows: missing, duplicate, status and timing rules."""
    _check_mode(mode)
    if mode == CORRECTED:
        status_rule = F.col("mismatched_status") != F.lit(vocab.ABSENT_LABEL)
        timing_rule = F.col("activation_timeliness") == F.lit(vocab.LATE_ACTIVATION)
    else:
        status_rule = F.col("mismatched_status") == F.lit(vocab.ABSENT_LABEL)
        timing_rule = ~(
            (F.col("activation_speed") == F.lit(vocab.SAME_DAY))
            & (F.col("activation_timeliness") == F.lit(vocab.REASONABLE))
        )
    rules = [
        (vocab.MISSING_IN_BILLING, F.col("missing_in_billing")),
        (vocab.MISSING_IN_INTERNAL, F.col("missing_in_internal")),
        (vocab.STATUS_MISMATCH, status_rule),
        (vocab.TIMESTAMP_DIFFERENCE, timing_rule),
        (vocab.DUPLICATE_IN_BILLING, F.col("duplicate_billing_record")),
        (vocab.DUPLICATE_IN_INTERNAL, F.col("duplicate_internal_record")),
    ]
    return explode_issues(reconciled, "user_id", rules)


def raw_null_issues(raw_internal: DataFrame, raw_billing: DataFrame) -> DataFrame:
    """Users with a NULL end date in any raw internal row or a NULL cancellation in any raw billing row."""
    return null_issues(raw_internal, "user_id", "end_date", vocab.NULL_VALUES_IN_INTERNAL).unionByName(
        null_issues(raw_billing, "customer_id", "canceled_at", vocab.NULL_VALUES_IN_BILLING)
    )


def raw_value_drift(raw_internal: DataFrame, raw_billing: DataFrame, mode: str = CORRECTED) -> DataFrame:
    """Users whose latest raw internal plan or status text differs from some billing row, or who lack a side."""
    latest = latest_internal(raw_internal, mode)
    return value_drift(latest, raw_billing, "user_id", "customer_id", DRIFT_PAIRS)


def categorize_issues(
    reconciled: DataFrame,
    raw_internal: DataFrame,
    raw_billing: DataFrame,
    catalogue: DataFrame,
    mode: str = CORRECTED,
) -> DataFrame:
    """One row per (user, issue), graded from the catalogue; codes absent from it are dropped."""
    issues = union_issues(
        reconciliation_issues(reconciled, mode),
        raw_null_issues(raw_internal, raw_billing),
        raw_value_drift(raw_internal, raw_billing, mode),
    )
    return attach_severity(issues, catalogue).select(*ISSUE_COLUMNS)


def issue_summary(issues: DataFrame) -> DataFrame:
    """Users per issue with priority and risk level, in report order.

    Order: category ascending, users descending, issue code ascending. The summary
    has one row per catalogued issue, so it is sorted in a single partition rather
    than range-partitioned (which would cost a sampling pass).
    """
    return (
        issues.groupBy("category", "dq_issue", "dq_issue_risk_level")
        .agg(F.count(F.lit(1)).alias("users"))
        .repartition(1)
        .sortWithinPartitions(F.col("category").asc(), F.col("users").desc(), F.col("dq_issue").asc())
    )


def percent_half_up(part: str, whole: str, precision: int) -> Column:
    """100 * part / whole rounded half up to two decimals, computed exactly in integers."""
    hundredths = F.expr(f"({part} * 20000 + {whole}) div (2 * {whole})")
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def severity_summary(issues: DataFrame) -> DataFrame:
    """Per priority: issue rows, distinct users (NULL one user) and users with several issues."""
    per_user = issues.groupBy("category", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("category").agg(
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("n") >= 2).alias("multi_issue_users"),
    )


def issue_prevalence(issues: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Share of all reconciled users carrying each issue, in percent to two decimals."""
    total = reconciled.agg(F.count(F.lit(1))).scalar()
    per_issue = issues.groupBy("dq_issue").agg(F.count(F.lit(1)).alias("users"))
    out = per_issue.withColumn("all_users", total)
    return out.select("dq_issue", "users", "all_users", percent_half_up("users", "all_users", 7).alias("pct"))


def missing_breakdown(reconciled: DataFrame) -> DataFrame:
    """One-sided users by the side they are missing from, their plan and the present side's status."""
    one_sided = reconciled.where(F.col("missing_in_billing") | F.col("missing_in_internal"))
    return one_sided.groupBy(
        F.when(F.col("missing_in_billing"), F.lit("billing")).otherwise(F.lit("internal")).alias("missing_side"),
        F.col("plan"),
        F.when(F.col("missing_in_billing"), F.col("internal_status")).otherwise(F.col("billing_status")).alias("status"),
    ).agg(F.count(F.lit(1)).alias("users"))


def mismatch_matrix(reconciled: DataFrame) -> DataFrame:
    """Users per disagreeing (internal, billing) status pair."""
    return (
        reconciled.where(F.col("mismatched_status") != F.lit(vocab.ABSENT_LABEL))
        .groupBy("internal_status", "billing_status")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def timeliness_distribution(reconciled: DataFrame) -> DataFrame:
    """Users per (speed, timeliness) with their percentage of all reconciled rows."""
    per = reconciled.groupBy("activation_speed", "activation_timeliness").agg(F.count(F.lit(1)).alias("users"))
    out = per.withColumn("__all", F.sum("users").over(Window.partitionBy()))
    return out.select(
        "activation_speed", "activation_timeliness", "users", percent_half_up("users", "__all", 5).alias("pct")
    )


def plan_status_overview(reconciled: DataFrame, issues: DataFrame) -> DataFrame:
    """Reconciled users per (plan, internal status, billing status) and how many carry a p1 issue.

    A NULL id is one user here, as in the issue table, so the match is NULL-safe.
    """
    p1 = (
        issues.where(F.col("category") == F.lit("p1"))
        .select(F.col("user_id").alias("__p1_user"))
        .distinct()
        .withColumn("__is_p1", F.lit(True))
    )
    flagged = reconciled.join(p1, reconciled["user_id"].eqNullSafe(p1["__p1_user"]), "left")
    return flagged.groupBy("plan", "internal_status", "billing_status").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.coalesce(F.col("__is_p1"), F.lit(False))).alias("p1_users"),
    )


_CATEGORIZE_ISSUES_SQL = """
WITH r AS ({reconcile}),
latest AS ({latest}),
drift AS (
  SELECT coalesce(l.user_id, b.customer_id) AS user_id,
         (l.user_id IS NULL OR b.customer_id IS NULL OR l.plan <> b.plan_name) AS plan_drift,
         (l.user_id IS NULL OR b.customer_id IS NULL OR l.status <> b.status) AS status_drift
  FROM latest l FULL OUTER JOIN billing_subscriptions b ON l.user_id = b.customer_id
),
found AS (
  SELECT user_id, 'missing_in_billing' AS dq_issue FROM r WHERE missing_in_billing
  UNION SELECT user_id, 'missing_in_internal' FROM r WHERE missing_in_internal
  UNION SELECT user_id, 'status_mismatch' FROM r WHERE {status_rule}
  UNION SELECT user_id, 'timestamp_difference' FROM r WHERE {timing_rule}
  UNION SELECT user_id, 'duplicate_in_billing' FROM r WHERE duplicate_billing_record
  UNION SELECT user_id, 'duplicate_in_internal' FROM r WHERE duplicate_internal_record
  UNION SELECT user_id, 'null_values_in_internal' FROM internal_subscriptions WHERE end_date IS NULL
  UNION SELECT customer_id, 'null_values_in_billing' FROM billing_subscriptions WHERE canceled_at IS NULL
  UNION SELECT user_id, 'plan_values_misaligned' FROM drift WHERE plan_drift
  UNION SELECT user_id, 'status_values_misaligned' FROM drift WHERE status_drift
)
SELECT f.user_id, c.category, f.dq_issue, c.dq_issue_risk_level
FROM found f
JOIN (SELECT DISTINCT category, dq_issue, dq_issue_risk_level FROM user_dq_issue_category) c
  ON f.dq_issue = c.dq_issue
"""

# DuckDB SQL: the graded issue table.
CATEGORIZE_ISSUES_SQL = _CATEGORIZE_ISSUES_SQL.format(
    reconcile=RECONCILE_SQL,
    latest=LATEST_INTERNAL_SQL,
    status_rule="mismatched_status <> '-'",
    timing_rule="activation_timeliness = 'late_activation'",
)
# DuckDB SQL: the issue table with the legacy rules.
CATEGORIZE_ISSUES_REFERENCE_SQL = _CATEGORIZE_ISSUES_SQL.format(
    reconcile=RECONCILE_REFERENCE_SQL,
    latest=LATEST_INTERNAL_REFERENCE_SQL,
    status_rule="mismatched_status = '-'",
    timing_rule="NOT (activation_speed = 'same_day_activate' AND activation_timeliness = 'reasonable_timeline')",
)

# DuckDB SQL: users per issue, in report order.
ISSUE_SUMMARY_SQL = f"""
SELECT category, dq_issue, dq_issue_risk_level, count(*) AS users
FROM ({CATEGORIZE_ISSUES_SQL}) i
GROUP BY category, dq_issue, dq_issue_risk_level
ORDER BY category ASC, users DESC, dq_issue ASC
"""

# DuckDB SQL: per priority, issue rows, distinct users and users with several issues.
SEVERITY_SUMMARY_SQL = f"""
SELECT category, sum(n) AS occurrences, count(*) AS users, count(*) FILTER (WHERE n >= 2) AS multi_issue_users
FROM (SELECT category, user_id, count(*) AS n FROM ({CATEGORIZE_ISSUES_SQL}) i GROUP BY category, user_id) u
GROUP BY category
"""

# DuckDB SQL: share of reconciled users per issue, half up to two decimals.
ISSUE_PREVALENCE_SQL = f"""
WITH i AS ({CATEGORIZE_ISSUES_SQL}), t AS (SELECT count(*) AS all_users FROM ({RECONCILE_SQL}) r)
SELECT dq_issue, count(*) AS users, any_value(t.all_users) AS all_users,
       CAST(((count(*) * 20000 + any_value(t.all_users)) // (2 * any_value(t.all_users))) / 100.0 AS DECIMAL(7,2)) AS pct
FROM i, t GROUP BY dq_issue
"""

# DuckDB SQL: one-sided users by missing side, plan and present status.
MISSING_BREAKDOWN_SQL = f"""
SELECT CASE WHEN missing_in_billing THEN 'billing' ELSE 'internal' END AS missing_side, plan,
       CASE WHEN missing_in_billing THEN internal_status ELSE billing_status END AS status, count(*) AS users
FROM ({RECONCILE_SQL}) r WHERE missing_in_billing OR missing_in_internal
GROUP BY ALL
"""

# DuckDB SQL: users per disagreeing status pair.
MISMATCH_MATRIX_SQL = f"""
SELECT internal_status, billing_status, count(*) AS users
FROM ({RECONCILE_SQL}) r WHERE mismatched_status <> '-' GROUP BY ALL
"""

# DuckDB SQL: users per (speed, timeliness) with their share of all reconciled rows.
TIMELINESS_DISTRIBUTION_SQL = f"""
WITH g AS (SELECT activation_speed, activation_timeliness, count(*) AS users FROM ({RECONCILE_SQL}) r GROUP BY ALL)
SELECT activation_speed, activation_timeliness, users,
       CAST(((users * 20000 + sum(users) OVER ()) // (2 * sum(users) OVER ())) / 100.0 AS DECIMAL(5,2)) AS pct
FROM g
"""

# DuckDB SQL: reconciled users per plan and status pair, and those with a p1 issue.
PLAN_STATUS_OVERVIEW_SQL = f"""
WITH r AS ({RECONCILE_SQL}),
p1 AS (SELECT DISTINCT user_id FROM ({CATEGORIZE_ISSUES_SQL}) i WHERE category = 'p1')
SELECT plan, internal_status, billing_status, count(*) AS users,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p1 WHERE p1.user_id IS NOT DISTINCT FROM r.user_id)) AS p1_users
FROM r GROUP BY ALL
"""
