"""Jobs over one folder of raw tables: staging, reconciliation, issues and their reports.

Every function takes ``(spark, source_dir)`` and returns a DataFrame. Jobs that
publish a model (staging, core) write it as a new committed version in the job's
workspace under the shared folder, and return the committed table read back.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.functions.timestamps import localize, parse_date, utc_to_local
from ledgerlint.operators import align, dedupe, issues, timing
from ledgerlint.operators.audit import add_model_audit
from ledgerlint.plans import issue_table, reconciliation, snapshots, staging, user_state
from ledgerlint.plans.models import SubscriptionModels
from ledgerlint.plans.staging import CORRECTED, REFERENCE
from ledgerlint.sources.warehouse import Warehouse, workspace_for


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, workspace_for(spark, source_dir))


# -- staging ---------------------------------------------------------------------------


def stage_internal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged internal export: one row per user with mapped status and UTC update time."""
    models = SubscriptionModels(spark, source_dir)
    wh = _warehouse(spark, source_dir)
    v = wh.replace(add_model_audit(models.staged_internal(keep_source_write_time=True), "user_id"), "staging", vocab.INTERNAL)
    return wh.read_version("staging", vocab.INTERNAL, v["version"]).select(*staging.STAGED_INTERNAL_COLUMNS)


def stage_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged billing export: one row per customer, its latest period."""
    models = SubscriptionModels(spark, source_dir)
    wh = _warehouse(spark, source_dir)
    v = wh.replace(add_model_audit(models.staged_billing(keep_source_write_time=True), "user_id"), "staging", vocab.BILLING)
    return wh.read_version("staging", vocab.BILLING, v["version"]).select(*staging.STAGED_BILLING_COLUMNS)


def stage_billing_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged billing export keeping every raw row, under the legacy rules."""
    return SubscriptionModels(spark, source_dir, REFERENCE).staged_billing()


# -- reconciliation ----------------------------------------------------------------------


def publish_core(models: SubscriptionModels, warehouse: Warehouse) -> dict:
    """Write the core reconciliation (sentinel-filled, audited, snapshot-dated) in full."""
    core = add_model_audit(reconciliation.fill_absent(models.reconciled_detail), "user_id", snapshot=True)
    return warehouse.replace(core, "core", "cleaned_subscriptions")


def reconcile_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user (NULL-id rows alone) reconciling the two staged sources."""
    models = SubscriptionModels(spark, source_dir)
    wh = _warehouse(spark, source_dir)
    v = publish_core(models, wh)
    return wh.read_version("core", "cleaned_subscriptions", v["version"]).select(*reconciliation.RECONCILED_COLUMNS)


def reconcile_subscriptions_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reconciliation under the legacy rules (a multiset)."""
    return SubscriptionModels(spark, source_dir, REFERENCE).reconciled


def classify_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciliation.classify_users(SubscriptionModels(spark, source_dir).reconciled)


def check_existence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids present in one export only, labelled by the side they are missing from."""
    m = SubscriptionModels(spark, source_dir)
    return align.check_existence(
        m.raw_internal,
        m.raw_billing,
        "user_id",
        "customer_id",
        missing_from_right="missing_from_billing",
        missing_from_left="missing_from_internal",
    )


def check_status_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciliation.check_status_agreement(SubscriptionModels(spark, source_dir).reconciled)


def check_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciliation.check_timing(SubscriptionModels(spark, source_dir).reconciled, CORRECTED)


def check_timing_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciliation.check_timing(SubscriptionModels(spark, source_dir, REFERENCE).reconciled, REFERENCE)


# -- issues ------------------------------------------------------------------------------


def categorize_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """The graded issue table, published to the core layer in full."""
    models = SubscriptionModels(spark, source_dir)
    wh = _warehouse(spark, source_dir)
    v = wh.replace(models.issues, "core", "user_dq_issues_categorization")
    return wh.read_version("core", "user_dq_issues_categorization", v["version"]).select(*issue_table.ISSUE_COLUMNS)


def categorize_issues_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    return SubscriptionModels(spark, source_dir, REFERENCE).issues


def issue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return issue_table.issue_summary(SubscriptionModels(spark, source_dir).issues)


def severity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return issue_table.severity_summary(SubscriptionModels(spark, source_dir).issues)


def issue_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SubscriptionModels(spark, source_dir)
    return issue_table.issue_prevalence(m.issues, m.reconciled)


def missing_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return issue_table.missing_breakdown(SubscriptionModels(spark, source_dir).reconciled)


def mismatch_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return issue_table.mismatch_matrix(SubscriptionModels(spark, source_dir).reconciled)


def timeliness_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return issue_table.timeliness_distribution(SubscriptionModels(spark, source_dir).reconciled)


def plan_status_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SubscriptionModels(spark, source_dir)
    return issue_table.plan_status_overview(m.reconciled, m.issues)


def _issues_by_start(m: SubscriptionModels) -> DataFrame:
    """Every user with an id and each issue found, with plan, status and the month that the subscription began
    (internal start date, else billing period start). All come from one state per user, without a join."""
    detail = ("plan", "internal_status", "billing_status", "internal_start_date", "billing_current_period_start_timestamp")
    codes = user_state.issue_codes(m.state, m.plan_mapping, m.status_mapping, detail=detail).where("user_id IS NOT NULL")
    internal_month = F.when(parse_date("internal_start_date").isNotNull(), F.substring("internal_start_date", 1, 7))
    billing_month = F.date_format(utc_to_local(F.col("billing_current_period_start_timestamp")), "yyyy-MM")
    rows = codes.select(
        "user_id",
        "plan",
        F.when(F.col("internal_status") != vocab.ABSENT_LABEL, F.col("internal_status")).otherwise(F.col("billing_status")).alias("status"),
        F.coalesce(internal_month, billing_month).alias("start_month"),
        F.explode("issues").alias("dq_issue"),
    )
    return rows.join(m.catalogue.select("dq_issue"), "dq_issue", "left_semi")


def issues_by_start_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue counts per subscription start month."""
    rows = _issues_by_start(SubscriptionModels(spark, source_dir))
    return rows.groupBy("start_month", "dq_issue").agg(F.count(F.lit(1)).alias("users"))


def issue_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per issue by plan, status and start month, with every subtotal and the total.

    ``summed_over`` names the columns that a row adds up; they are NULL in it, as are unknown values. Users are
    counted per combination first, so only counts are summed over the groupings.
    """
    by = ("plan", "status", "start_month")
    counts = _issues_by_start(SubscriptionModels(spark, source_dir)).groupBy("dq_issue", *by).agg(F.count(F.lit(1)).alias("users"))
    kept = [("dq_issue", *some) for n in range(len(by) + 1) for some in itertools.combinations(by, n)]
    summed = F.array_compact(F.array(*(F.when(F.grouping(c) == 1, F.lit(c)) for c in by)))
    totals = counts.groupingSets(kept, "dq_issue", *by).agg(F.sum("users").alias("users"), summed.alias("summed_over"))
    return totals.select("dq_issue", *by, "summed_over", "users")


def lag_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users on both sides per fixed bucket of signed activation lag."""
    r = SubscriptionModels(spark, source_dir).reconciled
    both = r.where(F.col("activation_speed") != F.lit(vocab.ABSENT_LABEL))
    return both.groupBy(timing.lag_bucket(F.col("lag_seconds")).alias("bucket")).agg(F.count(F.lit(1)).alias("users"))


QUANTILES = (0.25, 0.5, 0.75, 0.95, 0.99)


def approx_lag_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate lag quantiles per plan; rank error at most 1/accuracy of the group size.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a plan holding most users costs no more memory.
    """
    r = SubscriptionModels(spark, source_dir).reconciled
    both = r.where(F.col("activation_speed") != F.lit(vocab.ABSENT_LABEL))
    per_plan = both.groupBy("plan").agg(
        F.percentile_approx("lag_seconds", list(QUANTILES), accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    out = per_plan.select("plan", "n", F.arrays_zip(ps.alias("p"), F.col("q").alias("lag_seconds")).alias("z"))
    return out.select("plan", F.inline("z"), "n").select(
        "plan", F.col("p").cast("double").alias("p"), F.col("lag_seconds").cast("bigint").alias("lag_seconds"), "n"
    )


def approx_users_per_issue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per issue in one pass, without a shuffle of (user, issue) pairs.

    Each user with an id has one row per issue (only the NULL-id user can repeat), so
    counting rows gives the exact number and no sketch is needed.
    """
    m = SubscriptionModels(spark, source_dir)
    codes = user_state.issue_codes(m.state, m.plan_mapping, m.status_mapping)
    rows = codes.select("user_id", F.explode("issues").alias("dq_issue"))
    graded = rows.join(m.catalogue.select("dq_issue"), "dq_issue", "left_semi")
    has_null = F.max(F.col("user_id").isNull().cast("int"))
    per_issue = graded.groupBy("dq_issue").agg(
        (F.count_if(F.col("user_id").isNotNull()) + has_null).alias("users"),
    )
    return per_issue.select("dq_issue", F.col("users").cast("bigint").alias("approx_users"))


# -- raw-row operators exposed as jobs -----------------------------------------------------


def flag_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = SubscriptionModels(spark, source_dir).raw_internal.select("dw_id", "user_id")
    return dedupe.flag_duplicates(raw, "user_id")


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = SubscriptionModels(spark, source_dir).raw_internal
    return staging.latest_internal(raw).select(*vocab.INTERNAL_COLUMNS)


def key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = SubscriptionModels(spark, source_dir).raw_billing
    return dedupe.key_uniqueness(raw, "customer_id", out_key="user_id")


def null_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SubscriptionModels(spark, source_dir)
    return issue_table.raw_null_issues(m.raw_internal, m.raw_billing)


def value_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SubscriptionModels(spark, source_dir)
    return issue_table.raw_value_drift(m.raw_internal, m.raw_billing)


def vocabulary_drift_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SubscriptionModels(spark, source_dir)
    latest = staging.latest_internal(m.raw_internal)
    pairs = [("plan", "plan_name", "plan"), ("status", "status", "status")]
    return issues.drift_pairs(latest, m.raw_billing, "user_id", "customer_id", pairs)


def missing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SubscriptionModels(spark, source_dir)
    return align.missing_keys(m.raw_internal, m.raw_billing, "user_id", "customer_id")


def near_key_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-sided ids of the two exports that become equal after trimming and upper-casing."""
    one_sided = check_existence(spark, source_dir)
    norm = F.upper(F.regexp_replace(F.col("user_id"), r"^\s+|\s+$", ""))
    left = one_sided.where(F.col("status") == "missing_from_billing").select(
        F.col("user_id").alias("internal_id"), norm.alias("normalized_id")
    )
    right = one_sided.where(F.col("status") == "missing_from_internal").select(
        F.col("user_id").alias("billing_id"), norm.alias("__n")
    )
    j = left.join(right, left["normalized_id"] == right["__n"], "inner")
    return j.select("internal_id", "billing_id", "normalized_id")


def localize_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = SubscriptionModels(spark, source_dir).raw_billing
    return raw.select(
        "dw_id",
        localize("current_period_start").alias("current_period_start_timestamp"),
        localize("current_period_end").alias("current_period_end_timestamp"),
        localize("canceled_at").alias("canceled_at_timestamp"),
    )


# -- DuckDB statements of the results above, used to test them ------------------------------

# Ids present in one export only.
CHECK_EXISTENCE_SQL = """
WITH i AS (SELECT DISTINCT user_id AS id FROM internal_subscriptions WHERE user_id IS NOT NULL),
     b AS (SELECT DISTINCT customer_id AS id FROM billing_subscriptions WHERE customer_id IS NOT NULL)
SELECT 'missing_from_billing' AS status, id AS user_id FROM i WHERE id NOT IN (SELECT id FROM b)
UNION ALL
SELECT 'missing_from_internal', id FROM b WHERE id NOT IN (SELECT id FROM i)
"""

# Issue counts per start month.
ISSUES_BY_START_MONTH_SQL = f"""
WITH si AS ({staging.STAGE_INTERNAL_SQL}), sb AS ({staging.STAGE_BILLING_SQL}),
m AS (
  SELECT coalesce(si.user_id, sb.user_id) AS user_id,
         coalesce(CASE WHEN {staging.SQL_DATE.format(c="si.start_date")} IS NOT NULL THEN substr(si.start_date, 1, 7) END,
                  strftime(sb.current_period_start_timestamp + INTERVAL 8 HOUR, '%Y-%m')) AS start_month
  FROM si FULL OUTER JOIN sb ON si.user_id = sb.user_id
)
SELECT m.start_month, i.dq_issue, count(*) AS users
FROM ({issue_table.CATEGORIZE_ISSUES_SQL}) i JOIN m ON i.user_id = m.user_id
GROUP BY ALL
"""

# Users on both sides per signed-lag bucket.
LAG_HISTOGRAM_SQL = f"""
SELECT CASE WHEN lag_seconds < -86400 THEN '<-86400'
            WHEN lag_seconds <= -7201 THEN '-86400..-7201'
            WHEN lag_seconds <= -1 THEN '-7200..-1'
            WHEN lag_seconds <= 7200 THEN '0..7200'
            WHEN lag_seconds <= 86400 THEN '7201..86400'
            ELSE '>86400' END AS bucket,
       count(*) AS users
FROM ({reconciliation.RECONCILE_SQL}) r WHERE activation_speed <> '-'
GROUP BY ALL
"""

# Every raw internal row with its duplicate flag.
FLAG_DUPLICATES_SQL = """
SELECT dw_id, user_id, (user_id IS NOT NULL AND count(*) OVER (PARTITION BY user_id) > 1) AS is_duplicated
FROM internal_subscriptions
"""

# The latest raw internal row of each user.
LATEST_PER_KEY_SQL = f"""
SELECT user_id, plan, status, start_date, end_date, last_updated FROM ({staging.LATEST_INTERNAL_SQL}) l
"""

# Billing customer ids labelled Duplicate or Unique.
KEY_UNIQUENESS_SQL = """
SELECT customer_id AS user_id, CASE WHEN count(*) > 1 THEN 'Duplicate' ELSE 'Unique' END AS label, count(*) AS rows
FROM billing_subscriptions GROUP BY customer_id
"""

# Users with NULL end dates or cancellation times in any raw row.
NULL_ISSUES_SQL = """
SELECT DISTINCT user_id, 'null_values_in_internal' AS dq_issue FROM internal_subscriptions WHERE end_date IS NULL
UNION ALL
SELECT DISTINCT customer_id, 'null_values_in_billing' FROM billing_subscriptions WHERE canceled_at IS NULL
"""

# Users whose latest internal plan or status text differs from a billing row, or who lack a side.
VALUE_DRIFT_SQL = f"""
WITH p AS (
  SELECT coalesce(l.user_id, b.customer_id) AS user_id,
         (l.user_id IS NULL OR b.customer_id IS NULL OR l.plan <> b.plan_name) AS plan_drift,
         (l.user_id IS NULL OR b.customer_id IS NULL OR l.status <> b.status) AS status_drift
  FROM ({staging.LATEST_INTERNAL_SQL}) l FULL OUTER JOIN billing_subscriptions b ON l.user_id = b.customer_id
)
SELECT DISTINCT user_id, 'plan_values_misaligned' AS dq_issue FROM p WHERE plan_drift
UNION
SELECT DISTINCT user_id, 'status_values_misaligned' FROM p WHERE status_drift
"""

# Differing (internal, billing) raw value pairs, counted over row pairs.
VOCABULARY_DRIFT_PAIRS_SQL = f"""
WITH p AS (
  SELECT l.plan AS ip, b.plan_name AS bp, l.status AS ist, b.status AS bst
  FROM ({staging.LATEST_INTERNAL_SQL}) l JOIN billing_subscriptions b ON l.user_id = b.customer_id
)
SELECT 'plan' AS column_name, ip AS internal_value, bp AS billing_value, count(*) AS pairs
FROM p WHERE ip IS DISTINCT FROM bp GROUP BY ALL
UNION ALL
SELECT 'status', ist, bst, count(*) FROM p WHERE ist IS DISTINCT FROM bst GROUP BY ALL
"""

# Internal ids with no billing row.
MISSING_KEYS_SQL = """
SELECT DISTINCT user_id FROM internal_subscriptions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT customer_id FROM billing_subscriptions WHERE customer_id IS NOT NULL)
"""

# One-sided id pairs equal after trimming and upper-casing.
NEAR_KEY_MATCHES_SQL = f"""
WITH e AS ({CHECK_EXISTENCE_SQL}),
n AS (SELECT status, user_id, upper(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g')) AS norm FROM e)
SELECT i.user_id AS internal_id, b.user_id AS billing_id, i.norm AS normalized_id
FROM n i JOIN n b ON i.norm = b.norm
WHERE i.status = 'missing_from_billing' AND b.status = 'missing_from_internal'
"""

# Every raw billing time read at UTC+8 as a UTC instant.
LOCALIZE_TIMESTAMPS_SQL = f"""
SELECT dw_id,
       {staging.SQL_LOCAL_TO_UTC.format(c="current_period_start")} AS current_period_start_timestamp,
       {staging.SQL_LOCAL_TO_UTC.format(c="current_period_end")} AS current_period_end_timestamp,
       {staging.SQL_LOCAL_TO_UTC.format(c="canceled_at")} AS canceled_at_timestamp
FROM billing_subscriptions
"""


def issue_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per issue as of every extract day, published partitioned by snapshot date."""
    m = SubscriptionModels(spark, source_dir)
    codes = sorted(r["dq_issue"] for r in m.catalogue.select("dq_issue").collect())
    history = snapshots.issue_history(m.raw_internal, m.raw_billing, m.plan_mapping, m.status_mapping, codes)
    # Written once as a whole: the answer is read from a few files instead of one folder per day.
    wh = _warehouse(spark, source_dir)
    history = wh.materialize(history, "history", "issue_counts")
    wh.replace(history, "history", "issue_snapshots", partition_by=[snapshots.DAY])
    return history


def class_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per final reconciliation class, with their percentage of all reconciled rows."""
    classes = reconciliation.classify_users(SubscriptionModels(spark, source_dir).reconciled)
    per = classes.groupBy("result").agg(F.count(F.lit(1)).alias("users"))
    with_total = per.withColumn("__all", F.sum("users").over(Window.partitionBy()))
    return with_total.select("result", "users", issue_table.percent_half_up("users", "__all", 5).alias("pct"))


def drift_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reconciled plan (NULL a group): users, and users whose raw plan or status text drifts."""
    m = SubscriptionModels(spark, source_dir)
    drift = (
        m.issues.where(F.col("dq_issue").isin(vocab.PLAN_VALUES_MISALIGNED, vocab.STATUS_VALUES_MISALIGNED))
        .groupBy(F.col("user_id").alias("__uid"))
        .agg(
            F.max(F.col("dq_issue") == F.lit(vocab.PLAN_VALUES_MISALIGNED)).alias("__plan"),
            F.max(F.col("dq_issue") == F.lit(vocab.STATUS_VALUES_MISALIGNED)).alias("__status"),
        )
    )
    rec = m.reconciled.where(F.col("user_id").isNotNull())
    joined = rec.join(drift, rec["user_id"] == drift["__uid"], "left")
    return joined.groupBy("plan").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.coalesce("__plan", F.lit(False))).alias("plan_drift_users"),
        F.count_if(F.coalesce("__status", F.lit(False))).alias("status_drift_users"),
    )


# Users per final class with their share.
CLASS_SUMMARY_SQL = f"""
WITH g AS (SELECT result, count(*) AS users FROM ({reconciliation.CLASSIFY_USERS_SQL}) c GROUP BY result)
SELECT result, users,
       CAST(((users * 20000 + sum(users) OVER ()) // (2 * sum(users) OVER ())) / 100.0 AS DECIMAL(5,2)) AS pct
FROM g
"""

# Users per plan, and those whose raw plan or status text drifts.
DRIFT_BY_PLAN_SQL = f"""
WITH r AS (SELECT * FROM ({reconciliation.RECONCILE_SQL}) x WHERE user_id IS NOT NULL),
d AS (
  SELECT user_id,
         bool_or(dq_issue = 'plan_values_misaligned') AS pd,
         bool_or(dq_issue = 'status_values_misaligned') AS sd
  FROM ({issue_table.CATEGORIZE_ISSUES_SQL}) i
  WHERE dq_issue IN ('plan_values_misaligned', 'status_values_misaligned') GROUP BY user_id
)
SELECT r.plan, count(*) AS users,
       count(*) FILTER (WHERE coalesce(d.pd, false)) AS plan_drift_users,
       count(*) FILTER (WHERE coalesce(d.sd, false)) AS status_drift_users
FROM r LEFT JOIN d ON r.user_id = d.user_id GROUP BY r.plan
"""

_ISSUE_GROUPS_SQL = f"""
WITH i AS ({issue_table.CATEGORIZE_ISSUES_SQL}), r AS ({reconciliation.RECONCILE_SQL}),
s AS ({staging.STAGE_INTERNAL_SQL}), b AS ({staging.STAGE_BILLING_SQL})
SELECT i.dq_issue, r.plan, CASE WHEN r.internal_status <> '-' THEN r.internal_status ELSE r.billing_status END AS status,
  coalesce(CASE WHEN {staging.SQL_DATE.format(c="s.start_date")} IS NOT NULL THEN s.start_date[1:7] END,
    strftime(b.current_period_start_timestamp + INTERVAL 8 HOUR, '%Y-%m')) AS start_month
FROM i JOIN r ON i.user_id = r.user_id LEFT JOIN s ON s.user_id = r.user_id LEFT JOIN b ON b.user_id = r.user_id
"""

# Each subtotal by its own query.
ISSUE_SUBTOTALS_SQL = f"WITH g AS ({_ISSUE_GROUPS_SQL})" + " UNION ALL ".join(
    "SELECT dq_issue, " + ", ".join(f"{c if c in kept else 'NULL'} AS {c}" for c in ("plan", "status", "start_month"))
    + f", {[c for c in ('plan', 'status', 'start_month') if c not in kept]}::VARCHAR[] AS summed_over, count(*) AS users FROM g GROUP BY "
    + ", ".join(["dq_issue", *(f"g.{c}" for c in kept)])
    for n in range(4)
    for kept in itertools.combinations(("plan", "status", "start_month"), n)
)
