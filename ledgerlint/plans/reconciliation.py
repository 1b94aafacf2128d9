"""Reconciling the staged internal and billing sources by user.

One row per pair of staged rows with equal ids, or per lone row (NULL ids never
pair). Columns carry both statuses, the mismatch label, presence and duplicate
flags, and activation timing: the signed lag from payment to activation and the
speed and timeliness labels derived from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.functions.timestamps import local_midnight_utc
from ledgerlint.operators.align import align_one_to_many, align_sources, prefixed, presence_flags
from ledgerlint.operators.timing import activation_lag, activation_speed, activation_timeliness
from ledgerlint.plans.staging import (
    CORRECTED,
    SQL_DATE,
    STAGE_BILLING_REFERENCE_SQL,
    STAGE_BILLING_SQL,
    STAGE_INTERNAL_REFERENCE_SQL,
    STAGE_INTERNAL_SQL,
    _check_mode,
)

RECONCILED_COLUMNS = (
    "user_id",
    "plan",
    "internal_status",
    "billing_status",
    "mismatched_status",
    "is_canceled_subscription",
    "missing_in_internal",
    "missing_in_billing",
    "duplicate_internal_record",
    "duplicate_billing_record",
    "lag_seconds",
    "activation_speed",
    "activation_timeliness",
)

# Columns kept beside the result for the core table and reports.
DETAIL_COLUMNS = (
    "internal_start_date",
    "internal_end_date",
    "internal_last_updated_timestamp",
    "billing_current_period_start_timestamp",
    "billing_current_period_end_timestamp",
    "billing_canceled_at_timestamp",
)


def mismatch_label(left: Column, right: Column) -> Column:
    """``LEFT_RIGHT`` when both values exist and differ, else '-'."""
    return F.when(left != right, F.concat(left, F.lit("_"), right)).otherwise(F.lit(vocab.ABSENT_LABEL))


def either_equals(left: Column, right: Column, value: str) -> Column:
    """True when either side equals the value; never NULL."""
    return left.eqNullSafe(F.lit(value)) | right.eqNullSafe(F.lit(value))


def activation_time(start_date: str, end_date: str, last_updated: str) -> Column:
    """When the application activated a staged user: an ended subscription at local midnight of its start date."""
    return F.when(F.col(end_date) != F.lit(vocab.OPEN_END_DATE), local_midnight_utc(start_date)).otherwise(F.col(last_updated))


def reconcile(staged_internal: DataFrame, staged_billing: DataFrame, mode: str = CORRECTED) -> DataFrame:
    """Reconcile staged sources; returns ``RECONCILED_COLUMNS`` followed by ``DETAIL_COLUMNS``.

    Corrected mode pairs two sides that are unique per user with one full outer
    join. Reference mode keeps every billing row (a user with k billing rows gets k
    rows) and judges "same day" on UTC dates.
    """
    _check_mode(mode)
    i = prefixed(staged_internal.select(*[F.col(c) for c in staged_internal.columns]), "i_")
    b = prefixed(staged_billing, "b_")
    if mode == CORRECTED:
        j = align_sources(i, b, "i_user_id", "b_user_id")
        day_offset = vocab.LOCAL_OFFSET_HOURS
    else:
        j = align_one_to_many(i, b, "i_user_id", "b_user_id")
        day_offset = 0

    return reconciled_from_aligned(j, day_offset)


def reconciled_from_aligned(j: DataFrame, day_offset: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reconciled columns from aligned rows holding ``i_*`` (staged internal) and ``b_*``
    (staged billing) columns, NULL on the absent side; ``keep`` columns are carried along."""
    activated = activation_time("i_start_date", "i_end_date", "i_last_updated_timestamp")
    paid = F.col("b_current_period_start_timestamp")
    missing_in_internal, missing_in_billing = presence_flags("i_user_id", "b_user_id")

    j = j.select(
        "*",
        activated.alias("__activated"),
        paid.alias("__paid"),
    )
    speed = activation_speed(F.col("__activated"), F.col("__paid"), day_offset)
    lag = activation_lag(F.col("__activated"), F.col("__paid"))
    out = j.select(
        F.coalesce("i_user_id", "b_user_id").alias("user_id"),
        F.coalesce("i_plan", "b_plan").alias("plan"),
        F.coalesce("i_status", F.lit(vocab.ABSENT_LABEL)).alias("internal_status"),
        F.coalesce("b_status", F.lit(vocab.ABSENT_LABEL)).alias("billing_status"),
        mismatch_label(F.col("i_status"), F.col("b_status")).alias("mismatched_status"),
        either_equals(F.col("i_status"), F.col("b_status"), vocab.CANCELED).alias("is_canceled_subscription"),
        missing_in_internal.alias("missing_in_internal"),
        missing_in_billing.alias("missing_in_billing"),
        F.coalesce("i_is_duplicated", F.lit(False)).alias("duplicate_internal_record"),
        F.coalesce("b_is_duplicated", F.lit(False)).alias("duplicate_billing_record"),
        lag.alias("lag_seconds"),
        speed.alias("activation_speed"),
        F.col("i_start_date").alias("internal_start_date"),
        F.col("i_end_date").alias("internal_end_date"),
        F.col("i_last_updated_timestamp").alias("internal_last_updated_timestamp"),
        F.col("b_current_period_start_timestamp").alias("billing_current_period_start_timestamp"),
        F.col("b_current_period_end_timestamp").alias("billing_current_period_end_timestamp"),
        F.col("b_canceled_at_timestamp").alias("billing_canceled_at_timestamp"),
        *keep,
    )
    out = out.withColumn("activation_timeliness", activation_timeliness(F.col("activation_speed"), F.col("lag_seconds")))
    return out.select(*RECONCILED_COLUMNS, *DETAIL_COLUMNS, *keep)


def fill_absent(reconciled: DataFrame) -> DataFrame:
    """Fill the detail columns of one-sided rows with sentinels: year-1 date and instant."""
    ts0 = F.lit(vocab.ABSENT_TIMESTAMP).cast("timestamp_ntz")
    fills = {c: F.coalesce(F.col(c), ts0) for c in DETAIL_COLUMNS if c.endswith("_timestamp")}
    fills["internal_start_date"] = F.coalesce("internal_start_date", F.lit(vocab.ABSENT_DATE))
    fills["internal_end_date"] = F.coalesce("internal_end_date", F.lit(vocab.ABSENT_DATE))
    return reconciled.withColumns(fills)


def classify_users(reconciled: DataFrame) -> DataFrame:
    """One final class per reconciled row: the first disagreement that applies, else matched."""
    rules = [
        ("missing_in_billing", F.col("missing_in_billing")),
        ("missing_in_internal", F.col("missing_in_internal")),
        ("status_mismatch", F.col("mismatched_status") != F.lit(vocab.ABSENT_LABEL)),
        ("timestamp_difference", F.col("activation_timeliness") == F.lit(vocab.LATE_ACTIVATION)),
        ("duplicate_billing_record", F.col("duplicate_billing_record")),
        ("duplicate_internal_record", F.col("duplicate_internal_record")),
    ]
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return reconciled.select("user_id", expr.otherwise(F.lit(vocab.MATCHED)).alias("result"))


def check_existence(reconciled: DataFrame) -> DataFrame:
    """Users present on one side only, labelled by the side they are missing from."""
    return reconciled.where("missing_in_billing OR missing_in_internal").select(
        F.when(F.col("missing_in_billing"), F.lit("missing_from_billing"))
        .otherwise(F.lit("missing_from_internal"))
        .alias("status"),
        "user_id",
    )


def check_status_agreement(reconciled: DataFrame) -> DataFrame:
    """Users on both sides whose mapped statuses are both known and differ."""
    return reconciled.where(F.col("mismatched_status") != F.lit(vocab.ABSENT_LABEL)).select(
        "user_id", "internal_status", "billing_status", F.col("mismatched_status").alias("status_pair")
    )


def check_timing(reconciled: DataFrame, mode: str = CORRECTED) -> DataFrame:
    """Rows whose activation is too far from payment.

    Corrected: only ``late_activation``. Reference: every row that is not both
    same-day and reasonable, one-sided rows included.
    """
    if mode == CORRECTED:
        return reconciled.where(F.col("activation_timeliness") == F.lit(vocab.LATE_ACTIVATION)).select(
            "user_id", "activation_speed", "activation_timeliness", "lag_seconds"
        )
    ok = (F.col("activation_speed") == F.lit(vocab.SAME_DAY)) & (
        F.col("activation_timeliness") == F.lit(vocab.REASONABLE)
    )
    return reconciled.where(~ok).select("user_id", "activation_speed", "activation_timeliness")




_RECONCILE_SQL = """
WITH si AS ({internal}), sb AS ({billing}),
j AS (
  SELECT si.user_id AS i_id, sb.user_id AS b_id, si.plan AS i_plan, sb.plan AS b_plan,
         si.status AS i_status, sb.status AS b_status, si.start_date, si.end_date,
         si.last_updated_timestamp, sb.current_period_start_timestamp AS paid,
         si.is_duplicated AS i_dup, sb.is_duplicated AS b_dup
  FROM si FULL OUTER JOIN sb ON si.user_id = sb.user_id
), a AS (
  SELECT *, CASE WHEN end_date <> '9999-12-31' THEN {start_midnight} - INTERVAL 8 HOUR
                 ELSE last_updated_timestamp END AS act
  FROM j
), l AS (
  SELECT *,
    CASE WHEN act IS NULL OR paid IS NULL THEN '-'
         WHEN act < paid THEN 'late_payment'
         WHEN CAST(act + INTERVAL {day_offset} HOUR AS DATE) = CAST(paid + INTERVAL {day_offset} HOUR AS DATE)
           THEN 'same_day_activate'
         ELSE 'cross_day_activate' END AS speed,
    coalesce(CAST(epoch(act) - epoch(paid) AS BIGINT), 0) AS lag
  FROM a
)
SELECT coalesce(i_id, b_id) AS user_id, coalesce(i_plan, b_plan) AS plan,
       coalesce(i_status, '-') AS internal_status, coalesce(b_status, '-') AS billing_status,
       CASE WHEN i_status <> b_status THEN i_status || '_' || b_status ELSE '-' END AS mismatched_status,
       (coalesce(i_status = 'CANCELED', false) OR coalesce(b_status = 'CANCELED', false)) AS is_canceled_subscription,
       (i_id IS NULL AND b_id IS NOT NULL) AS missing_in_internal,
       (i_id IS NOT NULL AND b_id IS NULL) AS missing_in_billing,
       coalesce(i_dup, false) AS duplicate_internal_record,
       coalesce(b_dup, false) AS duplicate_billing_record,
       lag AS lag_seconds, speed AS activation_speed,
       CASE WHEN speed = '-' THEN '-' WHEN abs(lag) <= 7200 THEN 'reasonable_timeline'
            ELSE 'late_activation' END AS activation_timeliness
FROM l
"""

# DuckDB SQL: the reconciliation, one row per user; same day judged at UTC+8.
RECONCILE_SQL = _RECONCILE_SQL.format(
    internal=STAGE_INTERNAL_SQL, billing=STAGE_BILLING_SQL, start_midnight=SQL_DATE.format(c="start_date"), day_offset=8
)
# DuckDB SQL: the reconciliation under the legacy rules (every billing
# row kept, a NULL update time ranked first, same day judged on UTC dates).
RECONCILE_REFERENCE_SQL = _RECONCILE_SQL.format(
    internal=STAGE_INTERNAL_REFERENCE_SQL,
    billing=STAGE_BILLING_REFERENCE_SQL,
    start_midnight=SQL_DATE.format(c="start_date"),
    day_offset=0,
)

# DuckDB SQL: the final class of each reconciled user.
CLASSIFY_USERS_SQL = f"""
SELECT user_id,
  CASE WHEN missing_in_billing THEN 'missing_in_billing'
       WHEN missing_in_internal THEN 'missing_in_internal'
       WHEN mismatched_status <> '-' THEN 'status_mismatch'
       WHEN activation_timeliness = 'late_activation' THEN 'timestamp_difference'
       WHEN duplicate_billing_record THEN 'duplicate_billing_record'
       WHEN duplicate_internal_record THEN 'duplicate_internal_record'
       ELSE 'matched' END AS result
FROM ({RECONCILE_SQL}) r
"""

# DuckDB SQL: users on both sides whose mapped statuses disagree.
CHECK_STATUS_AGREEMENT_SQL = f"""
SELECT user_id, internal_status, billing_status, mismatched_status AS status_pair
FROM ({RECONCILE_SQL}) r WHERE mismatched_status <> '-'
"""

# DuckDB SQL: late activations (more than two hours from payment).
CHECK_TIMING_SQL = f"""
SELECT user_id, activation_speed, activation_timeliness, lag_seconds
FROM ({RECONCILE_SQL}) r WHERE activation_timeliness = 'late_activation'
"""

# DuckDB SQL: the legacy timing check over the legacy reconciliation.
CHECK_TIMING_REFERENCE_SQL = f"""
SELECT user_id, activation_speed, activation_timeliness
FROM ({RECONCILE_REFERENCE_SQL}) r
WHERE NOT (activation_speed = 'same_day_activate' AND activation_timeliness = 'reasonable_timeline')
"""
