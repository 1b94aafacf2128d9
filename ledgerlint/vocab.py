"""Names, vocabularies, thresholds and sentinels of the subscription reconciliation.

Everything specific to the subscription exports lives here, so the operators stay
generic (they take key and column names as arguments).
"""

from __future__ import annotations

# Raw table names, as loaded into the raw layer.
INTERNAL = "internal_subscriptions"
BILLING = "billing_subscriptions"

# Lookup (seed) table names.
PLAN_MAPPING = "plan_mapping"
STATUS_MAPPING = "status_mapping"
ISSUE_CATALOGUE = "user_dq_issue_category"

# Columns and types of the lookup files.
LOOKUP_COLUMNS = {
    PLAN_MAPPING: "billing_plan string, internal_plan string",
    STATUS_MAPPING: "original_status string, mapped_status string",
    ISSUE_CATALOGUE: "category string, dq_issue string, dq_issue_risk_level string, associated_columns string",
}

# Business columns of each raw export, in export order.
INTERNAL_COLUMNS = ("user_id", "plan", "status", "start_date", "end_date", "last_updated")
BILLING_COLUMNS = (
    "customer_id",
    "plan_name",
    "status",
    "current_period_start",
    "current_period_end",
    "canceled_at",
)

# Ingest audit columns added by the loader, in order.
INGEST_AUDIT_COLUMNS = (
    "dw_id",
    "dw_modified_by",
    "dw_modified_timestamp_myt",
    "dw_extract_timestamp_myt",
    "dw_source_write_timestamp_myt",
    "dw_is_deleted",
)

# Key column of each raw export.
KEYS = {INTERNAL: "user_id", BILLING: "customer_id"}

# Time columns holding local wall-clock text, per raw export.
TIME_COLUMNS = {
    INTERNAL: ("last_updated",),
    BILLING: ("current_period_start", "current_period_end", "canceled_at"),
}
DATE_COLUMNS = {INTERNAL: ("start_date", "end_date"), BILLING: ()}

# Accepted raw values declared for the raw layer (exact text).
ACCEPTED_VALUES = {
    (INTERNAL, "plan"): ("TRIAL", "BASIC_MONTHLY", "PRO_MONTHLY", "PRO_ANNUAL"),
    (INTERNAL, "status"): ("active", "trial", "canceled"),
    (BILLING, "plan_name"): ("Trial", "Basic Monthly", "Pro Monthly", "Pro Annual"),
    (BILLING, "status"): ("active", "past_due", "canceled"),
}

# Inclusive text length bounds declared for the raw layer; NULL passes.
LENGTH_BOUNDS = {
    (INTERNAL, "user_id"): (0, 5),
    (INTERNAL, "start_date"): (0, 10),
    (INTERNAL, "end_date"): (0, 10),
    (BILLING, "customer_id"): (0, 5),
    (BILLING, "current_period_start"): (0, 19),
    (BILLING, "current_period_end"): (0, 19),
}

# Corresponding business columns of the two exports (internal, billing).
CORRESPONDING_COLUMNS = (
    ("user_id", "customer_id"),
    ("plan", "plan_name"),
    ("status", "status"),
    ("start_date", "current_period_start"),
    ("end_date", "current_period_end"),
)

# Local wall clock of every business time in the exports.
LOCAL_ZONE = "+08:00"
LOCAL_OFFSET_HOURS = 8

# Sentinels: an ongoing subscription's end date, and "not cancelled" as a UTC instant
# (9999-12-31 00:00 at UTC+8). Absent dates and instants after the outer join.
OPEN_END_DATE = "9999-12-31"
NOT_CANCELED_UTC = "9999-12-30 16:00:00"
ABSENT_DATE = "0001-01-01"
ABSENT_TIMESTAMP = "0001-01-01 00:00:00"
ABSENT_LABEL = "-"

# Two hours: the largest activation lag still called reasonable (inclusive).
TOLERANCE_SECONDS = 7200

# Mapped statuses meaning an active and a cancelled subscription.
ACTIVE = "ACTIVE"
CANCELED = "CANCELED"

# Issue codes.
MISSING_IN_BILLING = "missing_in_billing"
MISSING_IN_INTERNAL = "missing_in_internal"
STATUS_MISMATCH = "status_mismatch"
TIMESTAMP_DIFFERENCE = "timestamp_difference"
DUPLICATE_IN_BILLING = "duplicate_in_billing"
DUPLICATE_IN_INTERNAL = "duplicate_in_internal"
NULL_VALUES_IN_INTERNAL = "null_values_in_internal"
NULL_VALUES_IN_BILLING = "null_values_in_billing"
PLAN_VALUES_MISALIGNED = "plan_values_misaligned"
STATUS_VALUES_MISALIGNED = "status_values_misaligned"

# Activation labels.
SAME_DAY = "same_day_activate"
CROSS_DAY = "cross_day_activate"
LATE_PAYMENT = "late_payment"
REASONABLE = "reasonable_timeline"
LATE_ACTIVATION = "late_activation"

# Final per-user classes, in priority order, then the default.
USER_CLASSES = (
    "missing_in_billing",
    "missing_in_internal",
    "status_mismatch",
    "timestamp_difference",
    "duplicate_billing_record",
    "duplicate_internal_record",
)
MATCHED = "matched"

# Signed activation lag buckets: (label, lower bound inclusive, upper bound inclusive).
LAG_BUCKETS = (
    ("<-86400", None, -86401),
    ("-86400..-7201", -86400, -7201),
    ("-7200..-1", -7200, -1),
    ("0..7200", 0, 7200),
    ("7201..86400", 7201, 86400),
    (">86400", 86401, None),
)

# Loader identity stamped into dw_modified_by by the ingest jobs.
LOADER_NAME = "ledgerlint"
