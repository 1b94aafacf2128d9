"""Staging of the two raw exports: one current row per user, standard vocabulary, UTC times.

``mode="corrected"`` (the default) keeps one row per key on both sides and ranks a
NULL update time last. ``mode="reference"`` keeps every billing row and ranks a
NULL update time first: the legacy rules, kept so legacy figures can be reproduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.functions.timestamps import localize
from ledgerlint.operators.dedupe import flag_duplicates, latest_per_key
from ledgerlint.operators.lookups import map_vocabulary

CORRECTED = "corrected"
REFERENCE = "reference"

INTERNAL_ORDER = ("last_updated", "plan", "status", "start_date", "end_date")
BILLING_ORDER = ("current_period_start", "plan_name", "status", "current_period_end", "canceled_at")

STAGED_INTERNAL_COLUMNS = (
    "user_id",
    "plan",
    "status",
    "start_date",
    "end_date",
    "last_updated_timestamp",
    "is_duplicated",
)
STAGED_BILLING_COLUMNS = (
    "user_id",
    "plan",
    "status",
    "current_period_start_timestamp",
    "current_period_end_timestamp",
    "canceled_at_timestamp",
    "is_duplicated",
)


def _check_mode(mode: str) -> None:
    if mode not in (CORRECTED, REFERENCE):
        raise ValueError(f"mode must be {CORRECTED!r} or {REFERENCE!r}, not {mode!r}")


def latest_internal(raw_internal: DataFrame, mode: str = CORRECTED, *, carry: tuple[str, ...] = ()) -> DataFrame:
    """The latest raw internal row per user, with ``rows`` = the user's raw row count.

    Greatest ``last_updated`` text (binary order), NULLs last (first in reference
    mode); ties broken by plan, status, start and end date, descending, NULLs last.
    NULL ids form one group.
    """
    _check_mode(mode)
    return latest_per_key(
        raw_internal,
        "user_id",
        INTERNAL_ORDER,
        carry=carry,
        leading_nulls_first=(mode == REFERENCE),
        count_as="rows",
    )


def stage_internal(
    raw_internal: DataFrame,
    status_mapping: DataFrame,
    mode: str = CORRECTED,
    *,
    keep_source_write_time: bool = False,
) -> DataFrame:
    """One row per user: latest row, mapped status, filled end date, UTC update time, duplicate flag.

    A single aggregation per key computes both the latest row and the row count,
    so staging costs one shuffle and a hot key is combined map-side.
    """
    carry = ("dw_source_write_timestamp_myt",) if keep_source_write_time else ()
    return staged_from_latest(latest_internal(raw_internal, mode, carry=carry), status_mapping, carry=carry)


def staged_from_latest(latest: DataFrame, status_mapping: DataFrame, *, carry: tuple[str, ...] = ()) -> DataFrame:
    """The staged internal rows from each user's latest raw row and row count."""
    mapped = map_vocabulary(latest, "status", status_mapping, "original_status", "mapped_status")
    cols = [
        F.col("user_id"),
        F.col("plan"),
        F.col("status"),
        F.col("start_date"),
        F.coalesce(F.col("end_date"), F.lit(vocab.OPEN_END_DATE)).alias("end_date"),
        localize("last_updated").alias("last_updated_timestamp"),
        (F.col("user_id").isNotNull() & (F.col("rows") > 1)).alias("is_duplicated"),
    ]
    return mapped.select(*cols, *carry)


def _billing_columns(df: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    return df.select(
        F.col("customer_id").alias("user_id"),
        F.col("plan"),
        F.col("status"),
        localize("current_period_start").alias("current_period_start_timestamp"),
        localize("current_period_end").alias("current_period_end_timestamp"),
        F.coalesce(localize("canceled_at"), F.lit(vocab.NOT_CANCELED_UTC).cast("timestamp_ntz")).alias(
            "canceled_at_timestamp"
        ),
        F.col("is_duplicated"),
        *carry,
    )


def _map_billing(df: DataFrame, plan_mapping: DataFrame, status_mapping: DataFrame) -> DataFrame:
    df = map_vocabulary(df, "plan_name", plan_mapping, "billing_plan", "internal_plan", out_col="plan")
    return map_vocabulary(df, "status", status_mapping, "original_status", "mapped_status")


def stage_billing(
    raw_billing: DataFrame,
    plan_mapping: DataFrame,
    status_mapping: DataFrame,
    *,
    keep_source_write_time: bool = False,
) -> DataFrame:
    """One row per customer: the latest period, mapped plan and status, UTC times, duplicate flag.

    Latest is the greatest ``current_period_start`` text, NULLs last, ties broken by
    plan name, status, period end and cancellation, descending, NULLs last.
    """
    carry = ("dw_source_write_timestamp_myt",) if keep_source_write_time else ()
    latest = latest_per_key(raw_billing, "customer_id", BILLING_ORDER, carry=carry, count_as="rows")
    latest = latest.withColumn("is_duplicated", F.col("customer_id").isNotNull() & (F.col("rows") > 1))
    return _billing_columns(_map_billing(latest, plan_mapping, status_mapping), carry)


def stage_billing_reference(
    raw_billing: DataFrame,
    plan_mapping: DataFrame,
    status_mapping: DataFrame,
    *,
    keep_source_write_time: bool = False,
) -> DataFrame:
    """Every raw billing row kept, renamed, mapped and localized, with the duplicate flag."""
    carry = ("dw_source_write_timestamp_myt",) if keep_source_write_time else ()
    cols = list(dict.fromkeys([*vocab.BILLING_COLUMNS, *carry]))
    flagged = flag_duplicates(raw_billing.select(*cols), "customer_id")
    return _billing_columns(_map_billing(flagged, plan_mapping, status_mapping), carry)


def stage_billing_for(mode: str):
    """The billing staging function of a mode."""
    _check_mode(mode)
    return stage_billing if mode == CORRECTED else stage_billing_reference


# DuckDB text snippets shared by the SQL statements below: valid local time text
# read at UTC+8 as a UTC instant, and a real yyyy-MM-dd date at midnight.
SQL_LOCAL_TO_UTC = (
    "(CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END)"
)
SQL_DATE = "(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END)"

_LATEST_INTERNAL_SQL = """
SELECT * FROM (
  SELECT *,
         count(*) OVER (PARTITION BY user_id) AS n,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY last_updated DESC NULLS {nulls}, plan DESC NULLS LAST, status DESC NULLS LAST,
                                     start_date DESC NULLS LAST, end_date DESC NULLS LAST) AS rn
  FROM internal_subscriptions) ranked
WHERE rn = 1
"""

# DuckDB SQL: the latest raw internal row per user (corrected order, NULL update time last).
LATEST_INTERNAL_SQL = _LATEST_INTERNAL_SQL.format(nulls="LAST")
# The same with a NULL update time ranked first, as the legacy rules sort.
LATEST_INTERNAL_REFERENCE_SQL = _LATEST_INTERNAL_SQL.format(nulls="FIRST")

_STAGE_INTERNAL_SQL = """
SELECT r.user_id, r.plan, m.mapped_status AS status, r.start_date,
       coalesce(r.end_date, '9999-12-31') AS end_date,
       {lu} AS last_updated_timestamp,
       (r.user_id IS NOT NULL AND r.n > 1) AS is_duplicated
FROM ({latest}) r LEFT JOIN status_mapping m ON r.status = m.original_status
"""

# DuckDB SQL: the staged internal table (one row per user).
STAGE_INTERNAL_SQL = _STAGE_INTERNAL_SQL.format(
    lu=SQL_LOCAL_TO_UTC.format(c="r.last_updated"), latest=LATEST_INTERNAL_SQL
)
STAGE_INTERNAL_REFERENCE_SQL = _STAGE_INTERNAL_SQL.format(
    lu=SQL_LOCAL_TO_UTC.format(c="r.last_updated"), latest=LATEST_INTERNAL_REFERENCE_SQL
)

_STAGE_BILLING_SELECT = """
SELECT t.customer_id AS user_id, p.internal_plan AS plan, s.mapped_status AS status,
       {cps} AS current_period_start_timestamp, {cpe} AS current_period_end_timestamp,
       coalesce({cat}, TIMESTAMP '9999-12-30 16:00:00') AS canceled_at_timestamp,
       (t.customer_id IS NOT NULL AND t.n > 1) AS is_duplicated
FROM ({rows}) t
LEFT JOIN plan_mapping p ON t.plan_name = p.billing_plan
LEFT JOIN status_mapping s ON t.status = s.original_status
"""
_BILLING_TIMES = dict(
    cps=SQL_LOCAL_TO_UTC.format(c="t.current_period_start"),
    cpe=SQL_LOCAL_TO_UTC.format(c="t.current_period_end"),
    cat=SQL_LOCAL_TO_UTC.format(c="t.canceled_at"),
)

# DuckDB SQL: the staged billing table, one row per customer (its latest period).
STAGE_BILLING_SQL = _STAGE_BILLING_SELECT.format(
    rows="""
  SELECT * FROM (
    SELECT *,
           count(*) OVER (PARTITION BY customer_id) AS n,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY current_period_start DESC NULLS LAST, plan_name DESC NULLS LAST,
                                       status DESC NULLS LAST, current_period_end DESC NULLS LAST,
                                       canceled_at DESC NULLS LAST) AS rn
    FROM billing_subscriptions) ranked
  WHERE rn = 1""",
    **_BILLING_TIMES,
)

# DuckDB SQL: the staged billing table keeping every raw row.
STAGE_BILLING_REFERENCE_SQL = _STAGE_BILLING_SELECT.format(
    rows="SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM billing_subscriptions",
    **_BILLING_TIMES,
)
