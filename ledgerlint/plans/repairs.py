"""Subscriptions that the application lost or holds with a wrong status, rebuilt from the payment provider.

Ids are compared in normal form (without outer white space, in upper case), so a subscription that only
looks missing because its id is written differently is not restored a second time. Both exports are combined
per normal id in one aggregation; an id that fills much of a table is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.functions.names import normal_id
from ledgerlint.functions.timestamps import is_valid_wall_clock
from ledgerlint.operators.lookups import map_vocabulary
from ledgerlint.plans.staging import SQL_LOCAL_TO_UTC
from ledgerlint.plans.user_state import user_state


def _local_text(time: str, length: int) -> Column:
    """The first characters of valid local time text: 10 for the date, 19 for the time."""
    return F.when(is_valid_wall_clock(time), F.substring(F.trim(time), 1, length))


def subscriptions_by_normal_id(raw_internal: DataFrame, raw_billing: DataFrame, plan_mapping: DataFrame) -> DataFrame:
    """Per normal id: whether the application knows it, its latest internal row, and what billing implies.

    ``own`` is the latest internal row in staging order, ``billing_status`` the text of the latest billing
    row. ``restored`` is the internal row that the billing row stands for: its plan in the application's
    codes, its period start as start and last update, and its cancellation as end.
    """
    state = user_state(
        raw_internal.withColumn("user_id", normal_id("user_id")), raw_billing.withColumn("customer_id", normal_id("customer_id"))
    ).where("user_id IS NOT NULL")
    rows = state.select("user_id", F.col("i_rows").isNotNull().alias("is_known"), F.col("i_best").alias("own"), "b_best.*")
    rows = map_vocabulary(rows, "plan_name", plan_mapping, "billing_plan", "internal_plan", out_col="plan")
    return rows.select(
        "user_id",
        "is_known",
        "own",
        F.col("status").alias("billing_status"),
        F.struct(
            "plan",
            "status",
            _local_text("current_period_start", 10).alias("start_date"),
            _local_text("canceled_at", 10).alias("end_date"),
            _local_text("current_period_start", 19).alias("last_updated"),
        ).alias("restored"),
    )


def missing_internal(raw_internal: DataFrame, raw_billing: DataFrame, plan_mapping: DataFrame) -> DataFrame:
    """The internal rows of customers whom the application does not know, one per normal id."""
    rows = subscriptions_by_normal_id(raw_internal, raw_billing, plan_mapping)
    return rows.where(~F.col("is_known")).select("user_id", "restored.*")


def repaired_internal(
    raw_internal: DataFrame, raw_billing: DataFrame, plan_mapping: DataFrame, status_mapping: DataFrame
) -> DataFrame:
    """One internal row per normal id of either export: lost ones restored, statuses taken from billing.

    A billing status counts if ``status_mapping`` has its exact text; otherwise the application's own stays.
    """
    rows = subscriptions_by_normal_id(raw_internal, raw_billing, plan_mapping)
    rows = map_vocabulary(rows, "billing_status", status_mapping, "original_status", "original_status", out_col="accepted")
    best = F.when(F.col("is_known"), F.col("own")).otherwise(
        F.struct(*(F.col(f"restored.{f}") for f in ("last_updated", "plan", "status", "start_date", "end_date")))
    )
    rows = rows.select("user_id", "accepted", best.alias("best"))
    columns = {c: F.col(f"best.{c}") for c in vocab.INTERNAL_COLUMNS[1:]}
    columns["status"] = F.coalesce("accepted", "best.status")
    return rows.select("user_id", *(c.alias(name) for name, c in columns.items()))


# -- DuckDB statements of the results above, used to test them ------------------------------

_TIMES = {c: SQL_LOCAL_TO_UTC.format(c=c) for c in ("current_period_start", "canceled_at")}

_BY_NORMAL_ID_SQL = f"""
i AS (SELECT upper(trim(user_id)) AS id, * FROM internal_subscriptions WHERE trim(user_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY upper(trim(user_id)) ORDER BY last_updated DESC NULLS LAST,
    plan DESC NULLS LAST, status DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST) = 1),
b AS (SELECT upper(trim(customer_id)) AS id, * FROM billing_subscriptions WHERE trim(customer_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY upper(trim(customer_id)) ORDER BY current_period_start DESC NULLS LAST,
    plan_name DESC NULLS LAST, status DESC NULLS LAST, current_period_end DESC NULLS LAST, canceled_at DESC NULLS LAST) = 1),
lost AS (SELECT b.id AS user_id, p.internal_plan AS plan, b.status,
    CASE WHEN {_TIMES["current_period_start"]} IS NOT NULL THEN trim(current_period_start)[1:10] END AS start_date,
    CASE WHEN {_TIMES["canceled_at"]} IS NOT NULL THEN trim(canceled_at)[1:10] END AS end_date,
    CASE WHEN {_TIMES["current_period_start"]} IS NOT NULL THEN trim(current_period_start) END AS last_updated
  FROM b LEFT JOIN plan_mapping p ON b.plan_name = p.billing_plan WHERE b.id NOT IN (SELECT id FROM i))
"""

# Customers without an internal row, as internal rows.
MISSING_INTERNAL_SQL = f"WITH {_BY_NORMAL_ID_SQL} SELECT * FROM lost"

# Every subscription once, with the status that the payment provider knows.
REPAIRED_INTERNAL_SQL = f"""
WITH {_BY_NORMAL_ID_SQL}
SELECT i.id AS user_id, i.plan, coalesce(s.original_status, i.status) AS status, i.start_date, i.end_date, i.last_updated
FROM i LEFT JOIN b ON i.id = b.id LEFT JOIN status_mapping s ON b.status = s.original_status
UNION ALL SELECT * FROM lost
"""
