"""Alerts for payments that the application did not follow with an activation in time.

Payments and activations are one stream, aggregated by customer and payment: a payment counts once however
often it arrives, and a customer keeps only the earliest activation. That one decides about every payment,
so customers' payments are never gathered. An alert follows from the two: a late row that shows a timely
activation withdraws it, and a replayed one changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.functions.timestamps import local_midnight_utc, localize
from ledgerlint.plans.staging import SQL_DATE, SQL_LOCAL_TO_UTC
from ledgerlint.streaming import upserts
from ledgerlint.streaming.subscriptions import read_arriving, run_available

_KEYS = ["customer_id", "paid_at"]


def activation_alerts_stream(
    spark: SparkSession,
    internal_landing: str,
    billing_landing: str,
    workspace: str,
    *,
    tolerance: int = vocab.TOLERANCE_SECONDS,
    as_of: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """Take in what has arrived and return the alerts: customer_id, paid_at and the earliest activated_at.

    A payment is alerted unless its customer was active before it or at most ``tolerance`` seconds after.
    With ``as_of``, a UTC time, payments whose wait is not yet over then are left out.
    """
    is_ended = F.coalesce(F.col("end_date"), F.lit(vocab.OPEN_END_DATE)) != vocab.OPEN_END_DATE
    activations = read_arriving(spark, internal_landing, max_files_per_trigger).select(
        F.col("user_id").alias("customer_id"),
        F.lit(None).cast("timestamp_ntz").alias("paid_at"),
        F.when(is_ended, local_midnight_utc("start_date")).otherwise(localize("last_updated")).alias("activated_at"),
    )
    payments = read_arriving(spark, billing_landing, max_files_per_trigger).select(
        "customer_id", localize("current_period_start").alias("paid_at"), F.lit(None).cast("timestamp_ntz").alias("activated_at")
    )
    events = activations.dropna(subset=["customer_id", "activated_at"]).unionByName(payments.dropna(subset=_KEYS))
    log_dir = f"{workspace}/activation_changes"

    def process(batch: DataFrame, batch_id: int) -> None:
        upserts.write_changes(batch, log_dir, batch_id)

    earliest = events.groupBy(*_KEYS).agg(F.min("activated_at").alias("activated_at"))
    last = run_available(earliest, process, f"{workspace}/checkpoints/activation_alerts", "activation_alerts_stream")
    upserts.compact_if_due(spark, log_dir, _KEYS, last, compact_every)
    rows = upserts.current_rows(spark, log_dir, _KEYS)
    paid = rows.where("paid_at IS NOT NULL").select(*_KEYS)
    active = rows.where("paid_at IS NULL").select("customer_id", "activated_at")
    due = F.timestamp_add("SECOND", F.lit(tolerance), F.col("paid_at"))
    late = paid.join(active, "customer_id", "left").where(F.col("activated_at").isNull() | (F.col("activated_at") > due))
    return late if as_of is None else late.where(due < F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))


# DuckDB SQL: payments that no activation precedes or follows in time.
ACTIVATION_ALERTS_SQL = f"""
WITH a AS (SELECT user_id, min(CASE WHEN coalesce(end_date, '9999-12-31') <> '9999-12-31'
    THEN {SQL_DATE.format(c="start_date")} - INTERVAL 8 HOUR ELSE {SQL_LOCAL_TO_UTC.format(c="last_updated")} END) AS activated_at
  FROM internal_subscriptions GROUP BY user_id),
p AS (SELECT DISTINCT customer_id, {SQL_LOCAL_TO_UTC.format(c="current_period_start")} AS paid_at FROM billing_subscriptions)
SELECT customer_id, paid_at, activated_at FROM p LEFT JOIN a ON p.customer_id = a.user_id
WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL AND (activated_at IS NULL OR activated_at > paid_at + INTERVAL 7200 SECOND)
"""
