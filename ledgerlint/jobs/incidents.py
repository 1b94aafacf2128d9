"""Jobs that trace missing subscriptions to their cause: an outage, or an id written differently.

Every function takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.functions.names import normal_id
from ledgerlint.functions.timestamps import parse_date, parse_wall_clock, seconds_between
from ledgerlint.operators.bursts import chance_of_as_many
from ledgerlint.plans import reconciliation, staging
from ledgerlint.plans.models import SubscriptionModels
from ledgerlint.sources.exports import workers_can_import_package

# Days with as many missing users by chance at most this often are outages.
OUTAGE_CHANCE = 0.00001


def outage_days(spark: SparkSession, source_dir: str, limit: float = OUTAGE_CHANCE) -> DataFrame:
    """New users per day whom each system failed to record, and whether that looks like an outage.

    A day's users are those of the other system. Users are counted per day before any day is judged, so
    Python sees one row per day and system.
    """
    workers_can_import_package(spark)
    known = SubscriptionModels(spark, source_dir).state.where("user_id IS NOT NULL")
    sides = [
        ("billing", "i_rows", parse_date("i_best.start_date"), "b_rows"),
        ("internal", "b_rows", F.to_date(parse_wall_clock("b_best.current_period_start")), "i_rows"),
    ]
    seen = F.array(*(
        F.struct(F.lit(system).alias("system"), F.when(F.col(here).isNotNull(), day).alias("day"), F.col(there).isNull().alias("is_missing"))
        for system, here, day, there in sides
    ))
    users = known.select(F.explode(seen).alias("user")).select("user.*").where("day IS NOT NULL")
    days = users.groupBy("system", "day").agg(F.count(F.lit(1)).alias("users"), F.count_if("is_missing").alias("missing_users"))
    of_system = Window.partitionBy("system")
    share = F.sum("missing_users").over(of_system) / F.sum("users").over(of_system)

    @F.pandas_udf("double")
    def chance(users: pd.Series, missing: pd.Series, share: pd.Series) -> pd.Series:
        return pd.Series([chance_of_as_many(int(n), int(k), p) for n, k, p in zip(users, missing, share)], dtype="float64")

    judged = days.withColumn("share", share)
    return judged.select("system", "day", "users", "missing_users", (chance("users", "missing_users", "share") < limit).alias("outage"))


def _one_character_left_out(text: str) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    )


def _neighbours_swapped(text: str) -> Column:
    """The text with each two neighbouring characters swapped; none for a text of one character."""
    swapped = lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(1)), F.substring(text, i, F.lit(1)), F.substring(text, i + 2, F.length(text))
    )
    return F.when(F.length(text) > 1, F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1))), swapped))


def link_split_subscriptions(spark: SparkSession, source_dir: str, tolerance: int = vocab.TOLERANCE_SECONDS) -> DataFrame:
    """One-sided ids of both exports that are equal but for one typing error and whose times agree.

    Two ids at most one error apart share a form: the id itself or the id with one character left out.
    They are joined on a form and a stretch of time, so only ids that may match ever meet.
    """
    detail = SubscriptionModels(spark, source_dir).reconciled_detail
    activated = reconciliation.activation_time("internal_start_date", "internal_end_date", "internal_last_updated_timestamp")
    stretch = F.floor(F.timestamp_diff("SECOND", F.lit(vocab.ABSENT_TIMESTAMP).cast("timestamp_ntz"), F.col("time")) / (tolerance + 1))

    def forms(missing: str, name: str, time: Column, near: tuple[int, ...]) -> DataFrame:
        rows = detail.where(F.col(missing)).select(F.col("user_id").alias(f"{name}_id"), normal_id("user_id").alias(name), time.alias("time"))
        rows = rows.dropna().withColumn("stretch", F.explode(F.array(*(stretch + k for k in near))))
        all_forms = F.transform(F.array_distinct(F.array_append(_one_character_left_out(name), F.col(name))), lambda form: F.xxhash64(form))
        return rows.select(f"{name}_id", name, F.col("time").alias(f"{name}_time"), "stretch", F.explode(all_forms).alias("form"))

    internal = forms("missing_in_billing", "internal", activated, (-1, 0, 1))
    billing = forms("missing_in_internal", "billing", F.col("billing_current_period_start_timestamp"), (0,))
    lag = seconds_between(F.col("internal_time"), F.col("billing_time"))
    met = internal.join(billing, ["form", "stretch"]).where(F.abs(lag) <= tolerance)
    is_near = (F.levenshtein("internal", "billing") <= 1) | F.coalesce(F.array_contains(_neighbours_swapped("internal"), F.col("billing")), F.lit(False))
    return met.where(is_near).select("internal_id", "billing_id", lag.alias("lag_seconds")).distinct()


# -- DuckDB statement of the linked ids, used to test them ------------------------------

# Every internal id compared with every billing id.
LINK_SPLIT_SUBSCRIPTIONS_SQL = f"""
WITH s AS ({staging.STAGE_INTERNAL_SQL}), b AS ({staging.STAGE_BILLING_SQL}),
i AS (SELECT user_id, upper(trim(user_id)) AS n, CASE WHEN end_date <> '9999-12-31'
    THEN {staging.SQL_DATE.format(c="start_date")} - INTERVAL 8 HOUR ELSE last_updated_timestamp END AS t
  FROM s WHERE trim(user_id) <> '' AND user_id NOT IN (SELECT user_id FROM b WHERE user_id IS NOT NULL)),
o AS (SELECT user_id, upper(trim(user_id)) AS n, current_period_start_timestamp AS t
  FROM b WHERE trim(user_id) <> '' AND user_id NOT IN (SELECT user_id FROM s WHERE user_id IS NOT NULL))
SELECT i.user_id AS internal_id, o.user_id AS billing_id, date_diff('second', o.t, i.t) AS lag_seconds
FROM i JOIN o ON abs(date_diff('second', o.t, i.t)) <= 7200 AND damerau_levenshtein(i.n, o.n) <= 1
"""
