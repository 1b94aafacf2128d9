"""Jobs over time: how a user's subscription and reconciliation changed, and periods billed twice.

Every function takes ``(spark, source_dir)`` and returns a DataFrame. All instants are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.functions.timestamps import localize, parse_date, utc_to_local
from ledgerlint.operators.audit import add_model_audit
from ledgerlint.operators.lookups import map_vocabulary
from ledgerlint.plans import reconciliation, staging, user_state
from ledgerlint.plans.models import SubscriptionModels
from ledgerlint.sources.tables import read_table
from ledgerlint.sources.warehouse import Warehouse, workspace_for

EARLIER_RUN = "2025-03-31"


def subscription_state_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stretch of time in which a user's plan and status stayed the same.

    Rows without a user or a valid update time are ignored; of rows with one user and
    time the greatest plan, then status, counts. They are combined before the shuffle,
    so a user brings at most one row per second to the window.
    """
    return state_history(read_table(spark, source_dir, vocab.INTERNAL))


def state_history(raw_internal: DataFrame) -> DataFrame:
    """The stretches of unchanged plan and status of raw internal rows; see ``subscription_state_history``."""
    states = raw_internal.select(
        "user_id", localize("last_updated").alias("valid_from"), F.struct("plan", "status").alias("state")
    )
    states = states.dropna(subset=["user_id", "valid_from"]).groupBy("user_id", "valid_from").agg(F.max("state").alias("state"))
    in_time = Window.partitionBy("user_id").orderBy("valid_from")
    starts = states.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        "user_id", "state.plan", "state.status", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to")
    )


def double_billed_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unbroken stretch of time that two or more billed periods of a customer cover.

    Copies of a period count once. Starts add one to the number of open periods and ends
    take one away, so no two periods are ever paired.
    """
    periods = read_table(spark, source_dir, vocab.BILLING).select(
        "customer_id", localize("current_period_start").alias("start"), localize("current_period_end").alias("end")
    )
    periods = periods.where("customer_id IS NOT NULL AND start < end").distinct()
    edges = periods.select("customer_id", F.explode(F.create_map("start", F.lit(1), "end", F.lit(-1))).alias("at", "step"))
    edges = edges.groupBy("customer_id", "at").agg(F.sum("step").alias("step"))
    in_time = Window.partitionBy("customer_id").orderBy("at")
    double = edges.withColumn("double", F.sum("step").over(in_time) >= 2)
    turns = double.withColumn("before", F.lag("double", 1, False).over(in_time)).where("double != before")
    return (
        turns.withColumn("overlap_end", F.lead("at").over(in_time))
        .where("double")
        .select("customer_id", F.col("at").alias("overlap_start"), "overlap_end")
    )


def charges_without_active_plan(
    spark: SparkSession, source_dir: str, tolerance: int = vocab.TOLERANCE_SECONDS
) -> DataFrame:
    """Payments taken while the application showed the customer's subscription as not active.

    A payment is excused if an active state holds at some moment within ``tolerance`` seconds of it. States
    and payments are one sorted sequence per customer, so each payment finds its state and the latest active
    one without being paired with others. Copies are removed before: a customer has at most one state and
    one payment a second.
    """
    m = SubscriptionModels(spark, source_dir)
    states = map_vocabulary(state_history(m.raw_internal), "status", m.status_mapping, "original_status", "mapped_status", out_col="mapped")
    second = lambda time: F.timestamp_diff("SECOND", F.lit(vocab.ABSENT_TIMESTAMP).cast("timestamp_ntz"), time)
    still_active = F.when(F.col("mapped") == vocab.ACTIVE, F.coalesce(second(F.col("valid_to")), F.lit(2**62)))
    states = states.select(
        F.col("user_id").alias("customer_id"),
        second(F.col("valid_from")).alias("at"),
        F.struct("plan", "status", "mapped", "valid_from").alias("state"),
        still_active.alias("active_until"),
    )
    payments = m.raw_billing.select("customer_id", localize("current_period_start").alias("paid_at")).dropna().distinct()
    events = states.unionByName(payments.withColumn("at", second(F.col("paid_at"))), allowMissingColumns=True)
    until_now = Window.partitionBy("customer_id").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    until_soon = Window.partitionBy("customer_id").orderBy("at").rangeBetween(Window.unboundedPreceding, tolerance)
    seen = events.select(
        "customer_id",
        "paid_at",
        "at",
        F.last("state", ignorenulls=True).over(until_now).alias("state"),
        F.max("active_until").over(until_soon).alias("active_until"),
    )
    is_excused = F.coalesce(F.col("active_until") > F.col("at") - tolerance, F.lit(False))
    charged = seen.where(F.col("paid_at").isNotNull() & (F.col("state.mapped") != vocab.ACTIVE) & ~is_excused)
    return charged.select("customer_id", "paid_at", "state.plan", "state.status", "state.valid_from")


def monthly_subscriber_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers who joined and left per month and plan, and how many there were then.

    A user's first and last day are the application's, else the payment provider's. A month in which nobody
    of a plan joined or left has no row.
    """
    detail = SubscriptionModels(spark, source_dir).reconciled_detail.where("user_id IS NOT NULL")
    open_end = F.lit(vocab.OPEN_END_DATE).cast("date")
    day = lambda own, billed: F.coalesce(
        F.nullif(parse_date(own), open_end), F.nullif(F.to_date(utc_to_local(F.col(billed))), open_end)
    )
    users = detail.select(
        "plan",
        day("internal_start_date", "billing_current_period_start_timestamp").alias("first"),
        day("internal_end_date", "billing_canceled_at_timestamp").alias("last"),
    ).where("first IS NOT NULL")
    left = F.when(F.col("last").isNotNull(), F.greatest("first", "last"))
    moves = users.select("plan", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("joined"), F.lit(0).alias("left")),
        F.struct(left.alias("day"), F.lit(0).alias("joined"), F.lit(1).alias("left")),
    )).alias("move")).select("plan", "move.*").dropna(subset=["day"])
    months = moves.groupBy("plan", F.substring(F.col("day").cast("string"), 1, 7).alias("month")).agg(
        F.sum("joined").alias("joined_users"), F.sum("left").alias("left_users")
    )
    so_far = Window.partitionBy("plan").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("subscribers", F.sum(F.col("joined_users") - F.col("left_users")).over(so_far))


def reconciliation_delta(spark: SparkSession, source_dir: str, earlier: str = EARLIER_RUN) -> DataFrame:
    """Users whose reconciliation class differs between the run of day ``earlier`` and a run over all rows.

    The earlier run sees the rows extracted up to and on that day. Both core tables are
    kept, the earlier one with its day in the name and as snapshot date. A user that a run lacks has no class there.
    """
    models = SubscriptionModels(spark, source_dir)
    wh = Warehouse(spark, workspace_for(spark, source_dir, "reconciliation_runs"))
    known = F.substring("dw_extract_timestamp_myt", 1, 10) <= earlier
    state = user_state.user_state(models.raw_internal.where(known), models.raw_billing.where(known))
    runs = {
        "old_class": (
            user_state.reconciled_from_state(state, models.plan_mapping, models.status_mapping),
            f"cleaned_subscriptions_{earlier.replace('-', '_')}",
        ),
        "new_class": (models.reconciled_detail, "cleaned_subscriptions"),
    }
    classes = []
    for column, (detail, name) in runs.items():
        core = add_model_audit(reconciliation.fill_absent(detail), "user_id", snapshot=True)
        if column == "old_class":
            core = core.withColumn("dw_snapshot_date", F.lit(earlier).cast("date"))
        written = wh.read_version("core", name, wh.replace(core, "core", name)["version"])
        classes.append(reconciliation.classify_users(written).where("user_id IS NOT NULL").withColumnRenamed("result", column))
    both = classes[0].join(classes[1], "user_id", "full")
    return both.where(~F.col("old_class").eqNullSafe(F.col("new_class"))).select("user_id", "old_class", "new_class")


# -- DuckDB statements of the results above, used to test them ------------------------------

# Stretches of unchanged plan and status, by numbering the changes.
SUBSCRIPTION_STATE_HISTORY_SQL = f"""
WITH r AS (SELECT user_id, plan, status, {staging.SQL_LOCAL_TO_UTC.format(c="last_updated")} AS since FROM internal_subscriptions),
one AS (SELECT * FROM r WHERE user_id IS NOT NULL AND since IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, since ORDER BY plan DESC NULLS LAST, status DESC NULLS LAST) = 1),
c AS (SELECT *, row_number() OVER w = 1 OR plan IS DISTINCT FROM lag(plan) OVER w
  OR status IS DISTINCT FROM lag(status) OVER w AS changed FROM one WINDOW w AS (PARTITION BY user_id ORDER BY since))
SELECT user_id, plan, status, since AS valid_from, lead(since) OVER (PARTITION BY user_id ORDER BY since) AS valid_to
FROM c WHERE changed
"""

# Pairs of different periods that overlap, their common parts merged.
DOUBLE_BILLED_PERIODS_SQL = f"""
WITH r AS (SELECT DISTINCT customer_id AS c, {staging.SQL_LOCAL_TO_UTC.format(c="current_period_start")} AS s,
  {staging.SQL_LOCAL_TO_UTC.format(c="current_period_end")} AS e FROM billing_subscriptions),
p AS (SELECT * FROM r WHERE c IS NOT NULL AND s < e),
o AS (SELECT DISTINCT a.c, greatest(a.s, b.s) AS s, least(a.e, b.e) AS e
  FROM p a JOIN p b ON a.c = b.c AND (a.s, a.e) < (b.s, b.e) AND a.s < b.e AND b.s < a.e),
m AS (SELECT *, max(e) OVER (PARTITION BY c ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM o),
g AS (SELECT *, count(*) FILTER (WHERE reached IS NULL OR s > reached) OVER (PARTITION BY c ORDER BY s, e) AS part FROM m)
SELECT c AS customer_id, min(s) AS overlap_start, max(e) AS overlap_end FROM g GROUP BY c, part
"""

# Classes of a run over the rows known on the earlier day against those over all rows.
RECONCILIATION_DELTA_SQL = f"""
WITH late AS ({reconciliation.CLASSIFY_USERS_SQL}),
early AS ({reconciliation.CLASSIFY_USERS_SQL
    .replace("FROM internal_subscriptions", f"FROM (SELECT * FROM internal_subscriptions WHERE dw_extract_timestamp_myt[1:10] <= '{EARLIER_RUN}')")
    .replace("FROM billing_subscriptions", f"FROM (SELECT * FROM billing_subscriptions WHERE dw_extract_timestamp_myt[1:10] <= '{EARLIER_RUN}')")})
SELECT coalesce(o.user_id, n.user_id) AS user_id, o.result AS old_class, n.result AS new_class
FROM (SELECT * FROM early WHERE user_id IS NOT NULL) o FULL JOIN (SELECT * FROM late WHERE user_id IS NOT NULL) n
  ON o.user_id = n.user_id
WHERE o.result IS DISTINCT FROM n.result
"""

# Payments compared with every state of their customer.
CHARGES_WITHOUT_ACTIVE_PLAN_SQL = f"""
WITH h AS ({SUBSCRIPTION_STATE_HISTORY_SQL}),
s AS (SELECT h.*, m.mapped_status AS mapped FROM h LEFT JOIN status_mapping m ON h.status = m.original_status),
p AS (SELECT DISTINCT customer_id, {staging.SQL_LOCAL_TO_UTC.format(c="current_period_start")} AS paid_at FROM billing_subscriptions)
SELECT p.customer_id, p.paid_at, s.plan, s.status, s.valid_from
FROM p JOIN s ON p.customer_id = s.user_id AND s.valid_from <= p.paid_at AND (s.valid_to IS NULL OR p.paid_at < s.valid_to)
WHERE s.mapped <> 'ACTIVE' AND NOT EXISTS (SELECT 1 FROM s a WHERE a.user_id = p.customer_id AND a.mapped = 'ACTIVE'
  AND a.valid_from <= p.paid_at + INTERVAL 7200 SECOND AND (a.valid_to IS NULL OR a.valid_to > p.paid_at - INTERVAL 7200 SECOND))
"""

# First and last days per user, then running totals by month.
MONTHLY_SUBSCRIBER_MOVEMENT_SQL = f"""
WITH r AS ({reconciliation.RECONCILE_SQL}), s AS ({staging.STAGE_INTERNAL_SQL}), b AS ({staging.STAGE_BILLING_SQL}),
d AS (SELECT r.plan,
    coalesce(nullif({staging.SQL_DATE.format(c="s.start_date")}::DATE, DATE '9999-12-31'),
      nullif((b.current_period_start_timestamp + INTERVAL 8 HOUR)::DATE, DATE '9999-12-31')) AS first,
    coalesce(nullif({staging.SQL_DATE.format(c="s.end_date")}::DATE, DATE '9999-12-31'),
      nullif((b.canceled_at_timestamp + INTERVAL 8 HOUR)::DATE, DATE '9999-12-31')) AS last
  FROM r LEFT JOIN s ON s.user_id = r.user_id LEFT JOIN b ON b.user_id = r.user_id WHERE r.user_id IS NOT NULL),
e AS (SELECT plan, strftime(first, '%Y-%m') AS month, 1 AS j, 0 AS l FROM d WHERE first IS NOT NULL
  UNION ALL SELECT plan, strftime(greatest(first, last), '%Y-%m'), 0, 1 FROM d WHERE first IS NOT NULL AND last IS NOT NULL),
m AS (SELECT plan, month, sum(j)::BIGINT AS joined_users, sum(l)::BIGINT AS left_users FROM e GROUP BY ALL)
SELECT *, (sum(joined_users - left_users) OVER (PARTITION BY plan ORDER BY month))::BIGINT AS subscribers FROM m
"""
