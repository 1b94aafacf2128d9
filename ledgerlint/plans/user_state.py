"""Per-user state of both exports, and the issues it implies.

Every issue rule looks at one user only, and everything a rule needs combines
associatively over the user's raw rows: row counts add up, the latest row is a
``max(struct(...))`` in staging order, "any NULL end date" is a ``max`` of a
flag, and "some billing value differs" needs only the minimum and maximum of the
billing values. So the state can be built

* in one aggregation over whole tables,
* as a running aggregate over extract dates (the state as of every day), or
* by a streaming aggregation as rows arrive,

and the same function turns any of them into issues. A user's NULL id on either
side is its own entity (``null_side``), because NULL ids never pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.functions.timestamps import local_midnight_utc, localize
from ledgerlint.operators.lookups import map_vocabulary
from ledgerlint.plans import issue_table, reconciliation
from ledgerlint.plans.staging import BILLING_ORDER, INTERNAL_ORDER

ENTITY = ("user_id", "null_side")

_I_BEST = "struct<" + ",".join(f"{c}:string" for c in INTERNAL_ORDER) + ">"
_B_BEST = "struct<" + ",".join(f"{c}:string" for c in BILLING_ORDER) + ">"


def _none(t: str) -> Column:
    return F.lit(None).cast(t)


def side_rows(raw_internal: DataFrame, raw_billing: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Each raw row of either export as its contribution to its user's state.

    ``extra`` adds grouping columns computed from each raw row (such as its batch date).
    """
    extra = extra or {}
    internal = raw_internal.select(
        F.col("user_id"),
        F.when(F.col("user_id").isNull(), F.lit("internal")).alias("null_side"),
        *[c.alias(n) for n, c in extra.items()],
        F.lit(1).cast("bigint").alias("i_rows"),
        F.struct(*[F.col(c) for c in INTERNAL_ORDER]).alias("i_best"),
        F.col("end_date").isNull().alias("i_null_end"),
        _none("bigint").alias("b_rows"),
        _none(_B_BEST).alias("b_best"),
        _none("boolean").alias("b_null_cancel"),
        *[_none("string").alias(n) for n in ("b_plan_lo", "b_plan_hi", "b_status_lo", "b_status_hi")],
    )
    billing = raw_billing.select(
        F.col("customer_id").alias("user_id"),
        F.when(F.col("customer_id").isNull(), F.lit("billing")).alias("null_side"),
        *[c.alias(n) for n, c in extra.items()],
        _none("bigint").alias("i_rows"),
        _none(_I_BEST).alias("i_best"),
        _none("boolean").alias("i_null_end"),
        F.lit(1).cast("bigint").alias("b_rows"),
        F.struct(*[F.col(c) for c in BILLING_ORDER]).alias("b_best"),
        F.col("canceled_at").isNull().alias("b_null_cancel"),
        F.col("plan_name").alias("b_plan_lo"),
        F.col("plan_name").alias("b_plan_hi"),
        F.col("status").alias("b_status_lo"),
        F.col("status").alias("b_status_hi"),
    )
    return internal.unionByName(billing)


def state_combiners() -> list[tuple[str, Column]]:
    """(state column, aggregate combining contributions or partial states); NULLs are ignored."""
    return [
        ("i_rows", F.sum("i_rows")),
        ("i_best", F.max("i_best")),
        ("i_null_end", F.max("i_null_end")),
        ("b_rows", F.sum("b_rows")),
        ("b_best", F.max("b_best")),
        ("b_null_cancel", F.max("b_null_cancel")),
        ("b_plan_lo", F.min("b_plan_lo")),
        ("b_plan_hi", F.max("b_plan_hi")),
        ("b_status_lo", F.min("b_status_lo")),
        ("b_status_hi", F.max("b_status_hi")),
    ]


def state_aggregates() -> list[Column]:
    """The combiners as named aggregate columns, for ``groupBy().agg()``."""
    return [agg.alias(name) for name, agg in state_combiners()]


STATE_COLUMNS = (
    "i_rows",
    "i_best",
    "i_null_end",
    "b_rows",
    "b_best",
    "b_null_cancel",
    "b_plan_lo",
    "b_plan_hi",
    "b_status_lo",
    "b_status_hi",
)


def user_state(raw_internal: DataFrame, raw_billing: DataFrame) -> DataFrame:
    """The state of every entity over whole tables (one map-side-combined aggregation)."""
    return side_rows(raw_internal, raw_billing).groupBy(*ENTITY).agg(*state_aggregates())


def aligned_from_state(state: DataFrame, plan_mapping: DataFrame, status_mapping: DataFrame) -> DataFrame:
    """State rows as aligned staged pairs (``i_*`` and ``b_*`` columns, NULL for an absent side)."""
    i_here = F.coalesce(F.col("i_rows"), F.lit(0)) > 0
    b_here = F.coalesce(F.col("b_rows"), F.lit(0)) > 0
    s = state.select(
        "*",
        F.when(i_here, F.col("i_best.status")).alias("__i_status_raw"),
        F.when(b_here, F.col("b_best.status")).alias("__b_status_raw"),
        F.when(b_here, F.col("b_best.plan_name")).alias("__b_plan_raw"),
    )
    s = map_vocabulary(s, "__i_status_raw", status_mapping, "original_status", "mapped_status", out_col="i_status")
    s = map_vocabulary(s, "__b_status_raw", status_mapping, "original_status", "mapped_status", out_col="b_status")
    s = map_vocabulary(s, "__b_plan_raw", plan_mapping, "billing_plan", "internal_plan", out_col="b_plan")
    dup = F.col("user_id").isNotNull()
    return s.select(
        *state.columns,
        F.when(i_here, F.col("user_id")).alias("i_user_id"),
        F.when(i_here, F.col("i_best.plan")).alias("i_plan"),
        "i_status",
        F.when(i_here, F.col("i_best.start_date")).alias("i_start_date"),
        F.when(i_here, F.coalesce(F.col("i_best.end_date"), F.lit(vocab.OPEN_END_DATE))).alias("i_end_date"),
        F.when(i_here, localize(F.col("i_best.last_updated"))).alias("i_last_updated_timestamp"),
        F.when(i_here, dup & (F.col("i_rows") > 1)).alias("i_is_duplicated"),
        F.when(b_here, F.col("user_id")).alias("b_user_id"),
        "b_plan",
        "b_status",
        F.when(b_here, localize(F.col("b_best.current_period_start"))).alias("b_current_period_start_timestamp"),
        F.when(b_here, localize(F.col("b_best.current_period_end"))).alias("b_current_period_end_timestamp"),
        F.when(b_here, F.coalesce(localize(F.col("b_best.canceled_at")), F.lit(vocab.NOT_CANCELED_UTC).cast("timestamp_ntz"))).alias(
            "b_canceled_at_timestamp"
        ),
        F.when(b_here, dup & (F.col("b_rows") > 1)).alias("b_is_duplicated"),
    )


def issue_codes(
    state: DataFrame,
    plan_mapping: DataFrame,
    status_mapping: DataFrame,
    keep: tuple[str, ...] = (),
    detail: tuple[str, ...] = (),
) -> DataFrame:
    """Per state row: the entity, the ``keep`` columns, the sorted array of its issue codes and the
    reconciled columns named in ``detail``.

    The same rules as the issue table in corrected mode: the reconciliation rules
    on the aligned pair, NULL rules on the flags, and drift of the latest internal
    plan and status against the range of billing values (a lone side always drifts).
    """
    aligned = aligned_from_state(state.select(*ENTITY, *keep, *STATE_COLUMNS), plan_mapping, status_mapping)
    # The reconciled user_id is the entity's id; null_side and the state ride along.
    carry = ("null_side", *keep, *STATE_COLUMNS)
    rec = reconciliation.reconciled_from_aligned(aligned, vocab.LOCAL_OFFSET_HOURS, keep=carry)
    both = (F.coalesce(F.col("i_rows"), F.lit(0)) > 0) & (F.coalesce(F.col("b_rows"), F.lit(0)) > 0)
    rules = [
        (vocab.MISSING_IN_BILLING, F.col("missing_in_billing")),
        (vocab.MISSING_IN_INTERNAL, F.col("missing_in_internal")),
        (vocab.STATUS_MISMATCH, F.col("mismatched_status") != F.lit(vocab.ABSENT_LABEL)),
        (vocab.TIMESTAMP_DIFFERENCE, F.col("activation_timeliness") == F.lit(vocab.LATE_ACTIVATION)),
        (vocab.DUPLICATE_IN_BILLING, F.col("duplicate_billing_record")),
        (vocab.DUPLICATE_IN_INTERNAL, F.col("duplicate_internal_record")),
        (vocab.NULL_VALUES_IN_INTERNAL, F.coalesce(F.col("i_null_end"), F.lit(False))),
        (vocab.NULL_VALUES_IN_BILLING, F.coalesce(F.col("b_null_cancel"), F.lit(False))),
    ]
    for code, lo, hi, latest in (
        (vocab.PLAN_VALUES_MISALIGNED, "b_plan_lo", "b_plan_hi", "i_best.plan"),
        (vocab.STATUS_VALUES_MISALIGNED, "b_status_lo", "b_status_hi", "i_best.status"),
    ):
        v, mn, mx = F.col(latest), F.col(lo), F.col(hi)
        rules.append((code, ~both | (v.isNotNull() & mn.isNotNull() & ~((mn == v) & (mx == v)))))
    codes = F.array_sort(F.array_compact(F.array(*[F.when(p, F.lit(c)) for c, p in rules])))
    return rec.select(*ENTITY, *keep, codes.alias("issues"), *detail)


def reconciled_from_state(state: DataFrame, plan_mapping: DataFrame, status_mapping: DataFrame) -> DataFrame:
    """The corrected reconciliation (reconciled and detail columns) from entity states.

    A state row already pairs both sides of a user, so no join is needed.
    """
    aligned = aligned_from_state(state, plan_mapping, status_mapping)
    return reconciliation.reconciled_from_aligned(aligned, vocab.LOCAL_OFFSET_HOURS)


def issues_from_state(
    state: DataFrame, plan_mapping: DataFrame, status_mapping: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """The graded issue table from entity states: one row per (user, issue).

    A user with an id is one entity, so its (user, issue) pairs are already
    unique; only the NULL-id user, one entity per side, needs de-duplicating, and
    that touches a handful of rows rather than shuffling the whole table.
    """
    codes = issue_codes(state, plan_mapping, status_mapping)
    exploded = codes.select("user_id", F.explode("issues").alias("dq_issue"))
    keyed = exploded.where(F.col("user_id").isNotNull())
    unkeyed = exploded.where(F.col("user_id").isNull()).distinct()
    return issue_table.attach_severity(keyed.unionByName(unkeyed), catalogue).select(*issue_table.ISSUE_COLUMNS)


# -- the legacy rules from per-user state ---------------------------------------------------------


def legacy_state(raw_internal: DataFrame, raw_billing: DataFrame, status_mapping: DataFrame) -> DataFrame:
    """Per-user state for the legacy rules, where every billing row is its own pair.

    Beyond the corrected state it keeps, for the billing side, the set of mapped
    statuses (bounded by the mapping), whether any status is unmapped, and the
    earliest and latest period start (any unknown flagged); the internal latest
    row ranks a NULL update time first.
    """
    b = map_vocabulary(raw_billing, "status", status_mapping, "original_status", "mapped_status", out_col="__mapped")
    paid = localize("current_period_start")
    internal = raw_internal.select(
        F.col("user_id"),
        F.when(F.col("user_id").isNull(), F.lit("internal")).alias("null_side"),
        F.lit(1).cast("bigint").alias("i_rows"),
        F.struct(F.col("last_updated").isNull().alias("lead_null"), *[F.col(c) for c in INTERNAL_ORDER]).alias("i_best"),
        F.col("end_date").isNull().alias("i_null_end"),
        *[_none(t).alias(n) for n, t in _LEGACY_BILLING_TYPES],
    )
    billing = b.select(
        F.col("customer_id").alias("user_id"),
        F.when(F.col("customer_id").isNull(), F.lit("billing")).alias("null_side"),
        _none("bigint").alias("i_rows"),
        _none("struct<lead_null:boolean," + _I_BEST[len("struct<"):]).alias("i_best"),
        _none("boolean").alias("i_null_end"),
        F.lit(1).cast("bigint").alias("b_rows"),
        F.col("canceled_at").isNull().alias("b_null_cancel"),
        F.col("plan_name").alias("b_plan_lo"),
        F.col("plan_name").alias("b_plan_hi"),
        F.col("status").alias("b_status_lo"),
        F.col("status").alias("b_status_hi"),
        F.col("__mapped").alias("b_mapped"),
        F.col("__mapped").isNull().alias("b_unmapped"),
        paid.alias("b_paid_lo"),
        paid.alias("b_paid_hi"),
        paid.isNull().alias("b_paid_unknown"),
    )
    return internal.unionByName(billing).groupBy(*ENTITY).agg(
        F.sum("i_rows").alias("i_rows"),
        F.max("i_best").alias("i_best"),
        F.max("i_null_end").alias("i_null_end"),
        F.sum("b_rows").alias("b_rows"),
        F.max("b_null_cancel").alias("b_null_cancel"),
        F.min("b_plan_lo").alias("b_plan_lo"),
        F.max("b_plan_hi").alias("b_plan_hi"),
        F.min("b_status_lo").alias("b_status_lo"),
        F.max("b_status_hi").alias("b_status_hi"),
        F.collect_set("b_mapped").alias("b_mapped"),
        F.max("b_unmapped").alias("b_unmapped"),
        F.min("b_paid_lo").alias("b_paid_lo"),
        F.max("b_paid_hi").alias("b_paid_hi"),
        F.max("b_paid_unknown").alias("b_paid_unknown"),
    )


_LEGACY_BILLING_TYPES = (
    ("b_rows", "bigint"),
    ("b_null_cancel", "boolean"),
    ("b_plan_lo", "string"),
    ("b_plan_hi", "string"),
    ("b_status_lo", "string"),
    ("b_status_hi", "string"),
    ("b_mapped", "string"),
    ("b_unmapped", "boolean"),
    ("b_paid_lo", "timestamp_ntz"),
    ("b_paid_hi", "timestamp_ntz"),
    ("b_paid_unknown", "boolean"),
)


def legacy_issues_from_state(state: DataFrame, status_mapping: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The issue table under the legacy rules, from ``legacy_state``.

    A user fires an issue when any of its pairs (internal latest row with each
    billing row) does: the status rule fires when some pair does not disagree, the
    timing rule when some pair is not same-UTC-day within the tolerance.
    """
    i_here = F.coalesce(F.col("i_rows"), F.lit(0)) > 0
    b_here = F.coalesce(F.col("b_rows"), F.lit(0)) > 0
    keyed = F.col("user_id").isNotNull()
    s = state.withColumn("__i_raw", F.when(i_here, F.col("i_best.status")))
    s = map_vocabulary(s, "__i_raw", status_mapping, "original_status", "mapped_status", out_col="__i_mapped")
    ended = F.coalesce(F.col("i_best.end_date"), F.lit(vocab.OPEN_END_DATE)) != F.lit(vocab.OPEN_END_DATE)
    activated = F.when(ended, local_midnight_utc(F.col("i_best.start_date"))).otherwise(localize(F.col("i_best.last_updated")))
    s = s.withColumn("__act", F.when(i_here, activated))
    both = i_here & b_here
    act, lo, hi = F.col("__act"), F.col("b_paid_lo"), F.col("b_paid_hi")
    every_pair_on_time = (
        act.isNotNull()
        & ~F.coalesce(F.col("b_paid_unknown"), F.lit(True))
        & (hi <= act)
        & (lo >= F.timestamp_add("SECOND", F.lit(-vocab.TOLERANCE_SECONDS), act))
        & (F.to_date(lo) == F.to_date(act))
        & (F.to_date(hi) == F.to_date(act))
    )
    some_pair_agrees = (
        F.col("__i_mapped").isNull()
        | F.coalesce(F.col("b_unmapped"), F.lit(False))
        | F.array_contains(F.col("b_mapped"), F.col("__i_mapped"))
    )
    rules = [
        (vocab.MISSING_IN_BILLING, keyed & i_here & ~b_here),
        (vocab.MISSING_IN_INTERNAL, keyed & b_here & ~i_here),
        (vocab.STATUS_MISMATCH, ~both | some_pair_agrees),
        (vocab.TIMESTAMP_DIFFERENCE, ~both | ~every_pair_on_time),
        (vocab.DUPLICATE_IN_BILLING, keyed & (F.coalesce(F.col("b_rows"), F.lit(0)) > 1)),
        (vocab.DUPLICATE_IN_INTERNAL, keyed & (F.coalesce(F.col("i_rows"), F.lit(0)) > 1)),
        (vocab.NULL_VALUES_IN_INTERNAL, F.coalesce(F.col("i_null_end"), F.lit(False))),
        (vocab.NULL_VALUES_IN_BILLING, F.coalesce(F.col("b_null_cancel"), F.lit(False))),
    ]
    for code, lo_c, hi_c, latest in (
        (vocab.PLAN_VALUES_MISALIGNED, "b_plan_lo", "b_plan_hi", "i_best.plan"),
        (vocab.STATUS_VALUES_MISALIGNED, "b_status_lo", "b_status_hi", "i_best.status"),
    ):
        v, mn, mx = F.col(latest), F.col(lo_c), F.col(hi_c)
        rules.append((code, ~both | (v.isNotNull() & mn.isNotNull() & ~((mn == v) & (mx == v)))))
    codes = F.array_compact(F.array(*[F.when(p, F.lit(c)) for c, p in rules]))
    rows = s.select("user_id", F.explode(codes).alias("dq_issue"))
    unique = rows.where(F.col("user_id").isNotNull()).unionByName(rows.where(F.col("user_id").isNull()).distinct())
    return issue_table.attach_severity(unique, catalogue).select(*issue_table.ISSUE_COLUMNS)
