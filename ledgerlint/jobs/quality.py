"""Raw-layer quality jobs: declared checks, vocabulary and format failures, profiles,
quarantine, deduplication of re-ingested rows, raw table replacement and audit stamping.

Every function takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.operators import profile
from ledgerlint.operators.audit import add_ingest_audit
from ledgerlint.operators.dedupe import dedupe_content, repeated_keys as repeated_key_counts
from ledgerlint.plans import raw_checks
from ledgerlint.plans.models import SubscriptionModels
from ledgerlint.plans.staging import SQL_DATE, SQL_LOCAL_TO_UTC
from ledgerlint.sources.tables import read_table
from ledgerlint.sources.warehouse import Warehouse, workspace_for


def _union(dfs):
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, source_dir, t) for t in (vocab.INTERNAL, vocab.BILLING)}


def raw_check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 24 declared raw checks of both exports; results are appended to a check history table."""
    raw = _raw(spark, source_dir)
    results = raw_checks.run_raw_checks(raw[vocab.INTERNAL], raw[vocab.BILLING])
    run_id = uuid.uuid4().hex
    run_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    stamped = results.withColumns(
        {"run_id": F.lit(run_id), "run_at": F.lit(run_at).cast("timestamp_ntz")}
    )
    history = f"{workspace_for(spark, source_dir)}/audit/raw_check_results"
    stamped.coalesce(1).write.mode("append").parquet(history)
    return (
        spark.read.parquet(history)
        .where(F.col("run_id") == F.lit(run_id))
        .select("table_name", "column_name", "check_name", "failures", "passed")
    )


def unaccepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return _union(
        [profile.unaccepted_values(raw[t], t, c, values) for (t, c), values in vocab.ACCEPTED_VALUES.items()]
    )


def repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return _union(
        [
            repeated_key_counts(raw[t], vocab.KEYS[t]).select(
                F.lit(t).alias("table_name"), F.col(vocab.KEYS[t]).alias("user_id"), "rows"
            )
            for t in (vocab.INTERNAL, vocab.BILLING)
        ]
    )


def column_name_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corresponding business columns whose names differ, and columns without a counterpart.

    Reads only the two tables' schemas.
    """
    raw = _raw(spark, source_dir)
    left, right = set(raw[vocab.INTERNAL].columns), set(raw[vocab.BILLING].columns)
    rows = []
    paired_left, paired_right = set(), set()
    for lc, rc in vocab.CORRESPONDING_COLUMNS:
        if lc in left and rc in right:
            paired_left.add(lc)
            paired_right.add(rc)
            if lc != rc:
                rows.append((lc, rc))
    rows += [(c, None) for c in vocab.INTERNAL_COLUMNS if c in left and c not in paired_left]
    rows += [(None, c) for c in vocab.BILLING_COLUMNS if c in right and c not in paired_right]
    return spark.createDataFrame(rows, "internal_column string, billing_column string")


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows failing the raw checks, with every reason; clean rows are written onward unchanged.

    Both the quarantine table and the clean tables are published; the result is the
    quarantine table read back.
    """
    raw = _raw(spark, source_dir)
    wh = Warehouse(spark, workspace_for(spark, source_dir))
    quarantined = []
    for t, df in raw.items():
        # Both outputs come from one evaluation of the reasons, written once.
        with_reasons = wh.materialize(df.withColumn("__reasons", raw_checks.invalid_reasons(df, t)), "audit", f"checked_{t}")
        wh.replace(with_reasons.where(F.size("__reasons") == 0).drop("__reasons"), "clean", t)
        quarantined.append(
            with_reasons.where(F.size("__reasons") > 0).select(
                F.lit(t).alias("table_name"), "dw_id", F.col("__reasons").alias("reasons")
            )
        )
    v = wh.replace(_union(quarantined), "quarantine", "invalid_rows")
    return wh.read_version("quarantine", "invalid_rows", v["version"]).select("table_name", "dw_id", "reasons")


def timestamp_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return _union(
        [profile.timestamp_parse_failures(raw[t], t, c) for t in (vocab.INTERNAL, vocab.BILLING) for c in vocab.TIME_COLUMNS[t]]
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return _union([profile.column_profile(raw[t], t) for t in (vocab.INTERNAL, vocab.BILLING)])


def top_repeated_users(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    raw = _raw(spark, source_dir)
    return _union([profile.top_keys(raw[t], t, vocab.KEYS[t], k) for t in (vocab.INTERNAL, vocab.BILLING)])


def unmapped_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    m = SubscriptionModels(spark, source_dir)
    return _union(
        [
            profile.unmapped_values(m.raw_internal, vocab.INTERNAL, "status", m.status_mapping, "original_status"),
            profile.unmapped_values(m.raw_billing, vocab.BILLING, "status", m.status_mapping, "original_status"),
            profile.unmapped_values(m.raw_billing, vocab.BILLING, "plan_name", m.plan_mapping, "billing_plan"),
        ]
    )


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return profile.late_rows(
        raw[vocab.INTERNAL], vocab.INTERNAL, "last_updated", "dw_extract_timestamp_myt"
    ).unionByName(profile.late_rows(raw[vocab.BILLING], vocab.BILLING, "current_period_start", "dw_extract_timestamp_myt"))


def dedupe_reingested_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw row per distinct business content, the earliest extract kept.

    A new version of each ``raw`` table is published without the dropped copies. The result lists each
    kept row id with the number of raw rows that shared its content.
    """
    raw = _raw(spark, source_dir)
    wh = Warehouse(spark, workspace_for(spark, source_dir))
    audit = list(vocab.INGEST_AUDIT_COLUMNS)
    keep_order = ["dw_extract_timestamp_myt", "dw_id"] + [c for c in audit if c not in ("dw_extract_timestamp_myt", "dw_id")]
    out = []
    for t, df in raw.items():
        business = list(vocab.INTERNAL_COLUMNS if t == vocab.INTERNAL else vocab.BILLING_COLUMNS)
        kept = wh.materialize(dedupe_content(df, business, keep_order), "audit", f"deduplicated_{t}")
        wh.replace(kept.select(*df.columns), "raw", t)
        out.append(kept.select(F.lit(t).alias("table_name"), "dw_id", "copies"))
    return _union(out)


def replace_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both exports unchanged to the raw layer, each replaced atomically; rows per table."""
    raw = _raw(spark, source_dir)
    wh = Warehouse(spark, workspace_for(spark, source_dir))
    report = [(t, wh.replace(df, "raw", t)) for t, df in raw.items()]
    return spark.createDataFrame(
        [(t, r["rows"], r["seconds"]) for t, r in report], "table_name string, rows bigint, seconds double"
    ).select("table_name", "rows")


def add_ingest_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stamp the internal export's business columns with fresh ingest audit columns."""
    business = read_table(spark, source_dir, vocab.INTERNAL).select(*vocab.INTERNAL_COLUMNS)
    stamped = add_ingest_audit(business, vocab.LOADER_NAME)
    return stamped.select("user_id", "plan", "status", "dw_id", "dw_is_deleted")


# -- DuckDB statements of the results above, used to test them ------------------------------

_ACCEPTED = {k: ", ".join(f"'{v}'" for v in vals) for k, vals in vocab.ACCEPTED_VALUES.items()}

# Values outside the accepted vocabularies, with row counts.
UNACCEPTED_VALUES_SQL = f"""
SELECT 'internal_subscriptions' AS table_name, 'plan' AS column_name, plan AS value, count(*) AS rows
FROM internal_subscriptions WHERE plan NOT IN ({_ACCEPTED[(vocab.INTERNAL, 'plan')]}) GROUP BY ALL
UNION ALL SELECT 'internal_subscriptions', 'status', status, count(*)
FROM internal_subscriptions WHERE status NOT IN ({_ACCEPTED[(vocab.INTERNAL, 'status')]}) GROUP BY ALL
UNION ALL SELECT 'billing_subscriptions', 'plan_name', plan_name, count(*)
FROM billing_subscriptions WHERE plan_name NOT IN ({_ACCEPTED[(vocab.BILLING, 'plan_name')]}) GROUP BY ALL
UNION ALL SELECT 'billing_subscriptions', 'status', status, count(*)
FROM billing_subscriptions WHERE status NOT IN ({_ACCEPTED[(vocab.BILLING, 'status')]}) GROUP BY ALL
"""

# Ids on more than one raw row.
REPEATED_KEYS_SQL = """
SELECT 'internal_subscriptions' AS table_name, user_id, count(*) AS rows
FROM internal_subscriptions WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'billing_subscriptions', customer_id, count(*)
FROM billing_subscriptions WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
"""

_INVALID_TIME = "({c} IS NOT NULL AND " + SQL_LOCAL_TO_UTC + " IS NULL)"

# Present time values that are not valid local time text.
TIMESTAMP_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows "
    f"FROM {t} WHERE {_INVALID_TIME.format(c=c)} GROUP BY ALL"
    for t in (vocab.INTERNAL, vocab.BILLING)
    for c in vocab.TIME_COLUMNS[t]
)

# The twenty ids with most raw rows per export.
TOP_REPEATED_USERS_SQL = """
SELECT table_name, CAST(rank AS INTEGER) AS rank, user_id, rows FROM (
  SELECT table_name, user_id, rows, row_number() OVER (PARTITION BY table_name ORDER BY rows DESC, user_id ASC) AS rank
  FROM (SELECT 'internal_subscriptions' AS table_name, user_id, count(*) AS rows
        FROM internal_subscriptions WHERE user_id IS NOT NULL GROUP BY user_id
        UNION ALL
        SELECT 'billing_subscriptions', customer_id, count(*)
        FROM billing_subscriptions WHERE customer_id IS NOT NULL GROUP BY customer_id) c
) r WHERE rank <= 20
"""

# Raw values the mapping tables do not cover (NULL included).
UNMAPPED_VOCABULARY_SQL = """
SELECT 'internal_subscriptions' AS table_name, 'status' AS column_name, status AS value, count(*) AS rows
FROM internal_subscriptions WHERE status IS NULL OR status NOT IN (SELECT original_status FROM status_mapping) GROUP BY ALL
UNION ALL SELECT 'billing_subscriptions', 'status', status, count(*)
FROM billing_subscriptions WHERE status IS NULL OR status NOT IN (SELECT original_status FROM status_mapping) GROUP BY ALL
UNION ALL SELECT 'billing_subscriptions', 'plan_name', plan_name, count(*)
FROM billing_subscriptions WHERE plan_name IS NULL OR plan_name NOT IN (SELECT billing_plan FROM plan_mapping) GROUP BY ALL
"""

def _event_date(c: str) -> str:
    return SQL_DATE.format(c=f"substr({c}, 1, 10)")


_EXTRACT_DATE = SQL_DATE.format(c="substr(dw_extract_timestamp_myt, 1, 10)")

# Raw rows extracted more than a day after the change they record.
LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, dw_id, CAST(date_diff('day', {_event_date(c)}, {_EXTRACT_DATE}) AS INTEGER) AS delay_days "
    f"FROM {t} WHERE {_event_date(c)} IS NOT NULL AND date_diff('day', {_event_date(c)}, {_EXTRACT_DATE}) > 1"
    for t, c in ((vocab.INTERNAL, "last_updated"), (vocab.BILLING, "current_period_start"))
)

# One kept row per distinct business content, with the number of copies.
DEDUPE_REINGESTED_ROWS_SQL = """
SELECT 'internal_subscriptions' AS table_name, min_by(dw_id, dw_extract_timestamp_myt || '|' || dw_id) AS dw_id, count(*) AS copies
FROM internal_subscriptions GROUP BY user_id, plan, status, start_date, end_date, last_updated
UNION ALL
SELECT 'billing_subscriptions', min_by(dw_id, dw_extract_timestamp_myt || '|' || dw_id), count(*)
FROM billing_subscriptions GROUP BY customer_id, plan_name, status, current_period_start, current_period_end, canceled_at
"""

# Row counts of the two raw tables as written.
REPLACE_RAW_TABLES_SQL = """
SELECT 'internal_subscriptions' AS table_name, count(*) AS rows FROM internal_subscriptions
UNION ALL SELECT 'billing_subscriptions', count(*) FROM billing_subscriptions
"""


def _raw_check_sql(table: str) -> str:
    parts = []
    for chk in raw_checks.raw_suite(table):
        c = chk.column
        if chk.name == "not_null":
            f = f"(SELECT count(*) FROM {table} WHERE {c} IS NULL)"
        elif chk.name == "unique":
            f = f"(SELECT count(*) FROM (SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1) d)"
        elif chk.name == "accepted_values":
            vals = ", ".join(f"'{v}'" for v in chk.values)
            f = f"(SELECT count(DISTINCT {c}) FROM {table} WHERE {c} NOT IN ({vals}))"
        else:
            f = f"(SELECT count(*) FROM {table} WHERE length({c}) NOT BETWEEN {chk.lo} AND {chk.hi})"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{chk.name}' AS check_name, {f} AS failures")
    return "\nUNION ALL\n".join(parts)


# The 24 declared raw checks with their failure counts.
RAW_CHECK_SUITE_SQL = f"""
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM (
{_raw_check_sql(vocab.INTERNAL)}
UNION ALL
{_raw_check_sql(vocab.BILLING)}
) s
"""


def _profile_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"count(DISTINCT CAST({c} AS VARCHAR)) AS distinct_values, CAST(min(length(CAST({c} AS VARCHAR))) AS INTEGER) AS min_length, "
        f"CAST(max(length(CAST({c} AS VARCHAR))) AS INTEGER) AS max_length FROM {table}"
        for c in columns
    )


_ALL_INTERNAL = list(vocab.INTERNAL_COLUMNS) + list(vocab.INGEST_AUDIT_COLUMNS)
_ALL_BILLING = list(vocab.BILLING_COLUMNS) + list(vocab.INGEST_AUDIT_COLUMNS)

# Rows, NULLs, distinct values and length range of every raw column.
COLUMN_PROFILE_SQL = _profile_sql(vocab.INTERNAL, _ALL_INTERNAL) + "\nUNION ALL\n" + _profile_sql(vocab.BILLING, _ALL_BILLING)


def _reasons_sql(table: str) -> str:
    key = vocab.KEYS[table]
    plan = "plan" if table == vocab.INTERNAL else "plan_name"
    plans = ", ".join(f"'{v}'" for v in vocab.ACCEPTED_VALUES[(table, plan)])
    statuses = ", ".join(f"'{v}'" for v in vocab.ACCEPTED_VALUES[(table, "status")])
    items = [
        f"CASE WHEN {key} IS NULL THEN 'null_key' END",
        f"CASE WHEN {key} IS NOT NULL AND NOT regexp_full_match({key}, 'U[0-9]+') THEN 'bad_key' END",
        f"CASE WHEN {plan} IS NOT NULL AND {plan} NOT IN ({plans}) THEN 'bad_plan' END",
        f"CASE WHEN status IS NOT NULL AND status NOT IN ({statuses}) THEN 'bad_status' END",
    ]
    dates = vocab.DATE_COLUMNS[table]
    if dates:
        cond = " OR ".join(f"({c} IS NOT NULL AND {SQL_DATE.format(c=c)} IS NULL)" for c in dates)
        items.append(f"CASE WHEN {cond} THEN 'bad_date' END")
    cond = " OR ".join(_INVALID_TIME.format(c=c) for c in vocab.TIME_COLUMNS[table])
    items.append(f"CASE WHEN {cond} THEN 'bad_time' END")
    return f"list_sort(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL))"


# Raw rows failing the raw checks, with their sorted reasons.
QUARANTINE_INVALID_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, dw_id, {_reasons_sql(t)} AS reasons FROM {t}) q WHERE len(reasons) > 0"
    for t in (vocab.INTERNAL, vocab.BILLING)
)
