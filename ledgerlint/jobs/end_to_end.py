"""End-to-end and restartable jobs: the full reconciliation run, batch appends and merges,
and a core rebuild that resumes after a stop.

Every public function taking ``(spark, source_dir)`` returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.operators.audit import add_model_audit
from ledgerlint.plans import batches, issue_table, raw_checks, reconciliation, staging
from ledgerlint.plans.models import SubscriptionModels
from ledgerlint.sources.tables import read_table
from ledgerlint.sources.warehouse import Warehouse, input_snapshot_key, workspace_for


def append_raw_restart(
    spark: SparkSession,
    source_dir: str,
    *,
    batches_per_commit: int = 366,
    after_commit: Callable[[list[str]], None] | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Append both raw exports to raw target tables batch by batch (extract date order).

    Resumable: committed rows are skipped on restart, rows that arrive late for a
    committed date are added to it, and anything a stopped run wrote without recording it stays invisible. Returns (table_name,
    batch_date, rows) for every committed batch.
    """
    m = SubscriptionModels(spark, source_dir)
    wh = Warehouse(spark, workspace or workspace_for(spark, source_dir, "raw_batches"))
    out = None
    for table, df in ((vocab.INTERNAL, m.raw_internal), (vocab.BILLING, m.raw_billing)):
        rows = batches.append_batches(
            df, wh, "raw", table, batches_per_commit=batches_per_commit, after_commit=after_commit
        ).select(F.lit(table).alias("table_name"), "batch_date", "rows")
        out = rows if out is None else out.unionByName(rows)
    return out


def upsert_latest_billing(
    spark: SparkSession,
    source_dir: str,
    *,
    batches_per_merge: int = 366,
    after_merge: Callable[[list[str]], None] | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Merge raw billing batches, in extract-date order, into the staged billing table.

    Each merge appends the batches' per-customer partial states and records them
    (a recorded row is never merged again); the staged table is then published,
    combined from all partials: newest period per customer wins, row counts add up.
    """
    m = SubscriptionModels(spark, source_dir)
    wh = Warehouse(spark, workspace or workspace_for(spark, source_dir, "billing_merge"))
    batches.merge_billing_batches(m.raw_billing, wh, batches_per_merge=batches_per_merge, after_merge=after_merge)
    staged = batches.staged_billing_from_partials(wh, m.plan_mapping, m.status_mapping)
    v = wh.replace(add_model_audit(staged, "user_id"), "staging", vocab.BILLING)
    return wh.read_version("staging", vocab.BILLING, v["version"]).select(*staging.STAGED_BILLING_COLUMNS)


# -- a core rebuild that resumes where it stopped ------------------------------------------------


def build_core(
    models: SubscriptionModels,
    warehouse: Warehouse,
    run_key: str,
    *,
    after_publish: Callable[[str, str], None] | None = None,
) -> dict[tuple[str, str], str]:
    """Publish staging and core tables for one run, skipping tables the run already published.

    Each table is committed whole (a new version) and recorded against the run key;
    the core table is built from exactly the staging versions of the same run, so
    downstream readers never mix two runs.
    """
    done = warehouse.run_tables(run_key)

    def publish(namespace: str, name: str, build: Callable[[], DataFrame]) -> None:
        if (namespace, name) in done:
            return
        version = warehouse.replace(build(), namespace, name)["version"]
        warehouse.record_run_table(run_key, namespace, name, version)
        done[(namespace, name)] = version
        if after_publish:
            after_publish(namespace, name)

    publish("staging", vocab.INTERNAL, lambda: add_model_audit(models.staged_internal(True), "user_id"))
    publish("staging", vocab.BILLING, lambda: add_model_audit(models.staged_billing(True), "user_id"))

    def core() -> DataFrame:
        si = warehouse.read_version("staging", vocab.INTERNAL, done[("staging", vocab.INTERNAL)])
        sb = warehouse.read_version("staging", vocab.BILLING, done[("staging", vocab.BILLING)])
        rec = reconciliation.reconcile(
            si.select(*staging.STAGED_INTERNAL_COLUMNS), sb.select(*staging.STAGED_BILLING_COLUMNS), models.mode
        )
        return add_model_audit(reconciliation.fill_absent(rec), "user_id", snapshot=True)

    publish("core", "cleaned_subscriptions", core)
    return done


def reconcile_incremental_restart(
    spark: SparkSession,
    source_dir: str,
    *,
    after_publish: Callable[[str, str], None] | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Rebuild staging and core for the current inputs, resuming a stopped run of them."""
    models = SubscriptionModels(spark, source_dir)
    wh = Warehouse(spark, workspace or workspace_for(spark, source_dir, "core_rebuild"))
    lookups = [read_table(spark, source_dir, name) for name in (vocab.PLAN_MAPPING, vocab.STATUS_MAPPING)]
    run_key = input_snapshot_key(models.raw_internal, models.raw_billing, *lookups)
    done = build_core(models, wh, run_key, after_publish=after_publish)
    core = wh.read_version("core", "cleaned_subscriptions", done[("core", "cleaned_subscriptions")])
    return core.select(
        "user_id",
        "mismatched_status",
        "activation_speed",
        "activation_timeliness",
        "missing_in_internal",
        "missing_in_billing",
    )


# -- the whole chain ------------------------------------------------------------------------------


def run_subscription_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeds, raw checks, staging, reconciliation checks, core tables and issue summary, in dependency order.

    Every output is replaced in full, so a rerun after a stop never duplicates.
    Checks report (their results are published) and never stop the run. Returns
    the issue summary in report order.
    """
    models = SubscriptionModels(spark, source_dir)
    wh = Warehouse(spark, workspace_for(spark, source_dir, "full_run"))

    # Seeds (validated: a repeated key is rejected), raw checks and staging do not
    # depend on one another, so they are published together.
    _, _, cat, _, si, sb = wh.replace_all(
        [
            (models.plan_mapping.coalesce(1), "mapping", vocab.PLAN_MAPPING),
            (models.status_mapping.coalesce(1), "mapping", vocab.STATUS_MAPPING),
            (models.catalogue.coalesce(1), "mapping", vocab.ISSUE_CATALOGUE),
            (raw_checks.run_raw_checks(models.raw_internal, models.raw_billing), "audit", "raw_checks"),
            (add_model_audit(models.staged_internal(True), "user_id"), "staging", vocab.INTERNAL),
            (add_model_audit(models.staged_billing(True), "user_id"), "staging", vocab.BILLING),
        ]
    )
    staged_internal = wh.read_version("staging", vocab.INTERNAL, si["version"])
    staged_billing = wh.read_version("staging", vocab.BILLING, sb["version"])

    # The core table pairs the published staging once; the checks are filters over it.
    rec = reconciliation.reconcile(
        staged_internal.select(*staging.STAGED_INTERNAL_COLUMNS),
        staged_billing.select(*staging.STAGED_BILLING_COLUMNS),
        models.mode,
    )
    core_version = wh.replace(
        add_model_audit(reconciliation.fill_absent(rec), "user_id", snapshot=True), "core", "cleaned_subscriptions"
    )
    core = wh.read_version("core", "cleaned_subscriptions", core_version["version"]).select(
        *reconciliation.RECONCILED_COLUMNS
    )
    wh.replace_all(
        [
            (reconciliation.check_existence(core), "audit", "existence_check"),
            (reconciliation.check_status_agreement(core), "audit", "status_check"),
            (reconciliation.check_timing(core), "audit", "timing_check"),
        ]
    )

    # The issue table over the published core table, then its summary.
    catalogue = F.broadcast(wh.read_version("mapping", vocab.ISSUE_CATALOGUE, cat["version"]))
    issues = issue_table.categorize_issues(core, models.raw_internal, models.raw_billing, catalogue, models.mode)
    vi = wh.replace(issues, "core", "user_dq_issues_categorization")["version"]
    return issue_table.issue_summary(wh.read_version("core", "user_dq_issues_categorization", vi))


# -- DuckDB statements of the results above, used to test them ------------------------------

# Rows per extract-date batch of each raw export.
APPEND_RAW_RESTART_SQL = """
SELECT 'internal_subscriptions' AS table_name, substr(dw_extract_timestamp_myt, 1, 10) AS batch_date, count(*) AS rows
FROM internal_subscriptions GROUP BY ALL
UNION ALL
SELECT 'billing_subscriptions', substr(dw_extract_timestamp_myt, 1, 10), count(*) FROM billing_subscriptions GROUP BY ALL
"""

# The core reconciliation columns a resumed rebuild must reproduce.
RECONCILE_INCREMENTAL_RESTART_SQL = f"""
SELECT user_id, mismatched_status, activation_speed, activation_timeliness, missing_in_internal, missing_in_billing
FROM ({reconciliation.RECONCILE_SQL}) r
"""
