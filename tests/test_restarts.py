"""Stopping jobs part-way and starting them again: nothing lost, nothing twice."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerlint.jobs import end_to_end
from ledgerlint.jobs import reconciliation as rec
from ledgerlint.sources.warehouse import Warehouse


class Stop(Exception):
    """Stands for the job being stopped."""


def _stop_after(n):
    calls = {"n": 0}

    def hook(*_):
        calls["n"] += 1
        if calls["n"] >= n:
            raise Stop()

    return hook


TABLES = ("internal_subscriptions", "billing_subscriptions", "plan_mapping", "status_mapping")


def _write_tables(spark, small_dir, folder, keep="true", changed=None):
    """The tables in a folder of their own; of the exports only the rows that ``keep`` selects."""
    for name in TABLES:
        df = (changed or {}).get(name, spark.read.parquet(f"{small_dir}/{name}.parquet"))
        df = df.where(keep) if name.endswith("subscriptions") else df
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_empty_exports_give_empty_tables(spark, small_dir, workspace):
    empty = _write_tables(spark, small_dir, f"{workspace}/empty", "false")
    assert end_to_end.append_raw_restart(spark, empty, workspace=f"{workspace}/tables").collect() == []
    assert end_to_end.upsert_latest_billing(spark, empty, workspace=f"{workspace}/tables").collect() == []
    full = end_to_end.upsert_latest_billing(spark, small_dir, workspace=f"{workspace}/tables")
    assert full.count() == rec.stage_billing(spark, small_dir).count()


def test_core_rebuild_notices_a_changed_lookup(spark, small_dir, workspace):
    statuses = spark.read.parquet(f"{small_dir}/status_mapping.parquet")
    source = _write_tables(spark, small_dir, f"{workspace}/source")
    end_to_end.reconcile_incremental_restart(spark, source, workspace=f"{workspace}/tables")
    changed = statuses.selectExpr("original_status", "'changed' AS mapped_status")
    changed.coalesce(1).write.mode("overwrite").parquet(f"{source}/status_mapping.parquet")
    out = end_to_end.reconcile_incremental_restart(spark, source, workspace=f"{workspace}/tables")
    fresh = end_to_end.reconcile_incremental_restart(spark, source, workspace=f"{workspace}/fresh")
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in fresh.collect())


def test_a_job_needs_only_the_lookups_it_uses(spark, small_dir, workspace):
    for name in ("internal_subscriptions", "status_mapping"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{workspace}/{name}.parquet")
    assert rec.stage_internal(spark, workspace).count() == rec.stage_internal(spark, small_dir).count()


def test_unrecorded_commit_is_invisible(spark, workspace):
    wh = Warehouse(spark, workspace)
    df = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2)], "batch_date string, v int")
    commit = wh.append_commit(df, "raw", "t")
    assert wh.read_committed("raw", "t", "batch_date").count() == 0
    wh.record_batches(spark.createDataFrame([("2024-01-01", commit)], "batch_date string, commit string"), "raw", "t")
    assert [r["v"] for r in wh.read_committed("raw", "t", "batch_date").collect()] == [1]


def test_core_rebuild_resumes_one_consistent_run(spark, small_dir, workspace):
    published = []
    with pytest.raises(Stop):
        end_to_end.reconcile_incremental_restart(spark, small_dir, after_publish=_stop_after(1), workspace=workspace)
    out = end_to_end.reconcile_incremental_restart(
        spark, small_dir, after_publish=lambda ns, name: published.append((ns, name)), workspace=workspace
    )
    # The restart redid only the unfinished tables.
    assert published == [("staging", "billing_subscriptions"), ("core", "cleaned_subscriptions")]
    full = rec.reconcile_subscriptions(spark, small_dir).select(*out.columns)
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in full.collect())


def test_full_run_rerun_replaces_outputs(spark, small_dir):
    first = [tuple(r) for r in end_to_end.run_subscription_reconciliation(spark, small_dir).collect()]
    second = [tuple(r) for r in end_to_end.run_subscription_reconciliation(spark, small_dir).collect()]
    assert first == second
    users = [r[3] for r in first]
    cats = [r[0] for r in first]
    assert cats == sorted(cats)
    for c in set(cats):
        us = [u for cat, u in zip(cats, users) if cat == c]
        assert us == sorted(us, reverse=True)
