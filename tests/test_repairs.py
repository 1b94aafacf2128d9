"""Restoring lost subscriptions and repairing statuses, on built rows and against SQL on odd rows."""

from __future__ import annotations

import pytest

from ledgerlint import vocab
from ledgerlint.jobs import repairs as jobs
from ledgerlint.plans import repairs
from ledgerlint.sources.warehouse import Warehouse

from oracle import compare

INTERNAL = ", ".join(f"{c} string" for c in vocab.INTERNAL_COLUMNS)
BILLING = ", ".join(f"{c} string" for c in vocab.BILLING_COLUMNS)


@pytest.fixture(scope="module")
def tables(spark):
    internal = [
        (" u1 ", "TRIAL", "trial", "2024-01-01", None, "2024-01-01 09:00:00"),
        ("U1", "PRO_ANNUAL", "active", "2024-02-01", None, "2024-02-01 09:00:00"),
        (None, "TRIAL", "trial", None, None, None),
        ("U4", "TRIAL", "odd", None, None, None),
    ]
    billing = [
        ("u1", "Trial", "canceled", "2024-03-01 10:00:00", None, None),
        ("u2 ", "Trial", "past_due", "2024-03-01 10:00:00", None, None),
        ("U2", "Pro Annual", "odd status", " 2024-04-01 10:00:00", None, "2024-05-01 00:00:00"),
        ("U3", "No Such Plan", None, "2024-02-30 10:00:00", None, "N/A"),
        ("U4", "Trial", "ACTIVE", None, None, None),
        ("  ", "Trial", "active", "2024-03-01 10:00:00", None, None),
        (None, "Trial", "active", "2024-03-01 10:00:00", None, None),
    ]
    plans = spark.createDataFrame([("Trial", "TRIAL"), ("Pro Annual", "PRO_ANNUAL")], "billing_plan string, internal_plan string")
    statuses = spark.createDataFrame([("active", "ACTIVE"), ("canceled", "CANCELED")], "original_status string, mapped_status string")
    return spark.createDataFrame(internal, INTERNAL), spark.createDataFrame(billing * 2, BILLING), plans, statuses


def test_lost_subscriptions_are_restored_once(tables):
    internal, billing, plans, _ = tables
    lost = repairs.missing_internal(internal, billing, plans)
    assert lost.columns == list(vocab.INTERNAL_COLUMNS)
    # The latest billing row is the one with the greatest text, so the padded time loses.
    assert {tuple(r) for r in lost.collect()} == {
        ("U2", "TRIAL", "past_due", "2024-03-01", None, "2024-03-01 10:00:00"),
        ("U3", None, None, None, None, None),
    }
    assert repairs.missing_internal(internal.unionByName(lost), billing, plans).count() == 0


def test_repairing_again_changes_nothing(tables):
    internal, billing, plans, statuses = tables
    once = repairs.repaired_internal(internal, billing, plans, statuses)
    assert {tuple(r) for r in once.collect()} == {
        ("U1", "PRO_ANNUAL", "canceled", "2024-02-01", None, "2024-02-01 09:00:00"),
        ("U2", "TRIAL", "past_due", "2024-03-01", None, "2024-03-01 10:00:00"),
        ("U3", None, None, None, None, None),
        ("U4", "TRIAL", "odd", None, None, None),
    }
    assert sorted(repairs.repaired_internal(once, billing, plans, statuses).collect(), key=str) == sorted(once.collect(), key=str)


def test_backfill_appends_each_row_once(spark, odd_dir, workspace):
    ok, message = compare(jobs.backfill_missing_internal(spark, odd_dir, workspace=workspace), odd_dir, repairs.MISSING_INTERNAL_SQL)
    assert ok, message
    raw = lambda: Warehouse(spark, workspace).read_recorded("raw", vocab.INTERNAL)
    rows = raw().count()
    lost = jobs.backfill_missing_internal(spark, odd_dir, workspace=workspace).count()
    exported = spark.read.parquet(f"{odd_dir}/internal_subscriptions.parquet").count()
    assert rows == raw().count() == exported + lost and lost
    billing, plans = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("billing_subscriptions", "plan_mapping"))
    assert repairs.missing_internal(raw(), billing, plans).count() == 0


def test_repaired_table_matches_sql(spark, odd_dir):
    ok, message = compare(jobs.repair_internal_subscriptions(spark, odd_dir), odd_dir, repairs.REPAIRED_INTERNAL_SQL)
    assert ok, message
