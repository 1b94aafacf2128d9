"""The physical plans have the shape the design relies on."""

from __future__ import annotations

from ledgerlint.jobs import quality
from ledgerlint.jobs import reconciliation as rec
from ledgerlint.plans.models import SubscriptionModels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    """Hash exchanges that run (an exchange reused by another branch runs once)."""
    return sum(1 for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ReusedExchange" not in line)


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_corrected_reconciliation_is_one_aggregation(spark, small_dir):
    m = SubscriptionModels(spark, small_dir)
    plan = _final_plan(m.reconciled)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "BroadcastHashJoin" in plan  # the lookups
    assert _shuffles(plan) == 1  # the per-user state
    assert "Window" not in plan  # per-key choices are aggregates, not windows


def test_issue_table_shuffles_little(spark, small_dir):
    # The per-user state once; the rest only moves the NULL-id user's few rows and
    # the de-duplicated catalogue.
    plan = _final_plan(SubscriptionModels(spark, small_dir).issues)
    assert _shuffles(plan) == 3
    assert "SortMergeJoin" not in plan


def test_reference_reconciliation_pairs_staged_sources(spark, small_dir):
    plan = _final_plan(SubscriptionModels(spark, small_dir, "reference").reconciled)
    assert "LeftOuter" in plan and "LeftAnti" in plan and "FullOuter" not in plan


def test_no_python_in_the_core_plans(spark, small_dir):
    m = SubscriptionModels(spark, small_dir)
    for df in (m.reconciled, m.issues):
        plan = _plan(df)
        for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
            assert marker not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(rec.missing_keys(spark, small_dir))
    assert "ReadSchema: struct<user_id:string>" in plan
    assert "ReadSchema: struct<customer_id:string>" in plan


def test_legacy_issue_table_is_one_aggregation(spark, small_dir):
    plan = _final_plan(SubscriptionModels(spark, small_dir, "reference").issues)
    assert "SortMergeJoin" not in plan
    # The per-user state (the optimizer pushes the NULL / non-NULL id split below it,
    # so it runs as two aggregations over disjoint rows), the NULL-id user's rows and
    # the catalogue.
    assert _shuffles(plan) == 4


def test_a_profile_counts_each_column_from_a_scan_of_its_own(spark, small_dir):
    plan = _plan(quality.column_profile(spark, small_dir))
    assert "Expand" not in plan  # would copy every row once for each column
    assert "ReadSchema: struct<plan:string>" in plan
