"""The subscription models over one folder of raw tables, composed lazily.

Each property builds a DataFrame plan on first use; nothing runs until an action.
Jobs take what they need, so a report over the reconciliation never validates
lookups it does not read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlint import vocab
from ledgerlint.plans import issue_table, reconciliation, staging, user_state
from ledgerlint.plans.staging import CORRECTED
from ledgerlint.sources.tables import checked_lookup, read_table


class SubscriptionModels:
    """Staging, reconciliation and issue table of one set of raw exports."""

    def __init__(self, spark: SparkSession, source_dir: str, mode: str = CORRECTED):
        staging._check_mode(mode)
        self.spark = spark
        self.source_dir = source_dir
        self.mode = mode

    # -- inputs ------------------------------------------------------------------------

    @cached_property
    def raw_internal(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, vocab.INTERNAL)

    @cached_property
    def raw_billing(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, vocab.BILLING)

    # Each lookup is read and checked when a model first uses it.

    @cached_property
    def plan_mapping(self) -> DataFrame:
        plans = read_table(self.spark, self.source_dir, vocab.PLAN_MAPPING).select("billing_plan", "internal_plan")
        return checked_lookup(plans, "billing_plan")

    @cached_property
    def status_mapping(self) -> DataFrame:
        statuses = read_table(self.spark, self.source_dir, vocab.STATUS_MAPPING).select("original_status", "mapped_status")
        return checked_lookup(statuses, "original_status")

    @cached_property
    def catalogue(self) -> DataFrame:
        issues = read_table(self.spark, self.source_dir, vocab.ISSUE_CATALOGUE)
        return checked_lookup(issues.select("category", "dq_issue", "dq_issue_risk_level").distinct(), "dq_issue")

    # -- models ------------------------------------------------------------------------

    def staged_internal(self, keep_source_write_time: bool = False) -> DataFrame:
        return staging.stage_internal(
            self.raw_internal, self.status_mapping, self.mode, keep_source_write_time=keep_source_write_time
        )

    def staged_billing(self, keep_source_write_time: bool = False) -> DataFrame:
        fn = staging.stage_billing_for(self.mode)
        return fn(self.raw_billing, self.plan_mapping, self.status_mapping, keep_source_write_time=keep_source_write_time)

    @cached_property
    def state(self) -> DataFrame:
        """Per-user state of both exports: one aggregation over their union."""
        return user_state.user_state(self.raw_internal, self.raw_billing)

    @cached_property
    def reconciled_detail(self) -> DataFrame:
        """Reconciled rows with the detail columns (dates and instants) beside them.

        In corrected mode each side holds one row per user, so the reconciliation is
        read straight off the per-user state (one shuffle, no join). Reference mode
        keeps every billing row and pairs the staged sources.
        """
        if self.mode == CORRECTED:
            return user_state.reconciled_from_state(self.state, self.plan_mapping, self.status_mapping)
        return reconciliation.reconcile(self.staged_internal(), self.staged_billing(), self.mode)

    @cached_property
    def reconciled(self) -> DataFrame:
        return self.reconciled_detail.select(*reconciliation.RECONCILED_COLUMNS)

    @cached_property
    def issues(self) -> DataFrame:
        """The graded issue table, from one per-user aggregation in either mode."""
        if self.mode == CORRECTED:
            return user_state.issues_from_state(self.state, self.plan_mapping, self.status_mapping, self.catalogue)
        legacy = user_state.legacy_state(self.raw_internal, self.raw_billing, self.status_mapping)
        return user_state.legacy_issues_from_state(legacy, self.status_mapping, self.catalogue)
