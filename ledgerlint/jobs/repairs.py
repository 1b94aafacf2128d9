"""Jobs that mend the application's subscription table with what the payment provider knows.

Every function takes ``(spark, source_dir)`` and returns a DataFrame; the exports themselves stay unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.operators.audit import add_ingest_audit
from ledgerlint.plans import batches, repairs
from ledgerlint.plans.models import SubscriptionModels
from ledgerlint.sources.warehouse import Warehouse, workspace_for

# Who restored rows are marked as modified by.
BACKFILL = "ledgerlint-backfill"


def backfill_missing_internal(spark: SparkSession, source_dir: str, *, workspace: str | None = None) -> DataFrame:
    """Restore the subscriptions of paying users whom the application does not know; returns the rows.

    They are appended, with ingest audit columns, to the raw internal table of the workspace, after all
    exported rows that it does not hold yet. A restored row's id comes from the user's, so a second run
    appends nothing.
    """
    m = SubscriptionModels(spark, source_dir)
    wh = Warehouse(spark, workspace or workspace_for(spark, source_dir, "backfill"))
    lost = wh.materialize(repairs.missing_internal(m.raw_internal, m.raw_billing, m.plan_mapping), "repairs", "missing_internal")
    stamped = add_ingest_audit(lost, BACKFILL).withColumn("dw_id", F.concat(F.lit(f"{BACKFILL}-"), F.sha2("user_id", 256)))
    batches.append_batches(m.raw_internal.unionByName(stamped), wh, "raw", vocab.INTERNAL)
    return lost


def repair_internal_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a repaired copy of the internal table: one row per user, none lost, statuses as billed."""
    m = SubscriptionModels(spark, source_dir)
    wh = Warehouse(spark, workspace_for(spark, source_dir))
    return wh.materialize(
        repairs.repaired_internal(m.raw_internal, m.raw_billing, m.plan_mapping, m.status_mapping), "repaired", vocab.INTERNAL
    )
