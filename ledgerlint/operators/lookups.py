"""Vocabulary mapping and severity grading through small lookup tables.

Pass lookups through ``sources.tables.checked_lookup`` first: it rejects repeated
keys and hints a broadcast only for a lookup of proven small size, so these joins
never shuffle the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_vocabulary(
    df: DataFrame,
    col: str,
    mapping: DataFrame,
    from_col: str,
    to_col: str,
    out_col: str | None = None,
) -> DataFrame:
    """Replace ``col`` by its mapped value (exact, case-sensitive); unmapped values become NULL.

    Every input row is kept. The result lands in ``out_col`` (default: ``col``).
    """
    out_col = out_col or col
    m = mapping.select(F.col(from_col).alias("__from"), F.col(to_col).alias("__to"))
    joined = df.join(m, df[col] == m["__from"], "left")
    cols = [F.col("__to").alias(out_col) if c == out_col else F.col(c) for c in df.columns]
    if out_col not in df.columns:
        cols.append(F.col("__to").alias(out_col))
    return joined.select(*cols)


def attach_severity(issues: DataFrame, catalogue: DataFrame, code_col: str = "dq_issue") -> DataFrame:
    """Add priority and risk level to each issue row; codes absent from the catalogue are dropped."""
    return issues.join(catalogue, code_col, "inner")
