"""Declarative data-quality checks that return their violations, and a fused suite runner.

Single checks return offending rows (or offending values with counts). The suite
runner evaluates all row-level checks of a table in one aggregation over one scan
and the uniqueness checks in one more aggregation per key, returning one summary
row per check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per repeated non-NULL value, with its count."""
    return (
        df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct non-NULL value outside the list (exact text), with its count."""
    return df.where(~F.col(col).isin(list(values))).groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def check_length_between(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Rows whose text length is outside ``[lo, hi]``; NULL passes."""
    return df.where(~F.length(F.col(col)).between(lo, hi))


@dataclass(frozen=True)
class Check:
    """One declared check of one column."""

    column: str
    name: str  # not_null | unique | accepted_values | length_between
    values: tuple[str, ...] = ()
    lo: int = 0
    hi: int = 0

    def failures(self) -> Column:
        """Row-level checks as an aggregate expression counting failures."""
        c = F.col(self.column)
        if self.name == "not_null":
            return F.count_if(c.isNull())
        if self.name == "accepted_values":
            return F.count_distinct(F.when(~c.isin(list(self.values)), c))
        if self.name == "length_between":
            return F.count_if(~F.length(c).between(self.lo, self.hi))
        raise ValueError(f"{self.name} is not a row-level check")


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate a suite: one row per check with (table_name, column_name, check_name, failures, passed).

    Unique checks count the distinct non-NULL values occurring more than once.
    """
    row_checks = [c for c in checks if c.name != "unique"]
    parts: list[DataFrame] = []
    if row_checks:
        agg = df.agg(*[c.failures().alias(f"f{i}") for i, c in enumerate(row_checks)])
        stacked = agg.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(c.column).alias("column_name"),
                            F.lit(c.name).alias("check_name"),
                            F.col(f"f{i}").cast("bigint").alias("failures"),
                        )
                        for i, c in enumerate(row_checks)
                    ]
                )
            )
        )
        parts.append(stacked)
    for c in checks:
        if c.name == "unique":
            dup = check_unique(df.select(c.column), c.column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(dup.select(F.lit(c.column).alias("column_name"), F.lit("unique").alias("check_name"), "failures"))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "check_name",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )
