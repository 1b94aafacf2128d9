"""Profiling raw columns: value counts, vocabulary and format failures, skew and arrival delay."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.timestamps import is_valid_wall_clock, text_date_prefix


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, distinct non-NULL values and text length range of every column.

    Non-text columns are measured on their text form (a boolean as true or false). Each column's values
    are counted on their own, from a scan of that column only, so no task holds the values of several.
    """

    def measured(c: str) -> DataFrame:
        counts = df.groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")))
        return counts.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(nulls, F.lit(0)).cast("bigint").alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.min(F.length("value")).cast("int").alias("min_length"),
            F.max(F.length("value")).cast("int").alias("max_length"),
        )

    return reduce(DataFrame.unionByName, [measured(c) for c in df.columns])


def value_counts(df: DataFrame, table_name: str, col: str, keep: Column) -> DataFrame:
    """Rows per distinct value of ``col`` among rows where ``keep`` holds."""
    return (
        df.where(keep)
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows")
    )


def unaccepted_values(df: DataFrame, table_name: str, col: str, accepted: Sequence[str]) -> DataFrame:
    """Non-NULL values outside the accepted list (exact text), with raw row counts."""
    c = F.col(col)
    return value_counts(df, table_name, col, c.isNotNull() & ~c.isin(list(accepted)))


def unmapped_values(df: DataFrame, table_name: str, col: str, mapping: DataFrame, from_col: str) -> DataFrame:
    """Values (NULL included) with no exact match in a mapping's key column, with raw row counts."""
    keys = mapping.select(F.col(from_col).alias("__key"))
    unmatched = df.join(keys, df[col] == keys["__key"], "left_anti")
    return value_counts(unmatched, table_name, col, F.lit(True))


def timestamp_parse_failures(df: DataFrame, table_name: str, col: str) -> DataFrame:
    """Distinct non-NULL values that are not valid local time text, with raw row counts."""
    c = F.col(col)
    return value_counts(df, table_name, col, c.isNotNull() & ~is_valid_wall_clock(c))


def top_keys(df: DataFrame, table_name: str, key: str, k: int) -> DataFrame:
    """The ``k`` non-NULL keys with most rows (ties by key ascending), ranked from 1.

    Counting is a map-side-combined aggregate; ``orderBy().limit()`` plans a
    top-k per partition before the single merge, so only ``k`` rows per partition
    move, and the rank is numbered over those ``k`` rows.
    """
    order = [F.col("rows").desc(), F.col(key).asc()]
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.lit(table_name).alias("table_name"), F.col("rank").cast("int").alias("rank"), F.col(key).alias("user_id"), "rows"
    )


def late_rows(df: DataFrame, table_name: str, event_col: str, extract_col: str, min_days: int = 1) -> DataFrame:
    """Rows extracted more than ``min_days`` days after the event date they record."""
    event = text_date_prefix(event_col)
    extract = text_date_prefix(extract_col)
    delay = F.date_diff(extract, event)
    return df.where(event.isNotNull() & (delay > min_days)).select(
        F.lit(table_name).alias("table_name"), "dw_id", delay.cast("int").alias("delay_days")
    )
