"""Reading the raw exports and lookups, and size-checked lookups for broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Largest lookup we are willing to broadcast to every executor; beyond it the
# join stays a shuffle join.
MAX_BROADCAST_LOOKUP_ROWS = 200_000


class LookupKeyError(ValueError):
    """A lookup table holds the same key twice, which would multiply joined rows."""


def table_path(source_dir: str, name: str) -> str:
    """Location of one Parquet table in a folder of tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Full scan of one table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(source_dir, name))


def checked_lookup(df: DataFrame, key: str, max_rows: int = MAX_BROADCAST_LOOKUP_ROWS) -> DataFrame:
    """Validate a lookup and hint a broadcast only when its size is proven small.

    One small aggregate job counts the rows and distinct keys: a repeated key is
    rejected (it would multiply the rows it is joined to); a lookup of more than
    ``max_rows`` rows is returned unhinted, so the join stays a shuffle join.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.col(key)).alias("keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    ).first()
    if stats["n"] != stats["keys"] + stats["null_keys"] or stats["null_keys"] > 1:
        raise LookupKeyError(f"lookup key {key!r} is not unique ({stats['n']} rows, {stats['keys']} keys)")
    return F.broadcast(df) if stats["n"] <= max_rows else df
