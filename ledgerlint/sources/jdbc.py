"""Relational database sink and source through Spark's JDBC data source.

Writes go out in batched inserts from every task in parallel; reads split a
numeric column's range into parallel partitions. The database must accept as
many connections as there are tasks writing or reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    *,
    mode: str = "overwrite",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int | None = None,
) -> None:
    """Write a DataFrame to a table; ``overwrite`` replaces it, ``append`` adds rows.

    ``max_connections`` caps the writing tasks (the DataFrame is coalesced to it).
    """
    out = df.coalesce(max_connections) if max_connections else df
    options = {"batchsize": str(batch_size), **(properties or {})}
    out.write.mode(mode).options(**options).jdbc(url, table)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table, in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.options(**(properties or {}))
    if partition_column:
        return reader.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
        )
    return reader.jdbc(url, table)
