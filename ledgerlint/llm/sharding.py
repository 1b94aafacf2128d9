"""Shards of near-equal size by sampled splitters.

Keys are drawn with a chance that grows with the record's size; quantiles of the draw cut the key
order into ranges of about equal size. The ranges are then measured exactly, overfull ones are cut
again by a draw of their own, and running sums within the ranges place the shard boundaries. No
range needs more than one task's memory, whichever keys are frequent or large.
"""

from __future__ import annotations

import bisect
import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.llm.text import written
from ledgerlint.sources.tables import read_table

SHARDS = 40

# What a record costs besides its text.
RECORD_OVERHEAD = 16


def _draw(rows: DataFrame, n: int) -> list[tuple]:
    """``n`` keys, in order, drawn without replacement in proportion to size."""
    chance = (F.pmod(F.xxhash64("row"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    first = rows.filter("size > 0").orderBy(-F.log(chance) / F.col("size"), "row").limit(n)
    return sorted(((r["key"] is not None, r["key"], r["row"]) for r in first.select("key", "row").collect()))


def _in_ranges(rows: DataFrame, bounds: list[tuple]) -> DataFrame:
    """Adds the number of the key range that each row falls in."""

    @F.arrow_udf("int")
    def range_of(keys: pa.Array, numbers: pa.Array) -> pa.Array:
        pairs = zip(keys.to_pylist(), numbers.to_pylist(), strict=True)
        return pa.array([bisect.bisect_right(bounds, (k is not None, k, n)) for k, n in pairs], pa.int32())

    return rows.withColumn("range", range_of("key", "row"))


def assign_shards(
    records: DataFrame, key: str, size: str, shards: int = SHARDS, range_rows: int = 1_000_000, draws: int = 32
) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (the place in the shard, from 0) to each record.

    Shards are consecutive in key order and differ in size by about one record. Null keys come
    first; equal keys may lie in several shards; a null size counts as 0. Columns named shard or
    slot are replaced. The ranges number one per ``range_rows`` records, and ``draws`` keys a range
    reach the driver. An empty table gives no rows.
    """
    spark = records.sparkSession
    kept = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    rows = records.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("record"),
        F.col(key).alias("key"),
        F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = written(rows, "sharding")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(8 * shards, math.ceil(count / range_rows))
    drawn = _draw(rows, ranges * draws)
    bounds = sorted(set(drawn[draws::draws]))
    while True:
        placed = _in_ranges(rows, bounds)
        measured = placed.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()
        overfull = [r["range"] for r in measured if r["n"] > 1 and r["bytes"] > 4 * total / ranges or r["n"] > 4 * range_rows]
        more = _draw(placed.filter(F.col("range").isin(overfull)), len(overfull) * draws) if overfull else []
        if not set(more) - set(bounds):
            break
        bounds = sorted({*bounds, *more})
    before, bytes_before, rows_before = [], 0, 0
    for r in sorted(measured):
        before.append((r["range"], bytes_before, rows_before))
        bytes_before, rows_before = bytes_before + r["bytes"], rows_before + r["n"]
    offsets = spark.createDataFrame(before, "range int, bytes_before bigint, rows_before bigint")

    in_range = Window.partitionBy("range").orderBy(F.col("key").asc_nulls_first(), "row")
    so_far = F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0))
    middle = 2 * (F.col("bytes_before") + so_far) - F.col("size")
    placed = placed.join(F.broadcast(offsets), "range").select(
        "record",
        F.least(F.lit(shards - 1), F.floor(middle * shards / (2 * max(total, 1)))).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(in_range) - 1).alias("place"),
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # a row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "record.*", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(documents, "doc_id", "size").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
