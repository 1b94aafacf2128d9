"""Aligning two keyed sources: pairing, presence and one-sided keys.

Keys match by exact equality; NULL keys never match, so a NULL-keyed row always
stays alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column with a prefix, so two sides can be joined without clashes."""
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def align_sources(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Full outer join of two sources that each hold at most one row per key.

    Both sides unique per key means the sort-merge join has no hot key.
    """
    return left.join(right, left[left_key] == right[right_key], "full")


def align_one_to_many(one: DataFrame, many: DataFrame, one_key: str, many_key: str) -> DataFrame:
    """Full outer join where ``one`` is unique per key and ``many`` may repeat keys.

    Written as ``many LEFT JOIN one`` plus the ``one`` rows whose key never occurs
    in ``many``. Adaptive execution splits hot keys of ``many`` in a left join (a
    full outer join cannot be split), and the anti join only needs the distinct
    keys of ``many``, which are aggregated map-side first.
    """
    matched = many.join(one, many[many_key] == one[one_key], "left")
    many_keys = many.select(F.col(many_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    lone = one.join(many_keys, one[one_key] == many_keys["__k"], "left_anti")
    for c in many.columns:
        lone = lone.withColumn(c, F.lit(None).cast(many.schema[c].dataType))
    return matched.unionByName(lone.select(*matched.columns))


def presence_flags(left_key: str | Column, right_key: str | Column) -> tuple[Column, Column]:
    """(missing_in_left, missing_in_right): that side's key is NULL and the other's is not."""
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    rk = F.col(right_key) if isinstance(right_key, str) else right_key
    return (lk.isNull() & rk.isNotNull(), lk.isNotNull() & rk.isNull())


def distinct_keys(df: DataFrame, key: str, as_name: str | None = None) -> DataFrame:
    """The distinct non-NULL values of a key column."""
    return df.select(F.col(key).alias(as_name or key)).where(F.col(as_name or key).isNotNull()).distinct()


def missing_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str, as_name: str | None = None) -> DataFrame:
    """Distinct non-NULL keys of ``left`` that equal no key of ``right`` (an anti join)."""
    lk = distinct_keys(left, left_key, as_name or left_key)
    rk = distinct_keys(right, right_key, "__rk")
    return lk.join(rk, lk[as_name or left_key] == rk["__rk"], "left_anti")


def check_existence(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    *,
    missing_from_right: str,
    missing_from_left: str,
    key_as: str = "user_id",
) -> DataFrame:
    """Keys present on one side only, labelled by the side they are missing from.

    One full outer join of the two distinct key sets (both already reduced map-side).
    """
    lk = distinct_keys(left, left_key, "__l")
    rk = distinct_keys(right, right_key, "__r")
    j = lk.join(rk, lk["__l"] == rk["__r"], "full")
    return j.where(F.col("__l").isNull() | F.col("__r").isNull()).select(
        F.when(F.col("__r").isNull(), F.lit(missing_from_right)).otherwise(F.lit(missing_from_left)).alias("status"),
        F.coalesce("__l", "__r").alias(key_as),
    )
