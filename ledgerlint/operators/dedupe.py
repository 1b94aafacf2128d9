"""Per-key row selection, duplicate detection and content deduplication.

Every operator here is a hash aggregation, so Spark combines rows map-side before
the shuffle: a key holding a large share of all rows (a test account) is reduced
to one partial row per input partition instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_BEST = "__best"
_LEAD_NULL = "__lead_is_null"


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    carry: Sequence[str] = (),
    leading_nulls_first: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, each descending, NULLs last.

    Rows with a NULL key form one group. With ``leading_nulls_first`` a NULL in the
    first ordering column wins instead. Ties left after ``order_by`` are broken by
    ``carry`` in the same way, so the choice never depends on input order.
    ``count_as`` adds the group's raw row count.

    Implemented as ``max(struct(...))``: a struct compares field by field with NULL
    lowest, which is exactly descending order with NULLs last.
    """
    fields: list[Column] = []
    if leading_nulls_first:
        fields.append(F.col(order_by[0]).isNull().alias(_LEAD_NULL))
    names = list(dict.fromkeys([*order_by, *carry]))
    fields += [F.col(c) for c in names]
    aggs = [F.max(F.struct(*fields)).alias(_BEST)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"{_BEST}.{c}").alias(c) for c in names], *([count_as] if count_as else []))


def key_counts(df: DataFrame, key: str, count_as: str = "rows") -> DataFrame:
    """Raw row count per key value; NULL keys form one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_as))


def repeated_keys(df: DataFrame, key: str, count_as: str = "rows") -> DataFrame:
    """Non-NULL key values occurring on more than one row, with their row counts."""
    return key_counts(df.where(F.col(key).isNotNull()), key, count_as).where(F.col(count_as) > 1)


def flag_duplicates(df: DataFrame, key: str, flag: str = "is_duplicated") -> DataFrame:
    """Every input row, flagged when its non-NULL key occurs on more than one row.

    The repeated keys are found by a map-side-combined aggregate and joined back to
    the rows. A window over the key would put a hot key's rows in one task;
    adaptive execution splits them in this left join.
    """
    dup = repeated_keys(df, key, "__n").select(F.col(key).alias("__dup_key"), F.lit(True).alias(flag))
    joined = df.join(dup, df[key] == dup["__dup_key"], "left").drop("__dup_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def key_uniqueness(df: DataFrame, key: str, out_key: str | None = None) -> DataFrame:
    """One row per distinct key (NULL one group), labelled Duplicate or Unique."""
    counts = key_counts(df, key)
    return counts.select(
        F.col(key).alias(out_key or key),
        F.when(F.col("rows") > 1, F.lit("Duplicate")).otherwise(F.lit("Unique")).alias("label"),
        "rows",
    )


def dedupe_content(
    df: DataFrame,
    content: Sequence[str],
    keep_smallest: Sequence[str],
    *,
    copies_as: str = "copies",
) -> DataFrame:
    """One row per distinct content (NULL equals NULL): the row smallest by ``keep_smallest``.

    Returns the content columns, the kept row's ``keep_smallest`` columns and the
    number of raw rows with that content.
    """
    best = F.min(F.struct(*[F.col(c) for c in keep_smallest])).alias(_BEST)
    out = df.groupBy(*content).agg(best, F.count(F.lit(1)).alias(copies_as))
    return out.select(*content, *[F.col(f"{_BEST}.{c}").alias(c) for c in keep_smallest], copies_as)
