"""The declared raw-layer checks of the two exports, and row-level validity reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.functions.timestamps import is_valid_wall_clock, parse_date
from ledgerlint.operators.checks import Check, run_checks

KEY_PATTERN = r"^U[0-9]+\z"


def raw_suite(table: str) -> list[Check]:
    """Not-null on every business column, unique keys, accepted vocabularies and length bounds."""
    columns = vocab.INTERNAL_COLUMNS if table == vocab.INTERNAL else vocab.BILLING_COLUMNS
    checks = [Check(c, "not_null") for c in columns]
    checks.append(Check(vocab.KEYS[table], "unique"))
    for (t, c), values in vocab.ACCEPTED_VALUES.items():
        if t == table:
            checks.append(Check(c, "accepted_values", values=values))
    for (t, c), (lo, hi) in vocab.LENGTH_BOUNDS.items():
        if t == table:
            checks.append(Check(c, "length_between", lo=lo, hi=hi))
    return checks


def run_raw_checks(internal: DataFrame, billing: DataFrame) -> DataFrame:
    """All declared checks of both exports: one row per check with failures and pass/fail."""
    return run_checks(internal, vocab.INTERNAL, raw_suite(vocab.INTERNAL)).unionByName(
        run_checks(billing, vocab.BILLING, raw_suite(vocab.BILLING))
    )


def _plan_col(table: str) -> str:
    return "plan" if table == vocab.INTERNAL else "plan_name"


def invalid_reasons(df: DataFrame, table: str) -> Column:
    """Sorted distinct reasons a raw row fails the raw checks; empty when it passes.

    null_key, bad_key (not ``U`` followed by digits), bad_plan and bad_status (a
    present value outside the accepted list), bad_date (a present date that is not a
    real ``yyyy-MM-dd``) and bad_time (a present time that is not valid local time
    text).
    """
    key = F.col(vocab.KEYS[table])
    plan = F.col(_plan_col(table))
    status = F.col("status")
    rules = [
        ("null_key", key.isNull()),
        ("bad_key", key.isNotNull() & ~key.rlike(KEY_PATTERN)),
        ("bad_plan", plan.isNotNull() & ~plan.isin(list(vocab.ACCEPTED_VALUES[(table, _plan_col(table))]))),
        ("bad_status", status.isNotNull() & ~status.isin(list(vocab.ACCEPTED_VALUES[(table, "status")]))),
    ]
    dates = vocab.DATE_COLUMNS[table]
    if dates:
        bad = F.lit(False)
        for c in dates:
            bad = bad | (F.col(c).isNotNull() & parse_date(c).isNull())
        rules.append(("bad_date", bad))
    bad_time = F.lit(False)
    for c in vocab.TIME_COLUMNS[table]:
        bad_time = bad_time | (F.col(c).isNotNull() & ~is_valid_wall_clock(c))
    rules.append(("bad_time", bad_time))
    return F.array_sort(F.array_compact(F.array(*[F.when(p, F.lit(code)) for code, p in rules])))
