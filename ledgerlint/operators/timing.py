"""Activation timing labels: signed lag between activation and payment, speed and timeliness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlint import vocab
from ledgerlint.functions.timestamps import day_at, seconds_between


def activation_lag(activated: Column, paid: Column) -> Column:
    """Signed seconds from payment to activation; 0 when either is unknown."""
    return F.coalesce(seconds_between(activated, paid), F.lit(0).cast("bigint"))


def activation_speed(activated: Column, paid: Column, day_offset_hours: int) -> Column:
    """First match: unknown side gives '-'; activation before payment is late_payment;
    the same calendar day (seen at UTC+day_offset_hours) is same_day_activate;
    otherwise cross_day_activate."""
    return (
        F.when(activated.isNull() | paid.isNull(), F.lit(vocab.ABSENT_LABEL))
        .when(activated < paid, F.lit(vocab.LATE_PAYMENT))
        .when(day_at(activated, day_offset_hours) == day_at(paid, day_offset_hours), F.lit(vocab.SAME_DAY))
        .otherwise(F.lit(vocab.CROSS_DAY))
    )


def activation_timeliness(speed: Column, lag_seconds: Column, tolerance_s: int = vocab.TOLERANCE_SECONDS) -> Column:
    """'-' when speed is '-'; reasonable_timeline when |lag| <= tolerance; else late_activation."""
    return (
        F.when(speed == F.lit(vocab.ABSENT_LABEL), F.lit(vocab.ABSENT_LABEL))
        .when(F.abs(lag_seconds) <= F.lit(tolerance_s), F.lit(vocab.REASONABLE))
        .otherwise(F.lit(vocab.LATE_ACTIVATION))
    )


def lag_bucket(lag_seconds: Column) -> Column:
    """Label of the fixed signed-lag bucket holding a lag (lower bound inclusive)."""
    expr = None
    for label, lo, hi in vocab.LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag_seconds >= F.lit(lo))
        if hi is not None:
            cond = cond & (lag_seconds <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
