"""Column expressions for the local wall-clock text found in the exports.

All instants are held as UTC ``timestamp_ntz``: parsing never goes through the
session time zone, so results are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlint import vocab

LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(c: str | Column) -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss`` text as a ``timestamp_ntz``; anything else is NULL.

    The pattern rejects other forms (``T``, zones, fractions); the cast rejects
    impossible calendar values such as February 30th or hour 24.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(LOCAL_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def is_valid_wall_clock(c: str | Column) -> Column:
    """True when the text is valid local time text (see ``parse_wall_clock``)."""
    return parse_wall_clock(c).isNotNull()


def local_to_utc(ts: Column, offset_hours: int = vocab.LOCAL_OFFSET_HOURS) -> Column:
    """Shift a wall-clock ``timestamp_ntz`` at UTC+offset to the UTC instant."""
    return F.timestamp_add("HOUR", F.lit(-offset_hours), ts)


def utc_to_local(ts: Column, offset_hours: int = vocab.LOCAL_OFFSET_HOURS) -> Column:
    """Shift a UTC ``timestamp_ntz`` to wall clock at UTC+offset."""
    return F.timestamp_add("HOUR", F.lit(offset_hours), ts)


def localize(c: str | Column, offset_hours: int = vocab.LOCAL_OFFSET_HOURS) -> Column:
    """Local wall-clock text to its UTC instant; invalid text gives NULL."""
    return local_to_utc(parse_wall_clock(c), offset_hours)


def parse_date(c: str | Column) -> Column:
    """Exact ``yyyy-MM-dd`` text naming a real calendar date, as a date; else NULL."""
    x = _col(c)
    return F.when(x.rlike(DATE_PATTERN), x.try_cast("date"))


def local_midnight_utc(c: str | Column, offset_hours: int = vocab.LOCAL_OFFSET_HOURS) -> Column:
    """UTC instant of local midnight of a ``yyyy-MM-dd`` date text; invalid gives NULL."""
    return local_to_utc(parse_date(c).cast("timestamp_ntz"), offset_hours)


def day_at(ts: Column, offset_hours: int) -> Column:
    """Calendar date of a UTC instant as seen at UTC+offset."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(offset_hours), ts))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed whole seconds from ``earlier`` to ``later``."""
    return F.timestamp_diff("SECOND", earlier, later)


def text_date_prefix(c: str | Column) -> Column:
    """The first ten characters of a text, as a date when they form a real ``yyyy-MM-dd``."""
    return parse_date(F.substring(_col(c), 1, 10))
