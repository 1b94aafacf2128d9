"""Column expressions and small per-value helpers shared by the operators."""
from ledgerlint.functions.timestamps import (
    day_at,
    is_valid_wall_clock,
    local_midnight_utc,
    local_to_utc,
    localize,
    parse_date,
    parse_wall_clock,
    seconds_between,
    text_date_prefix,
    utc_to_local,
)

__all__ = [
    "day_at",
    "is_valid_wall_clock",
    "local_midnight_utc",
    "local_to_utc",
    "localize",
    "parse_date",
    "parse_wall_clock",
    "seconds_between",
    "text_date_prefix",
    "utc_to_local",
]
