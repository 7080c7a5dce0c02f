"""Column expressions used across the library."""

from ledgerlake.functions.columns import (
    epoch_ntz,
    MAX_EVENT_SECONDS,
    NUMBER_PATTERN,
    digits_seconds,
    epoch_day,
    event_seconds,
    is_number,
    json_width,
    normal_address,
    ntz_to_seconds,
    row_key,
    seconds_to_ntz,
    strip,
    to_number,
    yyyymmdd,
)

__all__ = [
    "epoch_ntz",
    "MAX_EVENT_SECONDS",
    "NUMBER_PATTERN",
    "digits_seconds",
    "epoch_day",
    "event_seconds",
    "is_number",
    "json_width",
    "normal_address",
    "ntz_to_seconds",
    "row_key",
    "seconds_to_ntz",
    "strip",
    "to_number",
    "yyyymmdd",
]
