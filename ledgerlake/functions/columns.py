"""Scalar column expressions.

All of them are built from Spark built-ins, so they stay inside whole-stage
code generation and never call Python per row.  They are also safe under
ANSI mode: parsing uses ``try_cast`` behind a pattern test, so a bad number
gives NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is an optional sign, digits and an optional fraction, with at
# least one digit somewhere; 'NaN', 'none', 'N/A' and empty text are not.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Event times are whole seconds since 1970-01-01 UTC; the largest one that
# still falls in year 9999 is 9999-12-31 23:59:59.
MAX_EVENT_SECONDS = 253402300799

EPOCH = _dt.datetime(1970, 1, 1)


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a time-zone-free timestamp literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """The text without white space at either end: spaces, tabs, line ends and form feeds."""
    return F.trim(_col(c), F.lit(" \t\n\r\f\x0b"))


def is_number(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number, NULL for NULL."""
    return strip(_col(c)).rlike(NUMBER_PATTERN)


def to_number(c: Column | str) -> Column:
    """The text's value as double when it is a plain decimal number, else NULL."""
    t = strip(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def digits_seconds(c: Column | str) -> Column:
    """Whole seconds when the trimmed text is all digits, else NULL.

    Digit strings too long for a 64-bit integer also give NULL.
    """
    t = strip(_col(c))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def event_seconds(c: Column | str) -> Column:
    """Like :func:`digits_seconds`, but only seconds within years 1970 to 9999."""
    s = digits_seconds(c)
    return F.when(s <= F.lit(MAX_EVENT_SECONDS), s)


def row_key(*columns: str) -> Column:
    """16 bytes that stand for a row: the same for rows equal in all these text columns, NULL equal to NULL, and different for others."""
    marked = (F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns)
    return F.substring(F.unhex(F.sha2(F.concat(*marked), 256)), 1, 16)


def epoch_day(seconds: Column) -> Column:
    """UTC calendar day of an epoch-seconds value, independent of session time zone."""
    return F.date_add(F.lit(EPOCH.date()), F.floor(seconds / F.lit(86400)).cast("int"))


def seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as a time-zone-free timestamp (wall clock in UTC)."""
    return F.timestamp_add("SECOND", seconds, epoch_ntz())


def ntz_to_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a time-zone-free UTC timestamp."""
    return F.timestamp_diff("SECOND", epoch_ntz(), _col(ts).cast("timestamp_ntz"))


def yyyymmdd(d: Column | str) -> Column:
    """A date or UTC timestamp as ``yyyyMMdd`` text (the lake's partition value)."""
    return F.date_format(F.to_date(_col(d)), "yyyyMMdd")


def normal_address(c: Column | str) -> Column:
    """Wallet normal form: trimmed and lower-cased; NULL when nothing is left."""
    n = F.lower(strip(_col(c)))
    return F.when(F.length(n) > 0, n)


def json_width(columns: list[str]) -> Column:
    """Characters in the compact JSON object of the given columns.

    Keys are the column names in order, NULL fields are left out and text is
    JSON-escaped, which is exactly what ``to_json`` produces by default.
    """
    return F.length(F.to_json(F.struct(*[F.col(c) for c in columns])))
