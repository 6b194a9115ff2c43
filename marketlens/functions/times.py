"""Timestamp parsing and date arithmetic.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"

# Supported formats: a date or timestamp in UTC, and a timestamp with a UTC offset.
UTC_TIMESTAMP_PATTERN = rf"\A *{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)? *\z"
OFFSET_TIMESTAMP_PATTERN = rf"\A *{_DATE_PATTERN}{_TIME_PATTERN}[+-]\d\d:\d\d *\z"


def parse_utc(column: str) -> Column:
    """Parse a timestamp string as UTC. Unsupported formats and invalid dates return null.

    Spark's cast accepts many looser formats and drops a UTC offset without applying it, so the
    format is validated first and the offset is subtracted afterwards.
    """
    text = F.col(column).cast("string")
    local_ts = text.try_cast("timestamp_ntz")
    offset = F.substring(F.rtrim(text), -6, 6).try_cast("interval hour to minute")
    utc_ts = F.when(text.rlike(UTC_TIMESTAMP_PATTERN), local_ts)
    return utc_ts.when(text.rlike(OFFSET_TIMESTAMP_PATTERN), local_ts - offset)


def utc_literal(timestamp: datetime | None) -> Column:
    """Convert a naive UTC ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def days_interval(days: int) -> Column:
    """Return an interval of ``days`` 24-hour days."""
    return F.make_dt_interval(F.lit(days))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods from ``start`` to ``end``, truncating toward zero."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month, as a date."""
    return F.trunc(F.to_date(timestamp), "month")


def format_month(month: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(month, "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries crossed from ``start`` to ``end``."""
    years = F.year(end) - F.year(start)
    return (years * 12 + F.month(end) - F.month(start)).cast("bigint")
