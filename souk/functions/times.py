"""Calendar values of timestamps in UTC, whatever the session time zone.

``date_format`` and ``to_date`` render in the session zone; shifting the instant
by the session zone first makes the rendering show UTC wall-clock time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shifted(ts) -> Column:
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_month(ts) -> Column:
    """``yyyy-MM`` of the instant in UTC."""
    return F.date_format(_shifted(ts), "yyyy-MM")


def utc_date(ts) -> Column:
    """Calendar date of the instant in UTC."""
    return F.to_date(_shifted(ts))


def utc(text: str) -> datetime:
    """Parse ``YYYY-MM-DD[ HH:MM:SS[.ffffff]]`` as a UTC instant."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def instant(value) -> Column:
    """A timestamp literal from a UTC text or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = utc(value)
    elif isinstance(value, datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")
