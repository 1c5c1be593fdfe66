"""Calendar arithmetic that counts boundaries, not elapsed time.

``calendar_months('2022-01-31', '2023-01-01')`` is 12: the number of month
boundaries crossed, which is how the segment and recency rules are defined.
Spark's ``months_between`` would give 11.03 and turn a loyal customer new.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_years(start: Column | str, end: Column | str) -> Column:
    """Year boundaries from ``start`` to ``end``: ``year(end) - year(start)``."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("bigint")


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """Month boundaries from ``start`` to ``end``: 12 * years + month difference."""
    s, e = _col(start), _col(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("bigint")


def month_start(day: Column | str) -> Column:
    """First day of the calendar month, as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(day), "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
