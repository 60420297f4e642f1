"""Time conversions that do not depend on the session time zone.

Feed times are epoch milliseconds in UTC.  Adding them to a
TIMESTAMP_NTZ epoch gives the UTC wall clock exactly, whatever
``spark.sql.session.timeZone`` is; converting through an instant
(``timestamp_millis(...).cast('timestamp_ntz')``) would shift by the
session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_epoch() -> Column:
    return F.expr(_NTZ_EPOCH)


def epoch_ms_to_ntz(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC wall-clock TIMESTAMP_NTZ; null stays null."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", ms, ntz_epoch())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from one TIMESTAMP_NTZ to another, to the microsecond.

    ``timestamp_diff`` is no use here: it moves wall-clock times that the
    session zone skips in spring."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return (end - start).cast("interval second").cast("decimal(20,6)")


def ntz_to_epoch_us(ts: Column | str) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ back to epoch microseconds."""
    return (seconds_between(ntz_epoch(), ts) * 1_000_000).cast("long")


def date_to_ms(d: Column | str) -> Column:
    """A DATE as the epoch milliseconds of its UTC midnight."""
    d = F.col(d) if isinstance(d, str) else d
    return F.unix_date(d).cast("long") * F.lit(MS_PER_DAY)


def ms_to_date(ms: Column | str) -> Column:
    """The UTC day of an epoch-millisecond value."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a DATE."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")


def url_date_param(url: Column | str, name: str) -> Column:
    """The ``YYYY-MM-DD`` value of query parameter ``name`` of a URL, as a DATE.

    Null when the parameter is absent or not a date.
    """
    url = F.col(url) if isinstance(url, str) else url
    raw = F.regexp_extract(url, rf"[?&]{name}=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})", 1)
    return F.when(raw != "", F.to_date(raw, "yyyy-MM-dd"))
