"""Time-zone independent date helpers.

Stored timestamps are instants; the jobs work in UTC days whatever the
session time zone is, so UTC dates are derived from epoch microseconds.
"""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp column."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: _dt.date) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)


def utc_day_range(ts, day: _dt.date) -> Column:
    """``ts`` falls on UTC ``day``; written as a range so Parquet statistics can skip row groups."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    start = utc_midnight(day)
    return (ts >= F.lit(start)) & (ts < F.lit(start + _dt.timedelta(days=1)))


def at_utc_time(date_col, hours: int, minutes: int = 0) -> Column:
    """Timestamp at a fixed UTC wall-clock time on each date of ``date_col``."""
    date_col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * 86400 + hours * 3600 + minutes * 60)


def iso_week_start(date_col) -> Column:
    """Monday of the ISO week containing each date."""
    date_col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_sub(date_col, F.weekday(date_col))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_utc_timestamp(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    text = str(value).replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=_dt.timezone.utc)
