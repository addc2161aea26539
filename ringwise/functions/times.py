"""Time literals.  Stored times are UTC wall-clock values without a zone, so every
literal is built as ``TIMESTAMP_NTZ`` and the session time zone never matters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime, a date or 'YYYY-MM-DD[ HH:MM:SS]' text."""
    return F.to_timestamp_ntz(F.lit(ntz_literal(value)))


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def hour_floor(ts: Column) -> Column:
    """Start of the wall-clock hour of a TIMESTAMP_NTZ, independent of the session zone.

    (``date_trunc`` returns a zoned TIMESTAMP, which would move the hour with the zone.)
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
