"""Zone-free time expressions over wall-clock readings.

Reading times are ``TIMESTAMP_NTZ`` wall times. Spark's ``date_trunc`` turns
such a value into a zoned ``TIMESTAMP`` through the session time zone, which
moves readings between buckets around daylight-saving changes. The helpers
here only use field extraction and date arithmetic, which never consult a
zone, so the same data gives the same buckets under any session setting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("hour", "day", "week")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def observation_date(time_col: str | Column = "time") -> Column:
    """Calendar date of a wall time, as stored."""
    return _col(time_col).cast("date")


def week_start(date_col: str | Column) -> Column:
    """Monday on or before a date."""
    return F.trunc(_col(date_col), "week")


def bucket_start(grain: str, time_col: str | Column = "time") -> Column:
    """Start of the hour, day or Monday-based week of a wall time, as NTZ."""
    t = _col(time_col)
    day = t.cast("date")
    if grain == "day":
        return day.cast("timestamp_ntz")
    if grain == "hour":
        return F.timestamp_add("HOUR", F.hour(t), day.cast("timestamp_ntz"))
    if grain == "week":
        return week_start(day).cast("timestamp_ntz")
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def ntz_literal(value: _dt.date | _dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal built without any zone conversion."""
    if isinstance(value, _dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def wall_time_from_epoch(epoch_seconds: str | Column, tz: str) -> Column:
    """Wall time in zone ``tz`` of an instant given in Unix seconds.

    The epoch is first placed on the UTC wall clock by pure arithmetic and
    then converted to ``tz``; two instants that share one wall time in an
    autumn change keep their own rows.
    """
    utc_wall = F.timestamp_add("SECOND", _col(epoch_seconds),
                               F.lit(_dt.date(1970, 1, 1)).cast("timestamp_ntz"))
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def utc_date_of_instant(ts_col: str | Column) -> Column:
    """UTC calendar date of a zoned ``TIMESTAMP``, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts_col)) / 86400).cast("int"))


def utc_wall_time(ts_col: str | Column) -> Column:
    """Wall time in UTC of a zoned ``TIMESTAMP``, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts_col)), ntz_literal(_dt.date(1970, 1, 1)))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from one wall time to another, fractions kept, as ``DOUBLE``."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)").cast("double")
