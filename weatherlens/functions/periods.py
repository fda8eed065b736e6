"""Named calendar periods relative to an as-of date.

A period selects readings by the calendar date of their wall time:

=============== ==========================================================
``today``        the as-of date
``yesterday``    the day before
``current_week`` Monday of the as-of week onward, with no upper bound
``last_7_days``  six days before the as-of date onward, no upper bound
``last_week``    the Monday-to-Sunday week before the current one
=============== ==========================================================

Bounds are computed once on the driver as dates and applied as half-open
ranges on the ``time`` column, so Catalyst hands them to the Parquet reader
as pushed filters (row-group skipping). Tables written by this package also
carry an ``obs_date`` partition column; when present, the same bounds prune
whole partitions.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlens.functions.timefns import ntz_literal

STATS_PERIODS = ("today", "yesterday", "current_week", "last_7_days")
ALL_PERIODS = ("today", "yesterday", "current_week", "last_7_days", "last_week")


def today_in(tz: str = "UTC") -> _dt.date:
    """The current calendar date in a zone, the default as-of date."""
    return _dt.datetime.now(ZoneInfo(tz)).date()


def period_bounds(period: str, as_of: _dt.date) -> tuple[_dt.date, _dt.date | None]:
    """Half-open date range ``[lo, hi)`` of a period; ``hi`` None means open."""
    monday = as_of - _dt.timedelta(days=as_of.weekday())
    one = _dt.timedelta(days=1)
    if period == "today":
        return as_of, as_of + one
    if period == "yesterday":
        return as_of - one, as_of
    if period == "current_week":
        return monday, None
    if period == "last_7_days":
        return as_of - _dt.timedelta(days=6), None
    if period == "last_week":
        return monday - _dt.timedelta(days=7), monday
    raise ValueError(f"invalid period {period!r}; valid periods are {', '.join(ALL_PERIODS)}")


def date_in_period(date_col: Column, period: str, as_of: _dt.date) -> Column:
    """Predicate on a DATE column."""
    lo, hi = period_bounds(period, as_of)
    cond = date_col >= F.lit(lo)
    if hi is not None:
        cond = cond & (date_col < F.lit(hi))
    return cond


def time_in_range(lo: _dt.date, hi: _dt.date | None, time_col: str = "time") -> Column:
    """Wall-time predicate equal to ``lo <= date(time) < hi``."""
    t = F.col(time_col)
    cond = t >= ntz_literal(lo)
    if hi is not None:
        cond = cond & (t < ntz_literal(hi))
    return cond


def filter_dates(df: DataFrame, lo: _dt.date, hi: _dt.date | None,
                 time_col: str = "time") -> DataFrame:
    """Keep rows whose wall-time date lies in ``[lo, hi)``.

    Uses the ``obs_date`` partition column as well when the table has one.
    """
    out = df.where(time_in_range(lo, hi, time_col))
    if "obs_date" in df.columns:
        out = out.where(date_in_period_bounds(F.col("obs_date"), lo, hi))
    return out


def date_in_period_bounds(date_col: Column, lo: _dt.date, hi: _dt.date | None) -> Column:
    cond = date_col >= F.lit(lo)
    if hi is not None:
        cond = cond & (date_col < F.lit(hi))
    return cond


def filter_period(df: DataFrame, period: str, as_of: _dt.date,
                  time_col: str = "time") -> DataFrame:
    """Keep the readings of one named period."""
    lo, hi = period_bounds(period, as_of)
    return filter_dates(df, lo, hi, time_col)


def span_of(periods: tuple[str, ...] | list[str], as_of: _dt.date) -> tuple[_dt.date, _dt.date | None]:
    """Smallest date range covering several periods."""
    bounds = [period_bounds(p, as_of) for p in periods]
    lo = min(b[0] for b in bounds)
    his = [b[1] for b in bounds]
    hi = None if any(h is None for h in his) else max(his)
    return lo, hi


def period_tags(date_col: Column, periods: tuple[str, ...] | list[str],
                as_of: _dt.date) -> Column:
    """Array of the period names whose range contains the date."""
    tags = [F.when(date_in_period(date_col, p, as_of), F.lit(p)) for p in periods]
    return F.filter(F.array(*tags), lambda x: x.isNotNull())

