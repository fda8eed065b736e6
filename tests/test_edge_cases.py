"""Hand-worked answers on a small edge-case table.

Made-up cities and readings for the test: namesakes in two countries, a
city without readings, ties, an exact duplicate, a reading in the wrong
case, a bucket holding only a NULL temperature, readings on every period
boundary, and an orphan reading that holds a maximum.
"""

from __future__ import annotations

import datetime as _dt
import math

import pytest

from weatherlens.operators import extremes, rain, readings, stats

AS_OF = _dt.date(2024, 1, 25)

CITIES = [(1, "Berlin", 52.5, 13.4, "DE"), (2, "Hamburg", 53.6, 10.0, "DE"),
          (3, "Madrid", 40.4, -3.7, "ES"), (4, "Paris", 48.9, 2.3, "FR"),
          (5, "Berlin", 44.5, -71.2, "US")]

T = _dt.datetime.fromisoformat
WEATHER = [
    (3, T("2024-01-26 00:00:00"), 12.0, "clear sky"),
    (1, T("2024-01-25 10:05:00"), 2.0, "light rain"),
    (1, T("2024-01-25 10:40:00"), 4.0, "moderate rain"),
    (5, T("2024-01-25 10:10:00"), 6.0, "clear sky"),
    (2, T("2024-01-25 10:10:00"), 6.0, "mist"),
    (2, T("2024-01-24 23:59:59"), 1.0, "light rain"),
    (2, T("2024-01-24 23:59:59"), 1.0, "light rain"),
    (3, T("2024-01-24 00:00:00"), 9.0, "Rain"),
    (3, T("2024-01-23 08:00:00"), None, "drizzle"),
    (1, T("2024-01-22 00:00:00"), -1.0, "rain and snow"),
    (1, T("2024-01-21 23:59:59"), -3.0, "freezing rain"),
    (3, T("2024-01-19 00:00:00"), 6.0, "drizzle"),
    (3, T("2024-01-18 23:59:59"), 20.0, "shower rain"),
    (2, T("2024-01-15 00:00:00"), 0.0, "light rain"),
    (2, T("2024-01-14 23:59:59"), 5.0, "light rain"),
    (99, T("2024-01-14 12:00:00"), 30.0, "light rain"),
]


@pytest.fixture(scope="module")
def tables(spark):
    c = spark.createDataFrame(CITIES, "city_id long, name string, latitude double, "
                                      "longitude double, country string")
    w = spark.createDataFrame(WEATHER, "city_id long, time timestamp_ntz, temperature double, "
                                       "description string")
    return w, c


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 4) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def _stats(df):
    return {r[0]: tuple(None if v is None else round(v, 4) for v in r[1:]) for r in df.collect()}


@pytest.mark.parametrize("period, want", [
    ("today", {"Berlin": (6, 2, 2), "Hamburg": (6, 6, None)}),
    ("yesterday", {"Hamburg": (1, 1, 0), "Madrid": (9, 9, None)}),
    ("current_week", {"Berlin": (6, -1, 2.9861), "Hamburg": (6, 1, 2.8868), "Madrid": (12, 9, 2.1213)}),
    ("last_7_days", {"Berlin": (6, -3, 3.6469), "Hamburg": (6, 1, 2.8868), "Madrid": (12, 6, 3)}),
])
def test_city_stats(tables, period, want):
    assert _stats(stats.city_stats(*tables, period, AS_OF)) == want


@pytest.mark.parametrize("period, want", [
    ("today", {"DE": (6, 2, 2), "US": (6, 6, None)}),
    ("yesterday", {"DE": (1, 1, 0), "ES": (9, 9, None)}),
    ("current_week", {"DE": (6, -1, 2.4833), "ES": (12, 9, 2.1213), "US": (6, 6, None)}),
    ("last_7_days", {"DE": (6, -3, 2.9921), "ES": (12, 6, 3), "US": (6, 6, None)}),
])
def test_country_stats(tables, period, want):
    assert _stats(stats.country_stats(*tables, period, AS_OF)) == want


def test_all_periods_equal_single_periods(tables):
    together = stats.all_period_stats(*tables, "name", AS_OF).collect()
    for period in ("today", "yesterday", "current_week", "last_7_days"):
        single = _stats(stats.city_stats(*tables, period, AS_OF))
        part = {r.name: tuple(None if v is None else round(v, 4)
                              for v in (r.max_temp, r.min_temp, r.stddev_temp))
                for r in together if r.period == period}
        assert part == single


def test_hottest_and_coldest(tables):
    hot_hourly = extremes.hottest_cities(*tables, "hour").count()
    cold_hourly = extremes.coldest_cities(*tables, "hour").count()
    assert (hot_hourly, cold_hourly) == (12, 11)
    hot_daily = _rows(extremes.hottest_cities(*tables, "day"))
    assert len(hot_daily) == 9
    days = {r[0].date() for r in hot_daily}
    assert _dt.date(2024, 1, 14) not in days and _dt.date(2024, 1, 23) not in days
    assert sorted(r[2] for r in hot_daily if r[0].date() == _dt.date(2024, 1, 25)) == ["Berlin", "Hamburg"]
    cold_daily = _rows(extremes.coldest_cities(*tables, "day"))
    assert len(cold_daily) == 10
    assert [r[2] for r in cold_daily if r[0].date() == _dt.date(2024, 1, 24)] == ["Hamburg", "Hamburg"]
    assert _rows(extremes.hottest_cities(*tables, "week")) == [
        (T("2024-01-15 00:00:00"), 20.0, "Madrid"), (T("2024-01-22 00:00:00"), 12.0, "Madrid")]
    assert _rows(extremes.coldest_cities(*tables, "week")) == sorted([
        (T("2024-01-08 00:00:00"), 5.0, "Hamburg"), (T("2024-01-15 00:00:00"), -3.0, "Berlin"),
        (T("2024-01-22 00:00:00"), -1.0, "Berlin")], key=repr)


def test_rain_and_summaries(tables):
    w, c = tables
    assert _rows(rain.rainy_hours(w, c, "yesterday", AS_OF)) == [("Hamburg", 2)]
    assert _rows(rain.rainy_hours(w, c, "last_week", AS_OF)) == [("Berlin", 1), ("Hamburg", 1), ("Madrid", 1)]
    assert _rows(readings.distinct_countries(c)) == [("DE",), ("ES",), ("FR",), ("US",)]
    assert readings.distinct_descriptions(w).count() == 9
    assert readings.first_measurement(w).collect()[0][0] == T("2024-01-14 12:00:00")
