"""Every report against its SQL statement, on generated and on odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of_df, rows_of_sql
from weatherlens.plans import reports

REPORTS = [
    "city_stats_today", "city_stats_yesterday", "city_stats_current_week", "city_stats_last_7_days",
    "country_stats_today", "country_stats_yesterday", "country_stats_current_week",
    "country_stats_last_7_days", "city_stats_for_name", "country_stats_for_code",
    "city_stats_all_periods", "country_stats_all_periods", "city_daily_stats",
    "country_daily_stats", "city_weekly_stats",
    "bucket_max_hourly", "bucket_max_daily", "bucket_max_weekly",
    "bucket_min_hourly", "bucket_min_daily", "bucket_min_weekly",
    "hottest_hourly", "hottest_daily", "hottest_weekly",
    "coldest_hourly", "coldest_daily", "coldest_weekly",
    "extreme_readings_daily", "hottest_city_day_counts", "coldest_city_day_counts",
    "rainy_hours_yesterday", "rainy_hours_last_week", "rainy_hours_daily",
    "readings_with_cities_left", "readings_with_cities_inner",
    "city_readings_by_name", "country_readings_by_code",
    "distinct_countries", "distinct_descriptions", "first_measurement", "period_row_counts",
    "country_weekly_stats", "duplicate_readings", "conflicting_readings", "orphan_readings_daily",
    "scan_cities", "scan_observations", "period_today", "period_yesterday", "period_current_week",
    "period_last_7_days", "period_last_week", "filter_rain", "time_buckets", "city_hour_grid",
    "implausible_readings", "cities_reporting_daily",
]


def _sql(name: str) -> str:
    return getattr(reports, name.upper() + "_SQL")


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    assert_same_rows(rows_of_df(df), rows_of_sql(sf001, _sql(name)))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_tables(spark, odd_dir, name):
    df = getattr(reports, name)(spark, odd_dir)
    assert_same_rows(rows_of_df(df), rows_of_sql(odd_dir, _sql(name)))


def test_ordered_report_keeps_order(spark, sf001):
    df = reports.hottest_daily_ordered(spark, sf001)
    got = rows_of_df(df)
    assert_same_rows(got, rows_of_sql(sf001, reports.HOTTEST_DAILY_ORDERED_SQL))
    keys = [(r[0], r[2].encode("utf-8"), r[1]) for r in got]
    assert keys == sorted(keys)


def test_coldest_ordered_report_keeps_order(spark, odd_dir):
    got = rows_of_df(reports.coldest_daily_ordered(spark, odd_dir))
    assert_same_rows(got, rows_of_sql(odd_dir, reports.COLDEST_DAILY_ORDERED_SQL))
    keys = [(r[0], r[2].encode("utf-8"), r[1]) for r in got]
    assert keys == sorted(keys)


ZONE_SENSITIVE = ["hottest_hourly", "coldest_weekly", "bucket_max_hourly", "time_buckets",
                  "period_row_counts", "city_daily_stats", "rainy_hours_last_week"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_reports_ignore_the_session_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        got = rows_of_df(getattr(reports, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(got, rows_of_sql(sf001, _sql(name)))


def test_unknown_name_gives_no_rows(spark, sf001):
    import datetime as _dt
    from weatherlens.operators import readings, stats
    from weatherlens.sources.tables import read_cities, read_weather, table_file
    w = read_weather(spark, table_file(sf001, "weather"))
    c = read_cities(spark, table_file(sf001, "cities"))
    assert stats.city_stats(w, c, "last_7_days", _dt.date(2024, 1, 25), name="No Such Place").count() == 0
    assert readings.readings_for(w, c, "country", "??").count() == 0
    with pytest.raises(ValueError):
        stats.city_stats(w, c, "fortnight", _dt.date(2024, 1, 25), name="Norvik")


def test_workspace_answers_match_reports(spark, sf001):
    import datetime as _dt
    from weatherlens.plans.workspace import WeatherTables
    wt = WeatherTables.from_paths(spark, f"{sf001}/weather.parquet", f"{sf001}/cities.parquet")
    as_of = _dt.date(2024, 1, 25)
    assert_same_rows(rows_of_df(wt.stats_for_city("Norvik", "last_7_days", as_of)),
                     rows_of_sql(sf001, reports.CITY_STATS_FOR_NAME_SQL))
    assert_same_rows(rows_of_df(wt.stats_for_country(None, "today", as_of)),
                     rows_of_sql(sf001, reports.COUNTRY_STATS_TODAY_SQL))
    hourly, daily, weekly = wt.hottest_cities()
    assert_same_rows(rows_of_df(daily), rows_of_sql(sf001, reports.HOTTEST_DAILY_SQL))
    _, _, cold_weekly = wt.coldest_cities()
    assert_same_rows(rows_of_df(cold_weekly), rows_of_sql(sf001, reports.COLDEST_WEEKLY_SQL))
    yesterday, last_week = wt.rainy_hours(as_of)
    assert_same_rows(rows_of_df(last_week), rows_of_sql(sf001, reports.RAINY_HOURS_LAST_WEEK_SQL))
    assert wt.countries().count() == len(rows_of_sql(sf001, reports.DISTINCT_COUNTRIES_SQL))
