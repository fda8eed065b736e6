"""Analytical reports over a folder of weather tables.

Each public function takes ``(spark, tables_dir)``, reads ``cities`` and
``weather`` from ``<tables_dir>/<name>.parquet`` and returns a lazy
DataFrame. The as-of date for named periods is ``AS_OF``; the single
name and country reports use ``NAME`` and ``COUNTRY``. The library
functions these call (``weatherlens.operators``) take any DataFrames and
any parameters.

Next to each report is the SQL that states the same answer over tables
registered under their own names; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from weatherlens.functions.periods import filter_period
from weatherlens.functions.text import is_rainy
from weatherlens.functions.timefns import bucket_start, observation_date
from weatherlens.operators import extremes, quality, rain, readings, stats
from weatherlens.plans.backfill import city_hour_grid as _grid
from weatherlens.sources.tables import READING_COLUMNS, read_cities, read_weather, table_file

AS_OF = _dt.date(2024, 1, 25)
NAME = "Norvik"
COUNTRY = "NO"


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    weather = read_weather(spark, table_file(tables_dir, "weather"))
    cities = read_cities(spark, table_file(tables_dir, "cities"))
    return weather, cities


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_weather(spark, table_file(tables_dir, "weather"))


# ---------------------------------------------------------------- statistics

def city_stats_today(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max, min and sample stddev of temperature per city name, on ``AS_OF``."""
    return stats.city_stats(*_tables(spark, tables_dir), "today", AS_OF)


def city_stats_yesterday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city-name statistics for the day before ``AS_OF``."""
    return stats.city_stats(*_tables(spark, tables_dir), "yesterday", AS_OF)


def city_stats_current_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city-name statistics from Monday of ``AS_OF``'s week, later rows included."""
    return stats.city_stats(*_tables(spark, tables_dir), "current_week", AS_OF)


def city_stats_last_7_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city-name statistics from six days before ``AS_OF``, later rows included."""
    return stats.city_stats(*_tables(spark, tables_dir), "last_7_days", AS_OF)


def country_stats_today(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country statistics on ``AS_OF``, pooled over each country's cities."""
    return stats.country_stats(*_tables(spark, tables_dir), "today", AS_OF)


def country_stats_yesterday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country statistics for the day before ``AS_OF``."""
    return stats.country_stats(*_tables(spark, tables_dir), "yesterday", AS_OF)


def country_stats_current_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country statistics from Monday of ``AS_OF``'s week onward."""
    return stats.country_stats(*_tables(spark, tables_dir), "current_week", AS_OF)


def country_stats_last_7_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country statistics from six days before ``AS_OF`` onward."""
    return stats.country_stats(*_tables(spark, tables_dir), "last_7_days", AS_OF)


def city_stats_for_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the cities called ``NAME`` over the last seven days."""
    w, c = _tables(spark, tables_dir)
    return stats.city_stats(w, c, "last_7_days", AS_OF, name=NAME)


def country_stats_for_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of country ``COUNTRY`` over the current week."""
    w, c = _tables(spark, tables_dir)
    return stats.country_stats(w, c, "current_week", AS_OF, country=COUNTRY)


def city_stats_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City statistics for today, yesterday, current week and last 7 days in one pass."""
    return stats.all_period_stats(*_tables(spark, tables_dir), "name", AS_OF)


def country_stats_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country statistics for the four named periods in one pass."""
    return stats.all_period_stats(*_tables(spark, tables_dir), "country", AS_OF)


def city_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per city name and calendar day, whole history."""
    return stats.calendar_stats(*_tables(spark, tables_dir), "name", "day")


def country_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per country and calendar day, whole history."""
    return stats.calendar_stats(*_tables(spark, tables_dir), "country", "day")


def city_weekly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per city name and Monday-based week, whole history."""
    return stats.calendar_stats(*_tables(spark, tables_dir), "name", "week")


def country_weekly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per country and Monday-based week, whole history."""
    return stats.calendar_stats(*_tables(spark, tables_dir), "country", "week")


# ----------------------------------------------------------------- extremes

def bucket_max_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature of every hour across all readings."""
    return extremes.bucket_extreme(_weather(spark, tables_dir), "hour", "max")


def bucket_max_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature of every day across all readings."""
    return extremes.bucket_extreme(_weather(spark, tables_dir), "day", "max")


def bucket_max_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature of every Monday-based week across all readings."""
    return extremes.bucket_extreme(_weather(spark, tables_dir), "week", "max")


def bucket_min_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest temperature of every hour across all readings."""
    return extremes.bucket_extreme(_weather(spark, tables_dir), "hour", "min")


def bucket_min_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest temperature of every day across all readings."""
    return extremes.bucket_extreme(_weather(spark, tables_dir), "day", "min")


def bucket_min_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest temperature of every Monday-based week across all readings."""
    return extremes.bucket_extreme(_weather(spark, tables_dir), "week", "min")


def hottest_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding each hour's highest reading."""
    return extremes.hottest_cities(*_tables(spark, tables_dir), "hour")


def hottest_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding each day's highest reading."""
    return extremes.hottest_cities(*_tables(spark, tables_dir), "day")


def hottest_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding each week's highest reading."""
    return extremes.hottest_cities(*_tables(spark, tables_dir), "week")


def coldest_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding each hour's lowest reading."""
    return extremes.coldest_cities(*_tables(spark, tables_dir), "hour")


def coldest_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding each day's lowest reading."""
    return extremes.coldest_cities(*_tables(spark, tables_dir), "day")


def coldest_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding each week's lowest reading."""
    return extremes.coldest_cities(*_tables(spark, tables_dir), "week")


def hottest_daily_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hottest cities of every day, sorted by day, name and temperature."""
    return extremes.hottest_cities(*_tables(spark, tables_dir), "day", ordered=True)


def coldest_daily_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coldest cities of every day, sorted by day, name and temperature."""
    return extremes.coldest_cities(*_tables(spark, tables_dir), "day", ordered=True)


def extreme_readings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings equal to their day's highest temperature, before any city lookup."""
    return extremes.extreme_readings(_weather(spark, tables_dir), "day", "max")


def hottest_city_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name, the number of days it was among the hottest cities."""
    return extremes.extreme_day_counts(*_tables(spark, tables_dir), "max")


def coldest_city_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name, the number of days it was among the coldest cities."""
    return extremes.extreme_day_counts(*_tables(spark, tables_dir), "min")


# --------------------------------------------------------------------- rain

def rainy_hours_yesterday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rainy readings per city name on the day before ``AS_OF``."""
    return rain.rainy_hours(*_tables(spark, tables_dir), "yesterday", AS_OF)


def rainy_hours_last_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rainy readings per city name in the Monday-to-Sunday week before ``AS_OF``'s."""
    return rain.rainy_hours(*_tables(spark, tables_dir), "last_week", AS_OF)


def rainy_hours_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rainy readings per city name and calendar day, whole history."""
    return rain.rainy_hours_daily(*_tables(spark, tables_dir))


# ----------------------------------------------------- lookups and summaries

def readings_with_cities_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its city's attributes; orphans keep NULLs."""
    return readings.readings_with_cities(*_tables(spark, tables_dir), "left")


def readings_with_cities_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of a known city with its attributes."""
    return readings.readings_with_cities(*_tables(spark, tables_dir), "inner")


def city_readings_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings of the cities called ``NAME``, namesakes included."""
    return readings.readings_for(*_tables(spark, tables_dir), "name", NAME)


def country_readings_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings of the cities in country ``COUNTRY``."""
    return readings.readings_for(*_tables(spark, tables_dir), "country", COUNTRY)


def distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country of the city dimension."""
    return readings.distinct_countries(read_cities(spark, table_file(tables_dir, "cities")))


def distinct_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather description as stored."""
    return readings.distinct_descriptions(_weather(spark, tables_dir))


def first_measurement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest reading time."""
    return readings.first_measurement(_weather(spark, tables_dir))


def period_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings selected by each named period relative to ``AS_OF``."""
    return readings.period_row_counts(_weather(spark, tables_dir), AS_OF)


# ------------------------------------------------------------ data quality

def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored more than once, with their number of copies."""
    return quality.duplicate_readings(_weather(spark, tables_dir))


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and time pairs stored with more than one temperature."""
    return quality.conflicting_readings(_weather(spark, tables_dir))


def orphan_readings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, readings (and distinct cities) missing from the city dimension."""
    return quality.orphan_readings_daily(*_tables(spark, tables_dir))


def implausible_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside the plausible Celsius range (for example Kelvin values)."""
    return quality.implausible_readings(_weather(spark, tables_dir))


def cities_reporting_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, readings and the number of distinct cities that reported."""
    return quality.cities_reporting_daily(_weather(spark, tables_dir))


# ------------------------------------------------------------ building blocks

def scan_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole city dimension with its declared types."""
    return read_cities(spark, table_file(tables_dir, "cities"))


def scan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its declared types."""
    return _weather(spark, tables_dir).select(*READING_COLUMNS, "loaded_at")


def _period_rows(spark: SparkSession, tables_dir: str, period: str) -> DataFrame:
    return filter_period(_weather(spark, tables_dir), period, AS_OF).select(*READING_COLUMNS)


def period_today(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings dated ``AS_OF``."""
    return _period_rows(spark, tables_dir, "today")


def period_yesterday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings dated the day before ``AS_OF``."""
    return _period_rows(spark, tables_dir, "yesterday")


def period_current_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from Monday of ``AS_OF``'s week onward."""
    return _period_rows(spark, tables_dir, "current_week")


def period_last_7_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from six days before ``AS_OF`` onward."""
    return _period_rows(spark, tables_dir, "last_7_days")


def period_last_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the Monday-to-Sunday week before ``AS_OF``'s week."""
    return _period_rows(spark, tables_dir, "last_week")


def filter_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rainy reading (description contains ``rain``, case-sensitive)."""
    return _weather(spark, tables_dir).where(is_rainy("description")).select(*READING_COLUMNS)


def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its calendar date and hour, day and week buckets."""
    return _weather(spark, tables_dir).select(
        "city_id", "time", observation_date("time").alias("day"),
        bucket_start("hour").alias("hour_bucket"), bucket_start("day").alias("day_bucket"),
        bucket_start("week").alias("week_bucket"))


def city_hour_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every city with every hourly slot of the six weeks before the first reading."""
    weather, cities = _tables(spark, tables_dir)
    first = weather.agg(F.min("time").alias("t")).first()["t"]
    if first is None:
        return cities.select("city_id").where(F.lit(False)).withColumn("s", F.lit(0)) \
            .withColumn("slot_time", F.lit(None).cast("timestamp_ntz"))
    return _grid(cities.select("city_id"), first - _dt.timedelta(hours=1))


# ------------------------------------------------------- SQL of the reports

_DAY = "CAST(w.time AS DATE)"
_PERIOD_SQL = {
    "today": f"{_DAY} = DATE '2024-01-25'",
    "yesterday": f"{_DAY} = DATE '2024-01-24'",
    "current_week": f"{_DAY} >= DATE '2024-01-22'",
    "last_7_days": f"{_DAY} > DATE '2024-01-18'",
    "last_week": f"{_DAY} >= DATE '2024-01-15' AND {_DAY} < DATE '2024-01-22'",
}


def _stats_sql(key: str, period: str, extra: str = "") -> str:
    not_null = " AND c.country IS NOT NULL" if key == "country" else ""
    return (f"SELECT c.{key} AS {key}, max(w.temperature) AS max_temp, "
            f"min(w.temperature) AS min_temp, stddev_samp(w.temperature) AS stddev_temp "
            f"FROM weather w JOIN cities c ON w.city_id = c.city_id "
            f"WHERE {_PERIOD_SQL[period]}{not_null}{extra} GROUP BY c.{key}")


def _all_periods_sql(key: str) -> str:
    parts = [f"SELECT '{p}' AS period, * FROM ({_stats_sql(key, p)})"
             for p in ("today", "yesterday", "current_week", "last_7_days")]
    return " UNION ALL ".join(parts)


def _calendar_sql(key: str, unit: str, label: str) -> str:
    not_null = " WHERE c.country IS NOT NULL" if key == "country" else ""
    return (f"SELECT c.{key} AS {key}, {unit} AS {label}, count(*) AS readings, "
            f"max(w.temperature) AS max_temp, min(w.temperature) AS min_temp, "
            f"stddev_samp(w.temperature) AS stddev_temp "
            f"FROM weather w JOIN cities c ON w.city_id = c.city_id{not_null} GROUP BY 1, 2")


_TRUNC = {g: f"CAST(date_trunc('{g}', time) AS TIMESTAMP)" for g in ("hour", "day", "week")}


def _bucket_sql(grain: str, fn: str) -> str:
    return (f"SELECT {_TRUNC[grain]} AS bucket, {fn}(temperature) AS {fn}_temp "
            f"FROM weather GROUP BY 1")


def _extreme_sql(grain: str, fn: str, order: bool = False) -> str:
    sql = (f"WITH b AS (SELECT {_TRUNC[grain]} AS bucket, city_id, time, temperature FROM weather), "
           f"m AS (SELECT bucket, {fn}(temperature) AS t FROM b GROUP BY bucket) "
           f"SELECT b.bucket, b.temperature, c.name FROM b "
           f"JOIN m ON b.bucket = m.bucket AND b.temperature = m.t "
           f"JOIN cities c ON c.city_id = b.city_id")
    if order:
        sql += " ORDER BY b.bucket, c.name, b.temperature"
    return sql


def _rain_sql(period: str | None) -> str:
    where = "w.description LIKE '%rain%'"
    if period is None:
        return (f"SELECT c.name, {_DAY} AS day, count(*) AS rainy_hours "
                f"FROM weather w JOIN cities c ON w.city_id = c.city_id WHERE {where} GROUP BY 1, 2")
    return (f"SELECT c.name, count(*) AS rainy_hours FROM weather w "
            f"JOIN cities c ON w.city_id = c.city_id WHERE {where} AND {_PERIOD_SQL[period]} "
            f"GROUP BY c.name")


_READINGS_JOIN = ("SELECT w.city_id, w.time, w.temperature, w.description, w.loaded_at, "
                  "c.name, c.latitude, c.longitude, c.country FROM weather w {how} JOIN cities c "
                  "ON w.city_id = c.city_id")

CITY_STATS_TODAY_SQL = _stats_sql("name", "today")
CITY_STATS_YESTERDAY_SQL = _stats_sql("name", "yesterday")
CITY_STATS_CURRENT_WEEK_SQL = _stats_sql("name", "current_week")
CITY_STATS_LAST_7_DAYS_SQL = _stats_sql("name", "last_7_days")
COUNTRY_STATS_TODAY_SQL = _stats_sql("country", "today")
COUNTRY_STATS_YESTERDAY_SQL = _stats_sql("country", "yesterday")
COUNTRY_STATS_CURRENT_WEEK_SQL = _stats_sql("country", "current_week")
COUNTRY_STATS_LAST_7_DAYS_SQL = _stats_sql("country", "last_7_days")
CITY_STATS_FOR_NAME_SQL = _stats_sql("name", "last_7_days", f" AND c.name = '{NAME}'")
COUNTRY_STATS_FOR_CODE_SQL = _stats_sql("country", "current_week", f" AND c.country = '{COUNTRY}'")
CITY_STATS_ALL_PERIODS_SQL = _all_periods_sql("name")
COUNTRY_STATS_ALL_PERIODS_SQL = _all_periods_sql("country")
CITY_DAILY_STATS_SQL = _calendar_sql("name", _DAY, "day")
COUNTRY_DAILY_STATS_SQL = _calendar_sql("country", _DAY, "day")
CITY_WEEKLY_STATS_SQL = _calendar_sql("name", "CAST(date_trunc('week', w.time) AS DATE)", "week")
COUNTRY_WEEKLY_STATS_SQL = _calendar_sql("country", "CAST(date_trunc('week', w.time) AS DATE)", "week")

BUCKET_MAX_HOURLY_SQL = _bucket_sql("hour", "max")
BUCKET_MAX_DAILY_SQL = _bucket_sql("day", "max")
BUCKET_MAX_WEEKLY_SQL = _bucket_sql("week", "max")
BUCKET_MIN_HOURLY_SQL = _bucket_sql("hour", "min")
BUCKET_MIN_DAILY_SQL = _bucket_sql("day", "min")
BUCKET_MIN_WEEKLY_SQL = _bucket_sql("week", "min")
HOTTEST_HOURLY_SQL = _extreme_sql("hour", "max")
HOTTEST_DAILY_SQL = _extreme_sql("day", "max")
HOTTEST_WEEKLY_SQL = _extreme_sql("week", "max")
COLDEST_HOURLY_SQL = _extreme_sql("hour", "min")
COLDEST_DAILY_SQL = _extreme_sql("day", "min")
COLDEST_WEEKLY_SQL = _extreme_sql("week", "min")
HOTTEST_DAILY_ORDERED_SQL = _extreme_sql("day", "max", order=True)
COLDEST_DAILY_ORDERED_SQL = _extreme_sql("day", "min", order=True)
EXTREME_READINGS_DAILY_SQL = (
    f"WITH b AS (SELECT {_TRUNC['day']} AS bucket, city_id, time, temperature FROM weather), "
    "m AS (SELECT bucket, max(temperature) AS t FROM b GROUP BY bucket) "
    "SELECT b.bucket, b.city_id, b.time, b.temperature FROM b "
    "JOIN m ON b.bucket = m.bucket AND b.temperature = m.t")
HOTTEST_CITY_DAY_COUNTS_SQL = (f"SELECT name, count(DISTINCT bucket) AS days "
                               f"FROM ({HOTTEST_DAILY_SQL}) GROUP BY name")
COLDEST_CITY_DAY_COUNTS_SQL = (f"SELECT name, count(DISTINCT bucket) AS days "
                               f"FROM ({COLDEST_DAILY_SQL}) GROUP BY name")

RAINY_HOURS_YESTERDAY_SQL = _rain_sql("yesterday")
RAINY_HOURS_LAST_WEEK_SQL = _rain_sql("last_week")
RAINY_HOURS_DAILY_SQL = _rain_sql(None)

READINGS_WITH_CITIES_LEFT_SQL = _READINGS_JOIN.format(how="LEFT")
READINGS_WITH_CITIES_INNER_SQL = _READINGS_JOIN.format(how="INNER")
CITY_READINGS_BY_NAME_SQL = (
    "SELECT w.city_id, c.country, w.time, w.temperature, w.description "
    f"FROM weather w JOIN cities c ON w.city_id = c.city_id WHERE c.name = '{NAME}'")
COUNTRY_READINGS_BY_CODE_SQL = (
    "SELECT w.city_id, c.name, w.time, w.temperature, w.description "
    f"FROM weather w JOIN cities c ON w.city_id = c.city_id WHERE c.country = '{COUNTRY}'")
DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM cities"
DISTINCT_DESCRIPTIONS_SQL = "SELECT DISTINCT description FROM weather"
FIRST_MEASUREMENT_SQL = "SELECT min(time) AS first_time FROM weather"
PERIOD_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{p}' AS period, CAST(count(*) AS BIGINT) AS readings FROM weather w WHERE {cond}"
    for p, cond in _PERIOD_SQL.items())

DUPLICATE_READINGS_SQL = (
    "SELECT city_id, time, temperature, description, count(*) AS copies FROM weather "
    "GROUP BY city_id, time, temperature, description HAVING count(*) > 1")
CONFLICTING_READINGS_SQL = (
    "SELECT city_id, time, count(DISTINCT temperature) AS versions, min(temperature) AS min_temp, "
    "max(temperature) AS max_temp FROM weather WHERE temperature IS NOT NULL "
    "GROUP BY city_id, time HAVING count(DISTINCT temperature) > 1")
ORPHAN_READINGS_DAILY_SQL = (
    "SELECT CAST(w.time AS DATE) AS day, count(*) AS orphan_readings, "
    "count(DISTINCT w.city_id) AS orphan_cities FROM weather w "
    "WHERE NOT EXISTS (SELECT 1 FROM cities c WHERE c.city_id = w.city_id) GROUP BY 1")

_READING_SELECT = "SELECT city_id, time, temperature, description FROM weather w"
SCAN_CITIES_SQL = "SELECT city_id, name, latitude, longitude, country FROM cities"
SCAN_OBSERVATIONS_SQL = "SELECT city_id, time, temperature, description, loaded_at FROM weather"
PERIOD_TODAY_SQL = f"{_READING_SELECT} WHERE {_PERIOD_SQL['today']}"
PERIOD_YESTERDAY_SQL = f"{_READING_SELECT} WHERE {_PERIOD_SQL['yesterday']}"
PERIOD_CURRENT_WEEK_SQL = f"{_READING_SELECT} WHERE {_PERIOD_SQL['current_week']}"
PERIOD_LAST_7_DAYS_SQL = f"{_READING_SELECT} WHERE {_PERIOD_SQL['last_7_days']}"
PERIOD_LAST_WEEK_SQL = f"{_READING_SELECT} WHERE {_PERIOD_SQL['last_week']}"
FILTER_RAIN_SQL = f"{_READING_SELECT} WHERE w.description LIKE '%rain%'"
TIME_BUCKETS_SQL = (
    "SELECT city_id, time, CAST(time AS DATE) AS day, "
    f"{_TRUNC['hour']} AS hour_bucket, {_TRUNC['day']} AS day_bucket, "
    f"{_TRUNC['week']} AS week_bucket FROM weather")
CITY_HOUR_GRID_SQL = (
    "SELECT c.city_id, s.s, (SELECT min(time) FROM weather) - INTERVAL 1 HOUR "
    "- s.s * INTERVAL 1 HOUR AS slot_time FROM cities c, range(0, 1009) s(s)")
IMPLAUSIBLE_READINGS_SQL = (
    "SELECT city_id, time, temperature, description FROM weather "
    "WHERE temperature < -95.0 OR temperature > 60.0")
CITIES_REPORTING_DAILY_SQL = (
    "SELECT CAST(time AS DATE) AS day, count(*) AS readings, count(DISTINCT city_id) AS cities "
    "FROM weather GROUP BY 1")
