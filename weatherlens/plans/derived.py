"""Clean tables and findings derived from the readings, the requests and the cities.

Functions that take ``(spark, tables_dir)`` read ``<tables_dir>/<name>.parquet``.
Those with a ``target`` write a table as well, by default to a new folder under the
session's checkpoint folder, and return it as stored; the tables they read stay as
they are. ``write_*`` and ``merge_cities`` do the same for tables anywhere.

SQL next to the functions states the same answers; the tests run it in DuckDB.

Scheduled entry points::

    python -m weatherlens.plans.derived trusted --weather W --out T
    python -m weatherlens.plans.derived nightly --weather W --cities C --responses R --quarantine Q --out T
    python -m weatherlens.plans.derived merge-cities --weather W --cities C --out FOLDER
"""

from __future__ import annotations

import argparse
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.functions.text import is_rainy
from weatherlens.functions.timefns import bucket_start, observation_date
from weatherlens.operators import forecast, neighbours, places, quality, revisions, spells
from weatherlens.operators.curation import TRUSTED_COLUMNS, trusted_readings
from weatherlens.operators.joins import lookup_join
from weatherlens.operators.payloads import classify_weather
from weatherlens.plans.ingest import QUARANTINE_COLUMNS
from weatherlens.session import build_session, checkpoint_root, scratch_dir
from weatherlens.sources.published import publish
from weatherlens.sources.tables import (
    PARTITION_COLUMNS, READING_COLUMNS, append_cities, append_observations, copy_load_markers, read_cities,
    read_geocode_responses, read_place_queries, read_weather, read_weather_responses, table_file, write_partitioned,
)

AS_OF = _dt.date(2024, 1, 25)
#: Fixed zone of the clock that reading times are on.
READING_CLOCK = "+01:00"


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_weather(spark, table_file(tables_dir, "weather"))


def _cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_cities(spark, table_file(tables_dir, "cities"))


def known_readings(weather: DataFrame, cities: DataFrame) -> DataFrame:
    """Trusted readings of the cities in the city table."""
    return trusted_readings(lookup_join(weather, cities.select("city_id").distinct(), "city_id", "left_semi"))


# ------------------------------------------------------------ trusted readings

def write_trusted_readings(weather: DataFrame, target: str) -> DataFrame:
    """Publish the trusted readings as a table divided by date."""
    rows = trusted_readings(weather).withColumn("obs_date", observation_date("time"))
    return publish(rows, target, ("obs_date",)).drop("obs_date")


def curate_readings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One trusted reading per city and time, free of replays, refetches and unit mistakes."""
    return write_trusted_readings(_weather(spark, tables_dir), target or scratch_dir(spark, "trusted"))


# ---------------------------------------------------------------- city merging

def merge_cities(spark: SparkSession, weather_table: str, cities_table: str, target: str) -> DataFrame:
    """Write new city and weather tables in which each place has one id; report each city's part.

    The tables land in ``<target>/cities`` and ``<target>/weather`` and take appends. Loads keep
    their names and are still recognised when they are replayed.
    """
    weather, cities = read_weather(spark, weather_table), read_cities(spark, cities_table)
    checkpoint_root(spark)
    kept = places.kept_cities(cities).checkpoint()
    append_cities(cities.join(kept.where("city_id = kept_id").select("city_id"), "city_id"), f"{target}/cities", "merged")
    moved = places.under_kept_ids(weather, kept)
    if "load_id" in moved.columns:
        write_partitioned(moved, f"{target}/weather", PARTITION_COLUMNS)
    else:
        append_observations(moved, f"{target}/weather", "existing")
    copy_load_markers(spark, weather_table, f"{target}/weather")
    stored = weather.groupBy("city_id").agg(F.count(F.lit(1)).alias("readings"))
    return kept.join(stored, "city_id", "left").select("city_id", "kept_id", F.coalesce("readings", F.lit(0)).alias("readings"))


def merge_duplicate_cities(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every city with the id its place keeps, and the readings stored under it before the merge."""
    return merge_cities(spark, table_file(tables_dir, "weather"), table_file(tables_dir, "cities"),
                        target or scratch_dir(spark, "merged"))


# ----------------------------------------------------------------- place names

def geocode_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place names that still need a geocoding call, once for all their spellings."""
    return places.geocode_backlog(read_place_queries(spark, table_file(tables_dir, "place_queries")),
                                  read_geocode_responses(spark, table_file(tables_dir, "geocode_responses")))


def place_name_lookup(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The cities that typed names were answered with, as a table for lookups."""
    names = places.place_names(read_place_queries(spark, table_file(tables_dir, "place_queries")),
                               read_geocode_responses(spark, table_file(tables_dir, "geocode_responses")),
                               _cities(spark, tables_dir))
    return publish(names, target or scratch_dir(spark, "place-names"))


# -------------------------------------------------------------------- findings

def late_readings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings appended more than an hour after their measurement, per day of appending."""
    return quality.late_readings_daily(_weather(spark, tables_dir))


def forecast_next_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures of the 24 hours after ``AS_OF`` for every city that reported lately."""
    first, last = AS_OF - _dt.timedelta(days=forecast.FIT_DAYS), AS_OF + _dt.timedelta(days=1)
    recent = _weather(spark, tables_dir).where((F.col("time") >= F.lit(str(first)).cast("timestamp_ntz"))
                                               & (F.col("time") < F.lit(str(last)).cast("timestamp_ntz")))
    return forecast.next_day(known_readings(recent, _cities(spark, tables_dir)), AS_OF)


def rain_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end and readings of every spell of unbroken rain."""
    return spells.rain_spells(known_readings(_weather(spark, tables_dir), _cities(spark, tables_dir)))


def compare_with_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each city's temperatures lie from those of the five nearest others in the same hours."""
    cities = _cities(spark, tables_dir)
    return neighbours.neighbour_gaps(known_readings(_weather(spark, tables_dir), cities), cities)


def revised_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily city reports to issue again, since late readings changed their extremes."""
    return revisions.revised_daily_reports(_weather(spark, tables_dir), _cities(spark, tables_dir)).select(
        "name", "day", "published_readings", "readings", "published_max_temp", "max_temp", "published_min_temp", "min_temp")


# --------------------------------------------------------------- nightly report

def daily_city_report(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Readings, hours, rainy hours and extremes of each city and day; ``readings`` are trusted ones.

    Hours are formed first, so no city's readings of a day have to meet in one task.
    """
    rainy = F.coalesce(is_rainy("description"), F.lit(False))
    hours = readings.groupBy("city_id", bucket_start("hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.max(rainy.cast("int")).alias("rainy"),
        F.max("temperature").alias("high"), F.min("temperature").alias("low"))
    days = hours.groupBy("city_id", observation_date("hour").alias("day")).agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("hours"), F.sum("rainy").alias("rainy_hours"),
        F.max("high").alias("max_temp"), F.min("low").alias("min_temp"))
    return days.join(cities.select("city_id", "name", "country"), "city_id").select(
        "city_id", "name", "country", "day", "readings", "hours", "rainy_hours", "max_temp", "min_temp")


def write_nightly_report(weather: DataFrame, responses: DataFrame, cities: DataFrame, target: str,
                         quarantine: str) -> DataFrame:
    """Publish the daily report of all appended and all landed readings, and the rejected responses.

    Each run replaces the report and the quarantine table as a whole.
    """
    checkpoint_root(weather.sparkSession)
    kept = places.kept_cities(cities).checkpoint()
    landed = classify_weather(responses, READING_CLOCK)
    publish(landed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), quarantine)
    accepted = landed.where(F.col("reason").isNull()).select(*READING_COLUMNS, F.col("fetched_at").alias("loaded_at"))
    received = weather.select(*READING_COLUMNS, "loaded_at").unionByName(accepted)
    moved = places.under_kept_ids(received, kept)
    # An orphan's id is no kept id, so the join with the cities leaves it out.
    report = daily_city_report(trusted_readings(moved).select(TRUSTED_COLUMNS), cities)
    return publish(report, target)


def nightly_city_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One row per city and day from everything received, counted once whatever was sent twice."""
    folder = target or scratch_dir(spark, "nightly")
    return write_nightly_report(
        _weather(spark, tables_dir), read_weather_responses(spark, table_file(tables_dir, "weather_responses")),
        _cities(spark, tables_dir), f"{folder}/report", f"{folder}/quarantine")


# ------------------------------------------------------------------------- SQL

_CELSIUS = "CASE WHEN isnan(temperature) THEN NULL WHEN temperature > 200 THEN temperature - 273.15 ELSE temperature END"


def _trusted_sql(source: str) -> str:
    return (f"SELECT city_id, time, t AS temperature, description, loaded_at, copies FROM (SELECT *, "
            f"count(*) OVER (PARTITION BY city_id, time) AS copies, row_number() OVER (PARTITION BY city_id, time "
            f"ORDER BY t IS NULL, loaded_at DESC, t DESC, description DESC NULLS LAST) AS place "
            f"FROM (SELECT *, {_CELSIUS} AS t FROM {source})) WHERE place = 1 AND t IS NOT NULL")


CURATE_READINGS_SQL = _trusted_sql("weather")
_KNOWN = f"SELECT * FROM ({CURATE_READINGS_SQL}) WHERE city_id IN (SELECT city_id FROM cities)"
_KEPT = ("SELECT city_id, CASE WHEN name IS NULL OR latitude IS NULL OR longitude IS NULL THEN city_id "
         "ELSE min(city_id) OVER (PARTITION BY name, latitude, longitude, country) END AS kept_id FROM cities")
MERGE_DUPLICATE_CITIES_SQL = (
    f"SELECT k.city_id, k.kept_id, (SELECT count(*) FROM weather w WHERE w.city_id = k.city_id) AS readings FROM ({_KEPT}) k")
LATE_READINGS_DAILY_SQL = (
    "SELECT load_day, count(*) AS readings, count(*) FILTER (late > 3600) AS late_readings, max(late) AS max_lateness_s "
    "FROM (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, "
    "(epoch_us(loaded_at) - epoch_us(time)) / 1e6 + 3600 AS late FROM weather) GROUP BY load_day")
RAIN_SPELLS_SQL = (
    "SELECT city_id, min(time) AS start_time, max(time) AS end_time, count(*) AS readings FROM (SELECT *, "
    "sum(CASE WHEN rainy AND rained AND time - previous <= INTERVAL 3 HOUR THEN 0 ELSE 1 END) "
    "OVER (PARTITION BY city_id ORDER BY time) AS spell FROM (SELECT city_id, time, rainy, "
    "lag(time) OVER w AS previous, lag(rainy) OVER w AS rained FROM (SELECT *, "
    f"coalesce(contains(description, 'rain'), false) AS rainy FROM ({_KNOWN})) WINDOW w AS (PARTITION BY city_id ORDER BY time))) "
    "WHERE rainy GROUP BY city_id, spell")
_METRES = ("2 * 6371008.8 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) "
           "* cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)))")
COMPARE_WITH_NEIGHBOURS_SQL = (
    "WITH placed AS (SELECT * FROM cities WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180), "
    f"near AS (SELECT a, b FROM (SELECT a.city_id AS a, b.city_id AS b, {_METRES} AS metres FROM placed a, placed b) "
    "WHERE metres >= 1 QUALIFY row_number() OVER (PARTITION BY a ORDER BY round(metres, 6), b) <= 5), "
    f"hours AS (SELECT city_id, date_trunc('hour', time) AS h, avg(temperature) AS t FROM ({CURATE_READINGS_SQL}) GROUP BY ALL) "
    "SELECT city_id, count(*) AS hours, avg(gap) AS mean_gap, max(abs(gap)) AS largest_gap FROM ("
    "SELECT o.city_id, o.h, any_value(o.t) - avg(n.t) AS gap FROM hours o JOIN near ON near.a = o.city_id "
    "JOIN hours n ON n.city_id = near.b AND n.h = o.h GROUP BY ALL) GROUP BY ALL")
_EXTREMES = ("SELECT c.name, CAST(w.time AS DATE) AS day, count(*) AS n, max(t) AS high, min(t) AS low FROM "
             "(SELECT *, CASE WHEN NOT isnan(temperature) THEN temperature END AS t FROM weather) w "
             "JOIN cities c ON c.city_id = w.city_id {condition} GROUP BY ALL")
REVISED_DAILY_REPORTS_SQL = (
    "SELECT a.name, a.day, coalesce(p.n, 0) AS published_readings, a.n AS readings, p.high AS published_max_temp, "
    f"a.high AS max_temp, p.low AS published_min_temp, a.low AS min_temp FROM ({_EXTREMES.format(condition='')}) a LEFT JOIN ("
    + _EXTREMES.format(condition="WHERE timezone('UTC', w.loaded_at) < CAST(w.time AS DATE) + INTERVAL 1 DAY")
    + ") p ON a.name IS NOT DISTINCT FROM p.name AND a.day = p.day "
    "WHERE a.high IS DISTINCT FROM p.high OR a.low IS DISTINCT FROM p.low")


def _main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weatherlens.plans.derived")
    parser.add_argument("job", choices=["trusted", "nightly", "merge-cities"])
    parser.add_argument("--weather", required=True)
    parser.add_argument("--cities", help="city table (not needed for trusted)")
    parser.add_argument("--responses", help="landed responses, for nightly")
    parser.add_argument("--quarantine", help="table of rejected responses, for nightly")
    parser.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    needed = {"trusted": (), "merge-cities": ("cities",), "nightly": ("cities", "responses", "quarantine")}[args.job]
    for name in needed:
        if not getattr(args, name):
            parser.error(f"{args.job} needs --{name}")
    spark = build_session()
    if args.job == "trusted":
        write_trusted_readings(read_weather(spark, args.weather), args.out)
    elif args.job == "merge-cities":
        merge_cities(spark, args.weather, args.cities, args.out)
    else:
        write_nightly_report(read_weather(spark, args.weather), read_weather_responses(spark, args.responses),
                             read_cities(spark, args.cities), args.out, args.quarantine)


if __name__ == "__main__":
    _main()
