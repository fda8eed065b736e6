"""Data-quality checks on the appended readings.

Loads are appended without deduplication, so the same reading can arrive
twice, a reload can bring another temperature for the same city and time,
and readings can refer to cities the dimension does not have. These checks
find such rows without changing the table.

Each check aggregates first (map-side partial aggregation) and looks up the
city dimension only on the reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.functions.timefns import observation_date, seconds_between, utc_date_of_instant, utc_wall_time
from weatherlens.operators.joins import lookup_join


def duplicate_readings(weather: DataFrame) -> DataFrame:
    """Readings stored more than once: the reading and its number of copies.

    Copies are rows equal in ``city_id, time, temperature, description``;
    NULLs compare equal here, as in grouping.

    Descriptions can be long, so the wide shuffle carries only a 64-bit
    fingerprint of each row. Fingerprints seen more than once are few; only
    rows carrying them are grouped exactly, which also separates rows that
    merely share a fingerprint.
    """
    keys = ["city_id", "time", "temperature", "description"]
    fp = F.xxhash64(*[F.col(k) for k in keys]).alias("_fp")
    repeated = (weather.select(fp).groupBy("_fp").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("_fp"))
    candidates = lookup_join(weather.select(*keys, fp), repeated, "_fp")
    return (candidates.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def conflicting_readings(weather: DataFrame) -> DataFrame:
    """City and time pairs stored with more than one distinct temperature.

    Columns ``city_id, time, versions, min_temp, max_temp``; NULL
    temperatures are not a version. A first pass keeps only pairs whose
    lowest and highest temperatures differ; the distinct count runs on
    those few pairs only.
    """
    rows = weather.where(F.col("temperature").isNotNull()).select("city_id", "time", "temperature")
    ranges = (rows.groupBy("city_id", "time")
              .agg(F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))
              .where(F.col("min_temp") < F.col("max_temp")))
    keys = ["city_id", "time", "min_temp", "max_temp"]
    return (lookup_join(rows, ranges, ["city_id", "time"])
            .groupBy(*keys).agg(F.count_distinct("temperature").alias("versions"))
            .select("city_id", "time", "versions", "min_temp", "max_temp"))


def orphan_readings_daily(weather: DataFrame, cities: DataFrame) -> DataFrame:
    """Per calendar day, readings whose ``city_id`` has no city row.

    Columns ``day, orphan_readings, orphan_cities``. Readings are counted per
    city and day before the anti-join with the dimension, so the join sees
    one row per city and day.
    """
    per_city = (weather.select("city_id", observation_date("time").alias("day"))
                .groupBy("city_id", "day").agg(F.count(F.lit(1)).alias("c")))
    orphans = per_city.join(cities.select("city_id"), "city_id", "left_anti")
    return orphans.groupBy("day").agg(F.sum("c").alias("orphan_readings"),
                                      F.count(F.lit(1)).alias("orphan_cities"))


# Lowest and highest air temperatures ever measured on Earth, in degrees
# Celsius, widened a little: readings outside are not plausible Celsius
# values (for example Kelvin values appended by mistake).
PLAUSIBLE_CELSIUS = (-95.0, 60.0)


def implausible_readings(weather: DataFrame,
                         bounds: tuple[float, float] = PLAUSIBLE_CELSIUS) -> DataFrame:
    """Readings whose temperature lies outside the plausible Celsius range."""
    lo, hi = bounds
    t = F.col("temperature")
    return weather.where((t < F.lit(lo)) | (t > F.lit(hi))).select(
        "city_id", "time", "temperature", "description")


def cities_reporting_daily(weather: DataFrame) -> DataFrame:
    """Per calendar day: readings and distinct cities that reported.

    Distinct cities are counted from per-(day, city) partial counts, so a
    city with many readings adds one row per task to the shuffle, not one
    per reading.
    """
    per_city = (weather.select(observation_date("time").alias("day"), "city_id")
                .groupBy("day", "city_id").agg(F.count(F.lit(1)).alias("c")))
    return per_city.groupBy("day").agg(F.sum("c").alias("readings"),
                                       F.count("city_id").alias("cities"))


def late_readings_daily(weather: DataFrame, delay_hours: int = 1, clock_ahead_hours: int = 1) -> DataFrame:
    """Per UTC day of appending, all readings, those later than ``delay_hours``, and the longest delay.

    Reading times are on a clock ``clock_ahead_hours`` ahead of UTC. A reading's lateness runs from
    its measurement to the moment it was appended.
    """
    lateness = seconds_between("time", utc_wall_time("loaded_at")) + 3600 * clock_ahead_hours
    rows = weather.select(utc_date_of_instant("loaded_at").alias("load_day"), lateness.alias("late"))
    return rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("late") > 3600 * delay_hours, 1)).alias("late_readings"),
        F.max("late").alias("max_lateness_s"))
