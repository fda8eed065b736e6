"""Hottest and coldest readings per hour, day or week.

For every time bucket the extreme temperature ``M`` is taken over *all*
readings (orphans included); the answer is every reading equal to ``M``,
with its city's name. Ties give one row per tied reading, a bucket whose
extreme readings are all orphans gives no row, and buckets holding only
NULL temperatures give nothing.

Plan shape
----------
1. ``groupBy(bucket).agg(max|min)`` with map-side partial aggregation; its
   output has one row per bucket, bounded by the time span, not the data.
2. That small table is materialised and, after a row-count check,
   broadcast; the second scan of the readings probes it with a hash join
   on ``(bucket, temperature)``, so the readings are never shuffled or
   sorted. Only tied readings survive.
3. The tied readings are joined to the city dimension (broadcast after a
   row count, or a salted join for a large dimension).

A ranking window (``rank() == 1`` per bucket) gives the same rows but
sorts every reading; the aggregate-and-probe plan keeps the hot path in
hash aggregation and a broadcast probe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.functions.timefns import bucket_start
from weatherlens.operators.joins import bounded_broadcast, with_cities

KINDS = {"max": F.max, "min": F.min}


def _fn(kind: str):
    try:
        return KINDS[kind]
    except KeyError:
        raise ValueError("kind must be 'max' or 'min'") from None


def bucket_extreme(weather: DataFrame, grain: str, kind: str = "max") -> DataFrame:
    """One row per bucket with at least one reading: ``bucket, <kind>_temp``.

    The value is NULL for a bucket whose temperatures are all NULL.
    """
    fn = _fn(kind)
    return (weather.select(bucket_start(grain).alias("bucket"), "temperature")
            .groupBy("bucket").agg(fn("temperature").alias(f"{kind}_temp")))


def extreme_readings(weather: DataFrame, grain: str, kind: str = "max") -> DataFrame:
    """Every reading equal to its bucket's extreme: bucket, city_id, time, temperature."""
    fn = _fn(kind)
    readings = (weather.where(F.col("temperature").isNotNull())
                .select(bucket_start(grain).alias("bucket"), "city_id", "time", "temperature"))
    extremes = readings.groupBy("bucket").agg(fn("temperature").alias("temperature"))
    probe = bounded_broadcast(extremes)
    return readings.join(probe, ["bucket", "temperature"]).select(
        "bucket", "city_id", "time", "temperature")


def extreme_cities(weather: DataFrame, cities: DataFrame, grain: str, kind: str = "max",
                   ordered: bool = False) -> DataFrame:
    """Hottest (``max``) or coldest (``min``) cities of every bucket.

    Columns ``bucket, temperature, name``. With ``ordered=True`` the rows are
    sorted by bucket, then name (binary order), then temperature.
    """
    tied = extreme_readings(weather, grain, kind)
    named = with_cities(tied, cities, "inner", columns=["name"]).select(
        "bucket", "temperature", "name")
    if ordered:
        named = named.orderBy("bucket", "name", "temperature")
    return named


def hottest_cities(weather: DataFrame, cities: DataFrame, grain: str, ordered: bool = False) -> DataFrame:
    return extreme_cities(weather, cities, grain, "max", ordered)


def coldest_cities(weather: DataFrame, cities: DataFrame, grain: str, ordered: bool = False) -> DataFrame:
    return extreme_cities(weather, cities, grain, "min", ordered)


def extreme_day_counts(weather: DataFrame, cities: DataFrame, kind: str = "max") -> DataFrame:
    """Per name, the number of distinct days it was among the day's extreme cities."""
    daily = extreme_cities(weather, cities, "day", kind)
    return (daily.select("name", "bucket").distinct()
            .groupBy("name").agg(F.count(F.lit(1)).alias("days")))
