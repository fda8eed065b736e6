"""Rainy-reading counts per city name.

Counts are of rows, not hours: every rainy reading counts, including
duplicates and several readings in one hour. Dry cities are absent. Counts
are taken per ``city_id`` before the city lookup (map-side partial counts),
then summed per name, so namesakes merge.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.functions.periods import filter_period
from weatherlens.functions.text import is_rainy
from weatherlens.functions.timefns import observation_date


def _count_by_name(counts: DataFrame, cities: DataFrame, keys: list[str]) -> DataFrame:
    joined = counts.join(cities.select("city_id", "name"), "city_id")
    return joined.groupBy("name", *keys).agg(F.sum("c").alias("rainy_hours"))


def rainy_hours(weather: DataFrame, cities: DataFrame, period: str, as_of: _dt.date) -> DataFrame:
    """Rainy readings per name in a period (``yesterday``, ``last_week``, ...)."""
    rows = filter_period(weather, period, as_of).where(is_rainy("description"))
    counts = rows.groupBy("city_id").agg(F.count(F.lit(1)).alias("c"))
    return _count_by_name(counts, cities, []).select("name", "rainy_hours")


def rainy_hours_daily(weather: DataFrame, cities: DataFrame) -> DataFrame:
    """Rainy readings per name and calendar day over the whole history."""
    rows = weather.where(is_rainy("description")).select(
        "city_id", observation_date("time").alias("day"))
    counts = rows.groupBy("city_id", "day").agg(F.count(F.lit(1)).alias("c"))
    return _count_by_name(counts, cities, ["day"]).select("name", "day", "rainy_hours")
