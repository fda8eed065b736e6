"""Row-level lookups and whole-table summaries of readings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.functions.periods import ALL_PERIODS, date_in_period, span_of, time_in_range
from weatherlens.functions.timefns import observation_date
from weatherlens.operators.joins import CITY_COLUMNS, chosen_cities_join, with_cities

READING_OUT = ["city_id", "time", "temperature", "description", "loaded_at"]


def readings_with_cities(weather: DataFrame, cities: DataFrame, how: str = "left") -> DataFrame:
    """Every reading with its city's name, coordinates and country.

    ``left`` keeps orphan readings with NULL city columns; ``inner`` drops them.
    """
    return with_cities(weather.select(*READING_OUT), cities, how).select(*READING_OUT, *CITY_COLUMNS)


def readings_for(weather: DataFrame, cities: DataFrame, column: str, value: str) -> DataFrame:
    """Readings of the cities whose ``column`` (name or country) equals ``value``.

    The filter runs on the dimension first; the few matching cities are
    counted, pushed into the readings scan as an ``IN`` filter and
    broadcast, so the readings are never shuffled (a salted join takes
    over if the match is unexpectedly large).
    Comparison is exact (case, blanks and Unicode form count); NULL never
    matches.
    """
    if column not in ("name", "country"):
        raise ValueError("column must be 'name' or 'country'")
    other = "country" if column == "name" else "name"
    chosen = cities.where(F.col(column) == F.lit(value)).select("city_id", other)
    return chosen_cities_join(weather, chosen).select(
        "city_id", other, "time", "temperature", "description")


def distinct_countries(cities: DataFrame) -> DataFrame:
    """Every country code of the dimension, NULL included once."""
    return cities.select("country").distinct()


def distinct_descriptions(weather: DataFrame) -> DataFrame:
    """Every description as stored, NULL included once."""
    return weather.select("description").distinct()


def first_measurement(weather: DataFrame) -> DataFrame:
    """One row: the earliest reading time (NULL for an empty table)."""
    return weather.agg(F.min("time").alias("first_time"))


def period_row_counts(weather: DataFrame, as_of: _dt.date,
                      periods: tuple[str, ...] = ALL_PERIODS) -> DataFrame:
    """Readings each named period selects, one row per period (0 when none).

    A single scan restricted to the union of the periods counts all of them
    at once with conditional counts.
    """
    lo, hi = span_of(periods, as_of)
    day = observation_date("time")
    scoped = weather.where(time_in_range(lo, hi)).select(day.alias("d"))
    counts = scoped.agg(*[F.count_if(date_in_period(F.col("d"), p, as_of)).alias(p) for p in periods])
    pairs = ", ".join(f"'{p}', `{p}`" for p in periods)
    return counts.selectExpr(f"stack({len(periods)}, {pairs}) AS (period, readings)").select(
        "period", F.col("readings").cast("long").alias("readings"))
