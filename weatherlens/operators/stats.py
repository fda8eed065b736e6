"""Temperature statistics per city name or country.

Plan shape
----------
Readings are aggregated per ``city_id`` (and day or week where the report
needs it) *before* the city lookup. The partial aggregate runs map-side, so
a city holding a large share of all readings never concentrates raw rows
in one task, and the join with the city dimension sees one row per city
and day instead of one per reading. The per-city partials are then merged
per name or country:

* ``max``/``min``/counts merge directly;
* the sample variance merges exactly from per-part ``(n, mean, M2)``:
  ``M2 = sum(M2_i) + sum(n_i * mean_i^2) - (sum(n_i * mean_i))^2 / N``.
  Within-part moments come from Spark's numerically stable central-moment
  aggregate; the between-part term is exactly zero when a group has one
  part or all its parts share one mean.

Semantics: readings whose ``city_id`` has no city row drop out; every row
counts (duplicates included); namesakes merge because grouping is by the
name as stored; NULL temperatures count toward ``readings`` only; the
standard deviation is the sample form (NULL below two values).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlens.functions.periods import (
    STATS_PERIODS, filter_dates, filter_period, period_bounds, period_tags, span_of, today_in,
)
from weatherlens.functions.timefns import observation_date, week_start
from weatherlens.operators.joins import chosen_cities_join

STAT_COLUMNS = ["max_temp", "min_temp", "stddev_temp"]


def temperature_partials(readings: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Per-key partial moments: readings, n, max, min, mean, M2."""
    t = F.col("temperature")
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(t).alias("n"),
        F.max(t).alias("max_t"),
        F.min(t).alias("min_t"),
        F.avg(t).alias("mean"),
        (F.var_pop(t) * F.count(t)).alias("m2"),
    )


MOMENT_COLUMNS = ["readings", "n", "max_t", "min_t", "mean", "m2"]


def combine_moments(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial moments per key into one set of partial moments.

    Output columns are the keys plus ``readings, n, max_t, min_t, mean,
    m2``, so the result can be merged again later (for instance with the
    next micro-batch of a stream).
    """
    n = F.col("n")
    mean = F.coalesce(F.col("mean"), F.lit(0.0))
    merged = partials.groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        F.sum(n).alias("n"),
        F.max("max_t").alias("max_t"),
        F.min("min_t").alias("min_t"),
        F.sum(n * mean).alias("_s1"),
        F.sum(n * mean * mean).alias("_s2"),
        F.sum(F.coalesce(F.col("m2"), F.lit(0.0))).alias("_w"),
        F.count(F.when(n > 0, True)).alias("_parts"),
        F.min(F.when(n > 0, F.col("mean"))).alias("_lo"),
        F.max(F.when(n > 0, F.col("mean"))).alias("_hi"),
    )
    total = F.col("n")
    group_mean = F.when(total > 0, F.col("_s1") / total)
    # One part, or parts that all share one mean: no spread between parts.
    same = (F.col("_parts") <= 1) | (F.col("_lo") == F.col("_hi"))
    equal = (F.col("max_t") == F.col("min_t")) & ~F.isnan("max_t")
    between = F.when(same, F.lit(0.0)).otherwise(
        F.greatest(F.col("_s2") - F.col("_s1") * F.col("_s1") / total, F.lit(0.0)))
    return merged.select(*keys, "readings", "n", "max_t", "min_t",
                         group_mean.alias("mean"),
                         F.when(equal, F.lit(0.0))
                         .when(total > 0, F.col("_w") + between).alias("m2"))


def finish_moments(moments: DataFrame) -> DataFrame:
    """Add ``max_temp, min_temp, stddev_temp`` (sample form) to merged moments."""
    total = F.col("n")
    stddev = F.when(total >= 2, F.sqrt(F.greatest(F.col("m2") / (total - 1), F.lit(0.0))))
    return (moments.withColumn("max_temp", F.col("max_t"))
            .withColumn("min_temp", F.col("min_t"))
            .withColumn("stddev_temp", stddev))


def merge_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial moments per key into max, min and sample stddev."""
    return finish_moments(combine_moments(partials, keys))


def _dimension(cities: DataFrame, key: str) -> DataFrame:
    dim = cities.select("city_id", key)
    if key == "country":
        dim = dim.where(F.col("country").isNotNull())
    return dim


def _check_key(key: str) -> None:
    if key not in ("name", "country"):
        raise ValueError("statistics are grouped by 'name' or 'country'")


def period_stats(weather: DataFrame, cities: DataFrame, key: str, period: str,
                 as_of: _dt.date, value: str | None = None) -> DataFrame:
    """Max, min and sample stddev per ``key`` for one named period.

    ``value`` restricts the result to one name or country, compared exactly.
    An unknown period raises ``ValueError``.
    """
    _check_key(key)
    period_bounds(period, as_of)
    dim = _dimension(cities, key)
    rows = filter_period(weather, period, as_of).select("city_id", "temperature")
    if value is not None:
        # One name or country: select its readings before aggregating.
        chosen = chosen_cities_join(rows, dim.where(F.col(key) == F.lit(value)))
        merged = merge_partials(temperature_partials(chosen, ["city_id", key]), [key])
        return merged.select(key, *STAT_COLUMNS)
    partials = temperature_partials(rows, ["city_id"])
    merged = merge_partials(partials.join(dim, "city_id"), [key])
    return merged.select(key, *STAT_COLUMNS)


def city_stats(weather: DataFrame, cities: DataFrame, period: str = "today",
               as_of: _dt.date | None = None, name: str | None = None) -> DataFrame:
    """Per-city-name statistics for a period (default today, UTC date)."""
    return period_stats(weather, cities, "name", period, as_of or today_in(), name)


def country_stats(weather: DataFrame, cities: DataFrame, period: str = "today",
                  as_of: _dt.date | None = None, country: str | None = None) -> DataFrame:
    """Per-country statistics, pooled over each country's cities."""
    return period_stats(weather, cities, "country", period, as_of or today_in(), country)


def all_period_stats(weather: DataFrame, cities: DataFrame, key: str, as_of: _dt.date,
                     periods: tuple[str, ...] = STATS_PERIODS) -> DataFrame:
    """Statistics for several periods in one pass, tagged with ``period``.

    One scan covers the union of the periods' dates; readings are reduced
    to per-city-and-day partials, joined to the dimension once, and each
    day's partial is counted toward every period containing that day.
    """
    _check_key(key)
    lo, hi = span_of(periods, as_of)
    rows = filter_dates(weather, lo, hi).select(
        "city_id", observation_date("time").alias("day"), "temperature")
    partials = temperature_partials(rows, ["city_id", "day"])
    joined = partials.join(_dimension(cities, key), "city_id")
    tagged = joined.withColumn("period", F.explode(period_tags(F.col("day"), periods, as_of)))
    merged = merge_partials(tagged, ["period", key])
    return merged.select("period", key, *STAT_COLUMNS)


def calendar_stats(weather: DataFrame, cities: DataFrame, key: str, grain: str = "day") -> DataFrame:
    """Statistics per ``key`` and calendar day or Monday-based week, whole history."""
    _check_key(key)
    day = observation_date("time")
    if grain == "day":
        unit, label = day, "day"
    elif grain == "week":
        unit, label = week_start(day), "week"
    else:
        raise ValueError("grain must be 'day' or 'week'")
    rows = weather.select("city_id", unit.alias(label), "temperature")
    partials = temperature_partials(rows, ["city_id", label])
    merged = merge_partials(partials.join(_dimension(cities, key), "city_id"), [key, label])
    return merged.select(key, label, "readings", *STAT_COLUMNS)
