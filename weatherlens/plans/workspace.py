"""One object for the everyday questions about the weather tables.

``WeatherTables`` binds the readings and the city dimension once and
answers the usual questions as lazy DataFrames, with the call shapes a
user of a function-per-question module expects::

    wt = WeatherTables.from_paths(spark, "/shared/weather", "/shared/cities")
    wt.stats_for_city("Norvik", "last_7_days").show()
    hourly, daily, weekly = wt.hottest_cities()
    yesterday, last_week = wt.rainy_hours()

Every method covers all cities at once when no name or country is given;
nothing is collected to the driver. ``as_of`` defaults to today in ``tz``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weatherlens.functions.periods import today_in
from weatherlens.operators import extremes, rain, readings, stats
from weatherlens.sources.tables import read_cities, read_weather


@dataclass(frozen=True)
class WeatherTables:
    weather: DataFrame
    cities: DataFrame
    tz: str = "UTC"

    @classmethod
    def from_paths(cls, spark: SparkSession, weather_path: str, cities_path: str,
                   tz: str = "UTC") -> "WeatherTables":
        return cls(read_weather(spark, weather_path), read_cities(spark, cities_path), tz)

    def _as_of(self, as_of: _dt.date | None) -> _dt.date:
        return as_of or today_in(self.tz)

    def cities_table(self) -> DataFrame:
        """Every city: ``city_id, name, latitude, longitude, country``."""
        return self.cities

    def stats_for_city(self, name: str | None = None, period: str = "today",
                       as_of: _dt.date | None = None) -> DataFrame:
        """``name, max_temp, min_temp, stddev_temp`` for one name (or all)."""
        return stats.city_stats(self.weather, self.cities, period, self._as_of(as_of), name)

    def stats_for_country(self, country: str | None = None, period: str = "today",
                          as_of: _dt.date | None = None) -> DataFrame:
        """``country, max_temp, min_temp, stddev_temp`` for one country (or all)."""
        return stats.country_stats(self.weather, self.cities, period, self._as_of(as_of), country)

    def countries(self) -> DataFrame:
        return readings.distinct_countries(self.cities)

    def descriptions(self) -> DataFrame:
        return readings.distinct_descriptions(self.weather)

    def first_measurement(self) -> DataFrame:
        return readings.first_measurement(self.weather)

    def hottest_cities(self, ordered: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Hourly, daily and weekly hottest cities: ``bucket, temperature, name``."""
        return tuple(extremes.hottest_cities(self.weather, self.cities, g, ordered)
                     for g in ("hour", "day", "week"))

    def coldest_cities(self, ordered: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Hourly, daily and weekly coldest cities: ``bucket, temperature, name``."""
        return tuple(extremes.coldest_cities(self.weather, self.cities, g, ordered)
                     for g in ("hour", "day", "week"))

    def rainy_hours(self, as_of: _dt.date | None = None) -> tuple[DataFrame, DataFrame]:
        """Rainy readings per city name for yesterday and for last week."""
        day = self._as_of(as_of)
        return (rain.rainy_hours(self.weather, self.cities, "yesterday", day),
                rain.rainy_hours(self.weather, self.cities, "last_week", day))
