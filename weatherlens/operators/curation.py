"""One trusted reading for each city and measurement time.

The weather table is append-only: a load can arrive twice, a reload can bring
a corrected value, and some values are in Kelvin. Of all rows with one city
and time, the row appended last counts. Rows without a temperature never count.
Rows appended at the same moment are told apart by their higher temperature,
then by the description that sorts last, so the order of rows has no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Temperatures above this are in Kelvin; the air on Earth is never that warm in Celsius.
KELVIN_ABOVE = 200
ZERO_CELSIUS = 273.15

TRUSTED_COLUMNS = ["city_id", "time", "temperature", "description", "loaded_at"]


def celsius(temperature: str | Column = "temperature") -> Column:
    """A temperature in Celsius; NaN and NULL give NULL."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return F.when(t > KELVIN_ABOVE, F.when(~F.isnan(t), t - ZERO_CELSIUS)).otherwise(t)


def ranked_reading(*first: str) -> Column:
    """A value that is largest for the row to trust; NULL without a temperature.

    Its maximum over any rows, or over the maxima of parts of them, is the trusted reading.
    Columns named in ``first`` count before all others.
    """
    t = celsius()
    return F.when(t.isNotNull(), F.struct(*first, "loaded_at", t.alias("temperature"), "description"))


def trusted_readings(weather: DataFrame) -> DataFrame:
    """The trusted reading of each city and time, with its number of stored ``copies``.

    A plain aggregate: rows of one city and time are reduced before they move, so a reading
    that was loaded a million times reaches its task as a few rows.
    """
    best = weather.groupBy("city_id", "time").agg(F.max(ranked_reading()).alias("best"), F.count(F.lit(1)).alias("copies"))
    return best.where(F.col("best").isNotNull()).select(
        "city_id", "time", "best.temperature", "best.description", "best.loaded_at", "copies")
