"""Temperature forecasts from each city's own daily rhythm.

For each city, a level and a daily wave are fitted to the readings of four
weeks by least squares; a reading's weight halves with every week of age. The
sums that the fit needs are nine numbers for each city, gathered in one
aggregate, and the three equations are solved in closed form.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlens.functions.timefns import ntz_literal, observation_date

FIT_DAYS, HALF_LIFE_DAYS, ACTIVE_DAYS = 28, 7, 7
#: Keeps the wave flat for cities with few readings.
DAMPING = 1.0
#: Celsius limits of a reading's effect on the fit.
LIMITS = (-100.0, 100.0)


def _wave(hour: Column) -> tuple[Column, Column]:
    angle = hour * (2 * math.pi / 24)
    return F.cos(angle), F.sin(angle)


def _determinant(columns: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = columns
    return a * (e * i - f * h) - d * (b * i - c * h) + g * (b * f - c * e)


def next_day(readings: DataFrame, as_of: _dt.date) -> DataFrame:
    """Forecasts for each hour after ``as_of`` of every city with a reading in the last seven days.

    ``readings`` holds one row per city and time; those after ``as_of`` are never read. The sums are
    of decimals, so equal input gives equal forecasts in whatever order it is added up.
    """
    end = as_of + _dt.timedelta(days=1)
    rows = readings.where((F.col("time") >= ntz_literal(end - _dt.timedelta(days=FIT_DAYS))) & (F.col("time") < ntz_literal(end)))
    age = F.datediff(F.lit(end), observation_date("time"))
    weight = F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)
    low, high = map(F.lit, LIMITS)
    value = F.greatest(low, F.least(high, F.col("temperature")))
    c, s = _wave(F.hour("time"))
    terms = {"w": F.lit(1.0), "c": c, "s": s, "cc": c * c, "cs": c * s, "ss": s * s, "y": value, "cy": c * value, "sy": s * value}
    sums = rows.groupBy("city_id").agg(
        F.min(age).alias("age"), *[F.sum((weight * t).cast("decimal(18,9)")).cast("double").alias(k) for k, t in terms.items()])
    w, c, s, y, cy, sy = map(F.col, ("w", "c", "s", "y", "cy", "sy"))
    equations = [[w, c, s], [c, F.col("cc") + DAMPING, F.col("cs")], [s, F.col("cs"), F.col("ss") + DAMPING]]
    whole, right = _determinant(equations), [y, cy, sy]
    level, cosine, sine = (_determinant([right if j == k else e for j, e in enumerate(equations)]) / whole for k in range(3))
    fitted = sums.where(F.col("age") <= ACTIVE_DAYS).select("city_id", level.alias("level"), cosine.alias("cosine"), sine.alias("sine"))
    hours = fitted.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    c, s = _wave(F.col("h"))
    return hours.select("city_id", F.timestamp_add("HOUR", "h", ntz_literal(end)).alias("hour"),
                        (F.col("level") + F.col("cosine") * c + F.col("sine") * s).alias("temperature"))
