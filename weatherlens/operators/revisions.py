"""Daily reports that readings appended after publication have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.functions.timefns import observation_date


def revised_daily_reports(weather: DataFrame, cities: DataFrame) -> DataFrame:
    """Names and days whose highest or lowest temperature differs from the published one.

    The report of a day is published at midnight UTC after it. Both reports come from one pass:
    a reading counts for the published one if it was appended before that moment.
    """
    published = F.unix_micros("loaded_at") < (F.unix_date("day").cast("long") + 1) * 86_400_000_000
    known = F.when(~F.isnan("temperature"), F.col("temperature"))
    rows = weather.select("city_id", observation_date("time").alias("day"), known.alias("t"), "loaded_at")
    per_city = rows.groupBy("city_id", "day").agg(
        F.count(F.when(published, 1)).alias("published_readings"), F.count(F.lit(1)).alias("readings"),
        F.max(F.when(published, F.col("t"))).alias("published_max_temp"), F.max("t").alias("max_temp"),
        F.min(F.when(published, F.col("t"))).alias("published_min_temp"), F.min("t").alias("min_temp"))
    sums, highest, lowest = (["published_" + c, c] for c in ("readings", "max_temp", "min_temp"))
    reports = per_city.join(cities.select("city_id", "name"), "city_id").groupBy("name", "day").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in highest], *[F.min(c).alias(c) for c in lowest])
    same = F.col("published_max_temp").eqNullSafe(F.col("max_temp")) & F.col("published_min_temp").eqNullSafe(F.col("min_temp"))
    return reports.where(~same)
