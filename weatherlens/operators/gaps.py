"""Hours that a city's feed missed, and estimates for them.

Readings are first reduced to each hour's earliest and latest one. What then
meets in one task is a city's hours, a number that years bound and not the size
of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlens.functions.timefns import bucket_start, seconds_between


def missed_hours(readings: DataFrame) -> DataFrame:
    """One estimate for each hour without a reading between a city's first and last reading.

    ``readings`` holds one row per city and time. The temperature lies on the straight line
    between the readings before and after the gap; the description is that of the reading before.
    ``gap_hours`` is the length of the gap.
    """
    reading = F.struct("time", "temperature", "description")
    hours = readings.groupBy("city_id", bucket_start("hour").alias("hour")).agg(
        F.min(reading).alias("first"), F.max(reading).alias("last"))
    following = Window.partitionBy("city_id").orderBy("hour")
    pairs = hours.select("city_id", "hour", F.col("last").alias("before"), F.lead("first").over(following).alias("after"),
                         F.lead("hour").over(following).alias("next_hour"))
    missed = (seconds_between("hour", "next_hour") / 3600 - 1).cast("long")
    gaps = pairs.withColumn("gap_hours", missed).where("gap_hours > 0")
    step = F.explode(F.sequence(F.lit(1), F.col("gap_hours").cast("int"))).alias("step")
    rows = gaps.select("*", step).withColumn("time", F.timestamp_add("HOUR", "step", "hour"))
    share = seconds_between("before.time", "time") / seconds_between("before.time", "after.time")
    slope = F.col("after.temperature") - F.col("before.temperature")
    return rows.select("city_id", "time", (F.col("before.temperature") + slope * share).alias("temperature"),
                       F.col("before.description").alias("description"), "gap_hours")
