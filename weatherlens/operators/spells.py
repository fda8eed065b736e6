"""Spells of unbroken rain.

Spells are first formed within each city and date. Only those at the start or
the end of a date's readings can go on in the next one, at most two a date, so
joining them needs few rows of a city at once, however often it reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlens.functions.text import is_rainy
from weatherlens.functions.timefns import observation_date, seconds_between

#: Longest pause between two readings of one spell.
PAUSE_HOURS = 3


def rain_spells(readings: DataFrame) -> DataFrame:
    """``city_id, start_time, end_time, readings`` of each spell; ``readings`` holds one row per city and time."""
    pause = PAUSE_HOURS * 3600
    day = Window.partitionBy("city_id", "day").orderBy("time")
    rainy = F.coalesce(is_rainy("description"), F.lit(False))
    rows = readings.select("city_id", "time", observation_date("time").alias("day"), rainy.alias("rainy"))
    rows = rows.select("*", F.lag("time").over(day).alias("previous"), F.lag("rainy").over(day).alias("rained"),
                       F.lead("time").over(day).isNull().alias("closes"))
    goes_on = F.coalesce(F.col("rained") & (seconds_between("previous", "time") <= pause), F.lit(False))
    rows = rows.withColumn("spell", F.sum(F.when(F.col("rainy") & ~goes_on, 1).otherwise(0)).over(day))
    pieces = rows.where("rainy").groupBy("city_id", "day", "spell").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("readings"),
        F.max(F.col("previous").isNull()).alias("opens"), F.max("closes").alias("closes"))

    city = Window.partitionBy("city_id").orderBy("start_time")
    edge = pieces.where("opens or closes").withColumn(
        "joined", F.col("opens") & F.lag("closes").over(city)
        & (seconds_between(F.lag("end_time").over(city), F.col("start_time")) <= pause))
    edge = edge.withColumn("spell", F.sum(F.when(F.coalesce("joined", F.lit(False)), 0).otherwise(1)).over(city))
    across = edge.groupBy("city_id", "spell").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("readings").alias("readings"))
    columns = ["city_id", "start_time", "end_time", "readings"]
    return pieces.where("not (opens or closes)").select(columns).unionByName(across.select(columns))
