"""Temperatures of cities next to those of the nearest other cities.

Places are looked up in cubes through which the Earth's surface passes, so
neither the poles nor the date line need a rule of their own. The search starts
with cubes that hold few places each. A place whose nearest others may lie
outside the surrounding cubes is looked up again in cubes of twice the side.
A place that needs larger cubes has few others around it, so the number of
compared pairs grows with the number of cities and not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlens.functions.timefns import bucket_start
from weatherlens.operators.joins import lookup_join
from weatherlens.session import checkpoint_root

EARTH_RADIUS = 6_371_008.8
#: Rows closer than this, in metres, are one place.
SAME_PLACE = 1.0
NEIGHBOURS = 5
#: Places that a cube may hold at the start of the search.
CROWDED = 64
#: Halvings of the largest cube's side; the smallest cubes are about as wide as ``SAME_PLACE``.
HALVINGS = 23
#: Places that one task compares with those around them; each may meet some hundred others.
PLACES_IN_TASK = 1000


def distance(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance in metres, to the micrometre so that equal distances tie."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = (F.pow(F.sin((b - a) / 2), 2)
            + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2))
    return F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 6)


def _side(halvings: int | Column) -> Column:
    return F.lit(2 * EARTH_RADIUS) / F.pow(F.lit(2.0), F.lit(halvings) if isinstance(halvings, int) else halvings)


def _cube(side: Column, *steps: str) -> list[Column]:
    """Numbers of the cube that a place lies in, or of one some steps away."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    steps = [F.col(s) for s in steps] or [F.lit(0)] * 3
    return [(F.floor(EARTH_RADIUS * p / side) + s).alias(n) for p, s, n in zip(places, steps, ("i", "j", "k"))]


def _first_halvings(places: DataFrame) -> int:
    """Halvings of the largest cubes of which none is crowded."""
    levels = places.select("*", F.explode(F.sequence(F.lit(0), F.lit(HALVINGS))).alias("halvings"))
    cubes = levels.groupBy("halvings", *_cube(_side(F.col("halvings")))).count()
    fullest = cubes.groupBy("halvings").agg(F.max("count").alias("most")).collect()  # one row for each halving
    return min((r["halvings"] for r in fullest if r["most"] <= CROWDED), default=HALVINGS)


def _spread(places: DataFrame) -> DataFrame:
    """``places`` dealt to as many tasks as their number calls for, however few files hold them."""
    return places.repartition(1 + places.count() // PLACES_IN_TASK, "place")


def nearest_cities(cities: DataFrame, wanted: int = NEIGHBOURS) -> DataFrame:
    """``city_id`` and ``neighbour_id`` of the ``wanted`` nearest others of each city.

    Cities without valid coordinates take no part. Equal distances go to the smaller id.
    """
    checkpoint_root(cities.sparkSession)
    valid = cities.where("latitude between -90 and 90 and longitude between -180 and 180").select(
        "city_id", "latitude", "longitude")
    spot = Window.partitionBy("latitude", "longitude")
    # Cities on one spot have the same neighbours, and only the first few of them can be anyone's.
    first = valid.withColumn("nth", F.row_number().over(spot.orderBy("city_id"))).where(F.col("nth") <= wanted).checkpoint()
    others = first.select(F.col("city_id").alias("neighbour_id"), "latitude", "longitude")
    asking = first.where("nth = 1").select(F.col("city_id").alias("place"), "latitude", "longitude")
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    nearest = Window.partitionBy("place").orderBy("metres", "neighbour_id")
    found = None
    for halvings in range(_first_halvings(others), -1, -1):
        around = _spread(asking).select("*", F.explode(steps).alias("a")).select("*", F.explode(steps).alias("b")).select(
            "*", F.explode(steps).alias("c"))
        around = around.select("place", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                               *_cube(_side(halvings), "a", "b", "c"))
        pairs = around.join(others.select("*", *_cube(_side(halvings))), ["i", "j", "k"]).select(
            "place", "neighbour_id", distance("lat", "lon", "latitude", "longitude").alias("metres"))
        near = (pairs.where(F.col("metres") >= SAME_PLACE).withColumn("nth", F.row_number().over(nearest))
                .where(F.col("nth") <= wanted).groupBy("place")
                .agg(F.collect_list("neighbour_id").alias("near"), F.max("metres").alias("farthest")))
        tried = asking.join(near, "place", "left").checkpoint()
        # Whatever lies within one side of a place is in the cubes around it.
        certain = F.coalesce((F.size("near") == wanted) & (F.col("farthest") <= _side(halvings)), F.lit(False))
        done = tried.where(certain | F.lit(halvings == 0))
        found = done if found is None else found.unionByName(done)
        asking = tried.where(~certain).select("place", "latitude", "longitude")
        if asking.isEmpty():
            break
    spots = valid.withColumn("place", F.min("city_id").over(spot)).select("city_id", "place")
    return spots.join(found.select("place", F.explode("near").alias("neighbour_id")), "place").drop("place")


def neighbour_gaps(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """How far each city's hourly temperatures lie from the mean of its neighbours'.

    ``readings`` holds one row per city and time. Readings are reduced to hourly means
    first; each mean then goes to the city itself and to those that it is a neighbour of.
    """
    hours = readings.groupBy("city_id", bucket_start("hour").alias("hour")).agg(F.avg("temperature").alias("temperature"))
    near = nearest_cities(cities)
    receivers = near.select(F.col("neighbour_id").alias("city_id"), F.col("city_id").alias("receiver")).unionByName(
        near.select("city_id", F.col("city_id").alias("receiver")).distinct())
    own = F.col("city_id") == F.col("receiver")
    gaps = lookup_join(hours, receivers, "city_id").groupBy("receiver", "hour").agg(
        (F.max(F.when(own, F.col("temperature"))) - F.avg(F.when(~own, F.col("temperature")))).alias("gap"))
    return gaps.where("gap is not null").groupBy(F.col("receiver").alias("city_id")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("gap").alias("mean_gap"), F.max(F.abs("gap")).alias("largest_gap"))
