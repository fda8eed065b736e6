"""The nearest cities, against a comparison of all pairs on tables built for the test."""

from __future__ import annotations

import math
import random

from weatherlens.operators import neighbours

CITIES = "city_id long, name string, latitude double, longitude double, country string"


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * neighbours.EARTH_RADIUS * math.asin(min(1, math.sqrt(h))), 6)


def found(spark, spots):
    rows = [(k, "A", lat, lon, None) for k, (lat, lon) in spots.items()]
    pairs = neighbours.nearest_cities(spark.createDataFrame(rows, CITIES)).collect()
    assert len(pairs) == len(set(pairs))
    return {k: {p.neighbour_id for p in pairs if p.city_id == k} for k in spots}


def expected(spots):
    out = {}
    for k, spot in spots.items():
        near = sorted((metres(spot, other), n) for n, other in spots.items() if metres(spot, other) >= 1)
        out[k] = {n for _, n in near[:5]}
    return out


def test_crowds_lone_places_poles_and_the_date_line(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWDED", 8)  # more rounds with fewer cities
    rng = random.Random(5)
    spots = [(rng.uniform(48, 48.05), rng.uniform(2, 2.05)) for _ in range(120)]
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    spots += [(89.9, k * 60.0 - 170) for k in range(6)] + [(10.0, 179.99), (10.0, -179.99), (10.0, 180.0), (10.0, -180.0)]
    spots += [(50.0, 10.0)] * 9 + [(50.000001, 10.0), (0.0, 0.0), (-0.0, 0.0)]
    ids = rng.sample(range(1000), len(spots))
    table = dict(zip(ids, spots))
    assert found(spark, table) == expected(table)


def test_few_cities_and_coordinates_that_are_none(spark):
    assert found(spark, {1: (0.0, 0.0), 2: (0.0, 180.0), 3: (0.0, 0.0)}) == {1: {2}, 2: {1, 3}, 3: {2}}
    odd = {1: (0.0, 0.0), 2: (None, 0.0), 3: (91.0, 0.0), 4: (float("nan"), 1.0), 5: (1.0, -181.0)}
    assert found(spark, odd) == {k: set() for k in odd}
    assert found(spark, {1: (0.0, 0.0)}) == {1: set()}
    assert neighbours.nearest_cities(spark.createDataFrame([], CITIES)).isEmpty()


def test_many_places_are_compared_in_many_tasks(spark):
    places = spark.range(5_500).withColumnRenamed("id", "place").coalesce(1)
    spread = neighbours._spread(places)
    assert spread.rdd.getNumPartitions() == 6
    assert spread.count() == 5_500
