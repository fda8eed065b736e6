"""Distributed service calls with an in-process stand-in for the services."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from weatherlens.plans.collect import collect_weather
from weatherlens.sources.fetch import HttpTransport
from weatherlens.sources.tables import read_weather, table_file


class FakeService:
    """Made-up service for the test: fails every 5th city, answers the rest."""

    def __call__(self, url):
        lat = float(url.split("lat=")[1].split("&")[0]) if "lat=" in url else 0.0
        if int(abs(lat) * 1000) % 5 == 0:
            raise TimeoutError("made-up timeout")
        return 200, '{"dt":1706184000,"main":{"temp":1.5},"weather":[{"description":"mist"}]}'


def test_http_transport_hides_its_key():
    # A made-up key for the test; nothing is sent (the address is unreachable).
    made_up_key = "not-a-real-key"
    t = HttpTransport(made_up_key, timeout=0.01)
    assert made_up_key not in repr(t)
    try:
        t("http://127.0.0.1:9/unreachable")
    except ConnectionError as err:
        assert made_up_key not in str(err)


def test_collect_weather_lands_then_appends(spark, sf001, workdir):
    out = collect_weather(spark, table_file(sf001, "cities"), os.path.join(workdir, "landing"),
                          os.path.join(workdir, "weather"), os.path.join(workdir, "q"),
                          FakeService(), "hourly-test", partitions=4)
    landed = spark.read.parquet(os.path.join(workdir, "landing"))
    quarantined = spark.read.parquet(os.path.join(workdir, "q")).count()
    assert out.count() + quarantined == landed.count() == 40
    assert read_weather(spark, os.path.join(workdir, "weather")).count() == out.count()


class FakeGeocoder:
    """Made-up geocoder for the test: one match per non-empty name."""

    def __call__(self, url):
        import json
        import urllib.parse
        q = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query)).get("q", "")
        if not q.strip():
            return 200, "[]"
        return 200, json.dumps([{"name": q.strip().title(), "lat": 1.5, "lon": 2.5, "country": "ZZ"}])


def test_collect_cities_lands_then_numbers(spark, sf001, workdir):
    from weatherlens.plans.collect import collect_cities
    from weatherlens.sources.tables import read_cities
    cities_table = os.path.join(workdir, "cities")
    spark.read.parquet(table_file(sf001, "cities")).selectExpr(
        "*", "'seed' AS load_batch").write.partitionBy("load_batch").parquet(cities_table)
    before = read_cities(spark, cities_table)
    top = before.agg(F.max("city_id")).first()[0]
    out = collect_cities(spark, table_file(sf001, "place_queries"), os.path.join(workdir, "landing"),
                         cities_table, os.path.join(workdir, "q"), FakeGeocoder(), "geocode-test",
                         partitions=4).collect()
    places = spark.read.parquet(table_file(sf001, "place_queries"))
    named = places.where(F.length(F.trim(F.col("query"))) > 0).count()
    assert len(out) == named
    assert min(r.city_id for r in out) > top and len({r.city_id for r in out}) == len(out)
    assert read_cities(spark, cities_table).count() == before.count() + named
