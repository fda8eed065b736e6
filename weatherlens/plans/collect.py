"""Collect from the services end to end: request, land, parse, append.

``collect_weather``  every city -> one current-weather request -> landed
                     responses (under ``load_id``) -> readings appended to
                     the weather table, rejects quarantined.
``collect_cities``   place names -> one geocoding request each -> landed
                     responses -> new city rows appended to the dimension.

Responses are written to the landing table once and read back before
parsing: a lazy plan would call the services again on every action or
task retry. A load that has landed is not requested again: running it once
more goes on from its stored responses.

Entry point (the access key is read from the environment variable whose
name is passed, never from a column or argument value)::

    python -m weatherlens.plans.collect weather --cities C --landing L \
        --weather W --quarantine Q --key-env WEATHER_API_KEY [--load-id ...]
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.plans.ingest import hourly_load_id, ingest_batch, load_cities
from weatherlens.plans.feeds import GEOCODE_ENDPOINT, WEATHER_ENDPOINT
from weatherlens.session import build_session
from weatherlens.sources.fetch import (
    HttpTransport, Transport, fetch_observations, geocode_places, with_response_ids,
)
from weatherlens.sources.fs import path_exists
from weatherlens.sources.tables import (
    GEOCODE_RESPONSES_SCHEMA, WEATHER_RESPONSES_SCHEMA, conform, read_cities,
    read_geocode_responses, read_place_queries, read_weather_responses, write_partitioned,
)


def _next_id(spark: SparkSession, landing_path: str) -> int:
    if not path_exists(spark, landing_path):
        return 0
    return spark.read.parquet(landing_path).agg(F.max("response_id")).first()[0] or 0


def _land(fetched: DataFrame, landing_path: str, load_id: str, schema) -> None:
    """Call the service and store its responses, unless this load has landed before."""
    spark = fetched.sparkSession
    if path_exists(spark, f"{landing_path.rstrip('/')}/load_id={load_id}"):
        return
    rows = conform(with_response_ids(fetched, _next_id(spark, landing_path)), schema)
    write_partitioned(rows.withColumn("load_id", F.lit(load_id)), landing_path, ["load_id"])


def require_variable(spark: SparkSession, name: str, tasks: int) -> None:
    """Stop with a clear error if an executor lacks an environment variable."""
    def look(batches):
        for batch in batches:
            yield batch.assign(id=int(name in os.environ))

    found = spark.range(0, tasks, 1, tasks).mapInPandas(look, "id long")
    if found.agg(F.min("id")).first()[0] == 0:
        raise ValueError(f"the environment variable {name} is not set on every executor")


def collect_weather(spark: SparkSession, cities_table: str, landing_path: str,
                    weather_table: str, quarantine_path: str, transport: Transport,
                    load_id: str, endpoint: str = WEATHER_ENDPOINT, partitions: int = 8,
                    concurrency: int = 1, min_interval: float = 0.0, tz: str = "UTC") -> DataFrame:
    cities = read_cities(spark, cities_table)
    landed = fetch_observations(cities, transport, endpoint, partitions, concurrency, min_interval)
    _land(landed, landing_path, load_id, WEATHER_RESPONSES_SCHEMA)
    responses = read_weather_responses(spark, landing_path, load_id)
    return ingest_batch(responses, weather_table, quarantine_path, load_id, tz)


def collect_cities(spark: SparkSession, places_table: str, landing_path: str,
                   cities_table: str, quarantine_path: str, transport: Transport,
                   batch_id: str, endpoint: str = GEOCODE_ENDPOINT, partitions: int = 8,
                   concurrency: int = 1, min_interval: float = 0.0) -> DataFrame:
    places = read_place_queries(spark, places_table)
    landed = geocode_places(places, transport, endpoint, partitions, concurrency, min_interval)
    _land(landed, landing_path, batch_id, GEOCODE_RESPONSES_SCHEMA)
    responses = read_geocode_responses(spark, landing_path, batch_id)
    return load_cities(responses, cities_table, quarantine_path, batch_id)


def _main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weatherlens.plans.collect")
    sub = parser.add_subparsers(dest="job", required=True)
    w = sub.add_parser("weather")
    w.add_argument("--cities", required=True)
    w.add_argument("--weather", required=True)
    c = sub.add_parser("cities")
    c.add_argument("--places", required=True)
    c.add_argument("--cities", required=True)
    for p in (w, c):
        p.add_argument("--landing", required=True)
        p.add_argument("--quarantine", required=True)
        p.add_argument("--key-env", required=True, help="name of the variable holding the key")
        p.add_argument("--load-id", default=None)
        p.add_argument("--partitions", type=int, default=8)
        p.add_argument("--min-interval", type=float, default=0.0)
    args = parser.parse_args(argv)
    key_env = args.key_env
    transport = HttpTransport(lambda: os.environ[key_env])
    spark = build_session()
    require_variable(spark, key_env, args.partitions)
    load = args.load_id or hourly_load_id()
    if args.job == "weather":
        collect_weather(spark, args.cities, args.landing, args.weather, args.quarantine, transport,
                        load, partitions=args.partitions, min_interval=args.min_interval)
    else:
        collect_cities(spark, args.places, args.landing, args.cities, args.quarantine, transport,
                       load, partitions=args.partitions, min_interval=args.min_interval)


if __name__ == "__main__":
    _main()
