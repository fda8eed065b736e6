"""Batch jobs that turn landed responses into table rows.

``ingest_batch``   one load of landed current-weather responses becomes
                   readings appended to the weather table; rejects go to a
                   quarantine table with their reason.
``load_cities``    landed geocoding responses become new city rows with
                   fresh ids; rejects go to a quarantine table.

Both parse each response exactly once: the classified rows are stored as a
reliable checkpoint, and the table writes read that stored result, so an
executor lost during a write never triggers a second parse, and a task
retry never reaches the services again (responses were landed before).

Run as scheduled entry points::

    python -m weatherlens.plans.ingest weather --responses R --weather W \
        --quarantine Q [--load-id one-load] [--tz UTC]
    python -m weatherlens.plans.ingest cities --responses R --cities C \
        --quarantine Q [--batch-id geocode-2024-01]
"""

from __future__ import annotations

import argparse
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.operators.payloads import READING_COLUMNS, classify_geocodes, classify_weather
from weatherlens.session import build_session, checkpoint_root
from weatherlens.sources.fs import HadoopFs
from weatherlens.sources.tables import (
    CITIES_SCHEMA, CITY_BATCH_COLUMN, append_cities, append_observations, conform,
    load_completed, mark_load_completed, number_new_cities, read_cities,
    read_geocode_responses, read_weather, read_weather_responses, write_partitioned,
)

QUARANTINE_COLUMNS = ["response_id", "city_id", "fetched_at", "status", "body", "error", "reason"]


def hourly_load_id(now: _dt.datetime | None = None) -> str:
    """Name of the load of the current UTC hour, e.g. ``hourly-2024012513``."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return "hourly-" + now.strftime("%Y%m%d%H")


def stored_load(spark: SparkSession, weather_table: str, load_id: str) -> DataFrame:
    """The readings that one finished load added to the weather table."""
    stored = read_weather(spark, weather_table)
    # A table whose loads all came without readings has no partitions yet.
    own = F.col("load_id") == load_id if "load_id" in stored.columns else F.lit(False)
    return stored.where(own).select(*READING_COLUMNS)


def ingest_batch(responses: DataFrame, weather_table: str, quarantine_path: str,
                 load_id: str, tz: str = "UTC",
                 loaded_at: _dt.datetime | None = None, replace: bool = False) -> DataFrame:
    """Append one load of readings; quarantine rejects; return the readings.

    Readings land under ``load_id=<load_id>`` of the weather table and rejects
    under the same name in the quarantine table, and a marker records the
    finished load. Replaying a finished load changes nothing and returns its stored
    readings (so streams reading the table see no new files); an unfinished
    one, or any load with ``replace=True``, is written again and replaces
    exactly its own rows. Every other load stays untouched. ``loaded_at``
    defaults to each response's arrival time, so a rewrite gives identical
    rows. Nothing is deduplicated against rows already in the table.
    """
    spark = responses.sparkSession
    if not replace and load_completed(spark, weather_table, load_id):
        return stored_load(spark, weather_table, load_id)
    checkpoint_root(spark)
    classified = classify_weather(responses, tz).select(
        *QUARANTINE_COLUMNS[:4],
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
        "error", "reason", "time", "temperature", "description")
    staged = classified.checkpoint(eager=True)

    readings = staged.where(F.col("reason").isNull())
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at else F.col("fetched_at")
    append_observations(readings.select(*READING_COLUMNS, stamp.alias("loaded_at")),
                        weather_table, load_id)

    rejects = (staged.where(F.col("reason").isNotNull())
               .select(*QUARANTINE_COLUMNS).withColumn("load_id", F.lit(load_id)))
    write_partitioned(rejects, quarantine_path, ["load_id"])
    mark_load_completed(spark, weather_table, load_id)
    return readings.select(*READING_COLUMNS)


GEO_QUARANTINE_COLUMNS = ["response_id", "request_id", "query", "fetched_at", "status",
                          "body", "error", "reason"]
NEW_CITY_COLUMNS = ["response_id", "request_id", "city_id", "name", "latitude", "longitude",
                    "country"]


def load_cities(responses: DataFrame, cities_table: str, quarantine_path: str,
                batch_id: str | None = None) -> DataFrame:
    """Append new cities from landed geocoding responses; return them with ids.

    The numbered rows are stored once (reliable checkpoint) so the ids
    appended to the dimension are exactly the ids returned. New rows land
    as batch ``batch_id`` of the city table and rejects under the same
    batch in the quarantine table. Readings refer to cities by id, so a
    finished batch keeps its ids: running it again returns them and writes
    nothing, and other responses under its name are an error.
    """
    spark = responses.sparkSession
    checkpoint_root(spark)
    batch = batch_id or ("geocode-" + _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S"))
    staged = classify_geocodes(responses).select(
        *GEO_QUARANTINE_COLUMNS[:-1], "reason", "name", "latitude", "longitude", "country"
    ).checkpoint(eager=True)
    existing = read_cities(spark, cities_table, keep_batch=True)
    own = existing.where(F.col(CITY_BATCH_COLUMN) == batch if CITY_BATCH_COLUMN in existing.columns
                         else F.lit(False)).select(*CITIES_SCHEMA.names)
    first_id = own.agg(F.min("city_id")).first()[0]
    accepted = staged.where(F.col("reason").isNull()).select(
        "response_id", "request_id", "name", "latitude", "longitude", "country")
    # The numbering follows the rows alone, so the same start gives the same ids.
    numbered = number_new_cities(
        accepted, existing, accepted.columns, above=None if first_id is None else first_id - 1
    ).select(*NEW_CITY_COLUMNS).checkpoint(eager=True)
    if first_id is not None:
        again = conform(numbered, CITIES_SCHEMA)
        if not (again.exceptAll(own).isEmpty() and own.exceptAll(again).isEmpty()):
            raise ValueError(f"batch {batch!r} was loaded from other responses; use a new batch id")
        return numbered

    rejects = staged.where(F.col("reason").isNotNull()).select(*GEO_QUARANTINE_COLUMNS)
    write_partitioned(rejects.withColumn("batch_id", F.lit(batch)), quarantine_path, ["batch_id"])
    append_cities(conform(numbered, CITIES_SCHEMA), cities_table, batch)
    return numbered


def ingest_landed(spark: SparkSession, landing: str, weather_table: str, quarantine_path: str,
                  tz: str = "UTC") -> list[str]:
    """Ingest every landed load that is not in the weather table yet; return their names."""
    landed = sorted(d.removeprefix("load_id=") for d in HadoopFs(spark, landing).subfolders()
                    if d.startswith("load_id="))
    fresh = [name for name in landed if not load_completed(spark, weather_table, name)]
    for name in fresh:
        ingest_batch(read_weather_responses(spark, landing, name), weather_table, quarantine_path, name, tz)
    return fresh


def _main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weatherlens.plans.ingest")
    sub = parser.add_subparsers(dest="job", required=True)
    w = sub.add_parser("weather", help="append one load of landed weather responses")
    w.add_argument("--responses", required=True)
    w.add_argument("--weather", required=True)
    w.add_argument("--quarantine", required=True)
    w.add_argument("--load-id", help="name for all responses as one load; "
                                     "without it, every landed load not ingested yet is taken")
    w.add_argument("--tz", default="UTC")
    c = sub.add_parser("cities", help="append new cities from landed geocoding responses")
    c.add_argument("--responses", required=True)
    c.add_argument("--cities", required=True)
    c.add_argument("--quarantine", required=True)
    c.add_argument("--batch-id", default=None)
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "weather":
        if args.load_id:
            ingest_batch(read_weather_responses(spark, args.responses), args.weather, args.quarantine,
                         args.load_id, args.tz)
        elif HadoopFs(spark, args.responses).data_files():
            parser.error("--responses is not divided into landed loads: name the load with --load-id")
        else:
            ingest_landed(spark, args.responses, args.weather, args.quarantine, args.tz)
    else:
        load_cities(read_geocode_responses(spark, args.responses), args.cities, args.quarantine,
                    args.batch_id)


if __name__ == "__main__":
    _main()
