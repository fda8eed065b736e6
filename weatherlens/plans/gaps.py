"""Estimates for the hours that the feed missed.

All estimates are one load of the weather table. A later run leaves its own earlier
estimates out of account and replaces them, so hours whose readings have arrived
since lose theirs.

Scheduled entry point::

    python -m weatherlens.plans.gaps --weather W --cities C
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.operators.gaps import missed_hours
from weatherlens.plans.derived import known_readings
from weatherlens.session import build_session, checkpoint_root
from weatherlens.sources.tables import append_observations, read_cities, read_weather

LOAD_ID = "gap-estimates"


def fill_gaps(spark: SparkSession, weather_table: str, cities_table: str) -> DataFrame:
    """Append an estimate for every missed hour of every known city; return them with their gap's length."""
    checkpoint_root(spark)
    weather = read_weather(spark, weather_table)
    if "load_id" in weather.columns:
        weather = weather.where(F.col("load_id") != LOAD_ID)
    estimates = missed_hours(known_readings(weather, read_cities(spark, cities_table))).checkpoint()
    append_observations(estimates, weather_table, LOAD_ID)
    return estimates


def _main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weatherlens.plans.gaps")
    parser.add_argument("--weather", required=True)
    parser.add_argument("--cities", required=True)
    args = parser.parse_args(argv)
    fill_gaps(build_session(), args.weather, args.cities)


if __name__ == "__main__":
    _main()
