"""Run one analysis from the command line and write or show its result.

Examples::

    python -m weatherlens.plans.cli city-stats --weather W --cities C \\
        --period last_7_days --as-of 2024-01-25 --name Norvik --show
    python -m weatherlens.plans.cli country-stats --weather W --cities C \\
        --period current_week --country NO --out /shared/reports/no_week
    python -m weatherlens.plans.cli extremes --weather W --cities C \\
        --kind min --grain day --ordered --show
    python -m weatherlens.plans.cli rain --weather W --cities C --period yesterday --show
    python -m weatherlens.plans.cli countries --cities C --show
    python -m weatherlens.plans.cli descriptions --weather W --show

Without ``--as-of`` the current date in ``--tz`` (default UTC) is used.
Results are written as Parquet to a new folder with ``--out`` (an existing
folder is an error, never replaced) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from weatherlens.functions.periods import ALL_PERIODS, today_in
from weatherlens.operators import extremes, rain, readings, stats
from weatherlens.session import build_session
from weatherlens.sources.tables import read_cities, read_weather


def _as_of(args: argparse.Namespace) -> _dt.date:
    return args.as_of or today_in(args.tz)


def build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The DataFrame an invocation asks for."""
    weather = read_weather(spark, args.weather) if getattr(args, "weather", None) else None
    cities = read_cities(spark, args.cities) if getattr(args, "cities", None) else None
    if args.analysis == "city-stats":
        return stats.city_stats(weather, cities, args.period, _as_of(args), args.name)
    if args.analysis == "country-stats":
        return stats.country_stats(weather, cities, args.period, _as_of(args), args.country)
    if args.analysis == "extremes":
        return extremes.extreme_cities(weather, cities, args.grain, args.kind, args.ordered)
    if args.analysis == "rain":
        return rain.rainy_hours(weather, cities, args.period, _as_of(args))
    if args.analysis == "countries":
        return readings.distinct_countries(cities)
    if args.analysis == "descriptions":
        return readings.distinct_descriptions(weather)
    raise ValueError(f"unknown analysis {args.analysis!r}")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="weatherlens.plans.cli")
    sub = p.add_subparsers(dest="analysis", required=True)

    def common(sp, weather=True, cities=True):
        if weather:
            sp.add_argument("--weather", required=True)
        if cities:
            sp.add_argument("--cities", required=True)
        sp.add_argument("--out")
        sp.add_argument("--show", action="store_true")
        sp.add_argument("--as-of", type=_dt.date.fromisoformat, default=None)
        sp.add_argument("--tz", default="UTC")

    cs = sub.add_parser("city-stats")
    common(cs)
    cs.add_argument("--period", default="today", choices=ALL_PERIODS[:4])
    cs.add_argument("--name")
    ks = sub.add_parser("country-stats")
    common(ks)
    ks.add_argument("--period", default="today", choices=ALL_PERIODS[:4])
    ks.add_argument("--country")
    ex = sub.add_parser("extremes")
    common(ex)
    ex.add_argument("--kind", default="max", choices=["max", "min"])
    ex.add_argument("--grain", default="day", choices=["hour", "day", "week"])
    ex.add_argument("--ordered", action="store_true")
    rn = sub.add_parser("rain")
    common(rn)
    rn.add_argument("--period", default="yesterday", choices=ALL_PERIODS)
    common(sub.add_parser("countries"), weather=False)
    common(sub.add_parser("descriptions"), cities=False)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    args = parser().parse_args(argv)
    spark = spark or build_session()
    df = build(spark, args)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        df.show(truncate=False)
    return df


if __name__ == "__main__":
    main()
