"""Few files per date instead of one or more per hourly load.

Each run takes the loads finished since the last one and rewrites only the dates
that they touch, so its work follows the new readings and not the table's age.
Loads, streams and readers may go on meanwhile; a run that is stopped at any moment
has changed nothing. See ``weatherlens.sources.compacted`` for the layout. The files
of compacted loads stay for the streams that still have to read them.

Scheduled entry point::

    python -m weatherlens.plans.compaction --weather W
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.session import build_session
from weatherlens.sources import compacted
from weatherlens.sources.compacted import Compacted
from weatherlens.sources.fs import HadoopFs
from weatherlens.sources.tables import LOADS_FOLDER, LONG_TEXTS, read_compacted_dates, read_loads, read_weather

#: A date gets one more file for each full number of rows.
ROWS_PER_FILE = 1_000_000


def _finished_loads(fs: HadoopFs, known: set[str]) -> dict[str, str]:
    """Folders of loads that are completely written and not yet copied."""
    marked = set(fs.files(LOADS_FOLDER))
    return {load: folder for load, folder in compacted.load_folders(fs).items()
            if load not in known and (load in marked or fs.exists(folder, "_SUCCESS"))}


def compact_weather(spark: SparkSession, table: str) -> list[str]:
    """Copy all finished loads into the compacted part; return the dates that were written."""
    fs = HadoopFs(spark, table)
    notes = fs.files(compacted.REPLACED)  # read first: whatever is replaced from now on counts as newer
    state = compacted.current(fs) or Compacted()
    stale = state.stale_loads(notes)
    fresh = _finished_loads(fs, set(state.loads) - stale)
    if not fresh:
        return []
    dates = {d.removeprefix("obs_date=") for folder in fresh.values() for d in fs.subfolders(folder)}
    if stale:
        old = read_compacted_dates(spark, table, state.date_folders(table))
        held = old.where(F.col("load_id").isin(sorted(stale))).select(F.col("obs_date").cast("string")).distinct()
        dates |= {r[0] for r in held.collect()}
    rows = read_loads(spark, table, list(fresh.values()))
    kept = state.date_folders(table, dates)
    if kept:
        rows = rows.unionByName(read_compacted_dates(spark, table, kept).where(~F.col("load_id").isin(sorted(stale))))
    generation = uuid.uuid4().hex
    _write_dates(rows, f"{table.rstrip('/')}/{compacted.FOLDER}/generation={generation}")
    written = {d.removeprefix("obs_date=") for d in fs.subfolders(compacted.FOLDER, f"generation={generation}")}
    merged = {d: g for d, g in state.dates.items() if d not in dates} | dict.fromkeys(sorted(written), generation)
    loads = sorted({*state.loads, *fresh})
    compacted.record(fs, Compacted(merged, loads, notes, state.number + 1))
    return sorted(written)


def _write_dates(rows: DataFrame, folder: str) -> None:
    """Write each date to one file and one more for each full ``ROWS_PER_FILE``, in order of city and time."""
    sizes = rows.groupBy("obs_date").agg((F.count(F.lit(1)) / ROWS_PER_FILE).cast("int").alias("more"))
    part = F.pmod(F.monotonically_increasing_id(), F.coalesce("more", F.lit(0)) + 1)
    # One row per date: a bounded table. A missing date matches nothing and stays one file.
    dealt = rows.join(F.broadcast(sizes), "obs_date", "left").withColumn("part", part)
    (dealt.repartition("obs_date", "part").drop("part", "more").sortWithinPartitions("obs_date", "city_id", "time")
     .write.options(**LONG_TEXTS).partitionBy("obs_date").parquet(folder))


def files_per_date(spark: SparkSession, table: str) -> DataFrame:
    """Loads, readings and files that a reader of the table finds for each date."""
    rows = read_weather(spark, table).select("obs_date", "load_id", F.input_file_name().alias("file"))
    parts = rows.groupBy("obs_date", "load_id", "file").agg(F.count(F.lit(1)).alias("n"))
    return parts.groupBy("obs_date").agg(F.countDistinct("load_id").alias("loads"), F.sum("n").alias("readings"),
                                         F.countDistinct("file").alias("files"))


def _main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weatherlens.plans.compaction")
    parser.add_argument("--weather", required=True)
    args = parser.parse_args(argv)
    compact_weather(build_session(), args.weather)


if __name__ == "__main__":
    _main()
