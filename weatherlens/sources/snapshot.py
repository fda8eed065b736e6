"""Timestamped table snapshots with retention.

A snapshot is ``<root>/<stamp>/<table>/`` for each table plus a
``_SNAPSHOT_COMPLETE`` marker written only after every copy succeeded.
Stamps are the date and time to the minute without colons
(``2024-01-25_1310``), so they sort in time order and are safe folder
names on every file system.

Order of work: ``weather`` is copied before ``cities``, so every city a
copied reading refers to is already in the dimension when it is copied
(the two copies are not one atomic read, and this order adds no orphans);
the marker is written last, and retention runs only after success. Retention
counts complete snapshots only and never touches other files in the root.

Retention marks snapshots beyond the newest ``keep`` with an ``_EXPIRED``
marker instead of deleting them: this package only removes what it created
in the same run, and expiry leaves the physical clean-up to the storage
lifecycle policy. ``live_snapshots`` lists what restores may use.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from weatherlens.sources.fs import HadoopFs as _Fs
from weatherlens.sources.tables import (
    CITY_BATCH_COLUMN, LONG_TEXTS, PARTITION_COLUMNS, append_cities, append_observations, read_cities, read_weather,
)

COMPLETE_MARKER = "_SNAPSHOT_COMPLETE"
EXPIRED_MARKER = "_EXPIRED"
STAMP_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}_\d{4}$")
COPY_ORDER = ("weather", "cities")

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def snapshot_stamp(now: _dt.datetime | None = None) -> str:
    """``YYYY-MM-DD_HHMM`` of a moment (default: now, UTC)."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y-%m-%d_%H%M")


def complete_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Stamps of complete snapshots under ``root``, oldest first."""
    fs = _Fs(spark, root)
    stamps = [d for d in fs.subfolders() if STAMP_PATTERN.match(d)]
    return sorted(d for d in stamps if fs.exists(d, COMPLETE_MARKER))


def live_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Complete snapshots not expired by retention, oldest first."""
    fs = _Fs(spark, root)
    return [d for d in complete_snapshots(spark, root) if not fs.exists(d, EXPIRED_MARKER)]


def _copy(df: DataFrame, target: str) -> None:
    """Write a table to a new folder with the partitions it came with."""
    writer = df.write.mode("errorifexists").options(**LONG_TEXTS)
    parts = [c for c in (*PARTITION_COLUMNS, CITY_BATCH_COLUMN) if c in df.columns]
    (writer.partitionBy(*parts) if parts else writer).parquet(target)


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                    stamp: str | None = None, keep: int = 24) -> DataFrame:
    """Copy every table into ``<root>/<stamp>/`` and apply retention.

    Returns ``(table_name, rows)`` with the row count of each copy, read
    back from the copy itself. A failure raises before the marker is
    written, so the snapshot does not count and nothing is expired.
    """
    stamp = stamp or snapshot_stamp()
    if not STAMP_PATTERN.match(stamp):
        raise ValueError(f"stamp {stamp!r} must look like 2024-01-25_1310")
    if keep < 1:
        raise ValueError("keep must be at least 1")
    fs = _Fs(spark, root)
    order = [t for t in COPY_ORDER if t in tables] + [t for t in tables if t not in COPY_ORDER]
    counts = []
    for name in order:
        df = tables[name]
        target = f"{root.rstrip('/')}/{stamp}/{name}"
        _copy(df, target)
        counts.append((name, spark.read.parquet(target).count()))
    fs.touch(stamp, COMPLETE_MARKER)
    expire_old_snapshots(spark, root, keep)
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def expire_old_snapshots(spark: SparkSession, root: str, keep: int = 24) -> list[str]:
    """Mark complete snapshots beyond the newest ``keep`` as expired."""
    fs = _Fs(spark, root)
    complete = complete_snapshots(spark, root)
    expired = complete[:-keep] if len(complete) > keep else []
    for stamp in expired:
        if not fs.exists(stamp, EXPIRED_MARKER):
            fs.touch(stamp, EXPIRED_MARKER)
    return expired


def read_snapshot(spark: SparkSession, root: str, stamp: str | None = None) -> dict[str, DataFrame]:
    """The tables of one live snapshot (the newest when ``stamp`` is None)."""
    live = live_snapshots(spark, root)
    if not live:
        raise ValueError(f"no complete, unexpired snapshot under {root}")
    chosen = stamp or live[-1]
    if chosen not in live:
        raise ValueError(f"snapshot {chosen!r} is not complete or has expired")
    fs = _Fs(spark, f"{root.rstrip('/')}/{chosen}")
    readers = {"weather": read_weather, "cities": lambda s, path: read_cities(s, path, keep_batch=True)}
    return {name: readers.get(name, lambda s, path: s.read.parquet(path))(
                spark, f"{root.rstrip('/')}/{chosen}/{name}")
            for name in fs.subfolders()}


def restore_snapshot(spark: SparkSession, root: str, target_root: str,
                     stamp: str | None = None) -> DataFrame:
    """Write a snapshot's tables into new folders under ``target_root``.

    Existing folders are never replaced: restoring onto a table that is
    already there is an error. Weather and city tables that were not
    partitioned become one load ``restored``, so that they take appends. Returns ``(table_name, rows)`` read back from
    the restored copies.
    """
    tables = read_snapshot(spark, root, stamp)
    counts = []
    for name in [t for t in COPY_ORDER if t in tables] + [t for t in tables if t not in COPY_ORDER]:
        df = tables[name]
        target = f"{target_root.rstrip('/')}/{name}"
        if _Fs(spark, target).exists():
            raise ValueError(f"{target} exists already")
        if name == "weather" and "load_id" not in df.columns:
            append_observations(df, target, "restored")
        elif name == "cities" and CITY_BATCH_COLUMN not in df.columns:
            append_cities(df, target, "restored")
        else:
            _copy(df, target)
        counts.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, RESULT_SCHEMA)
