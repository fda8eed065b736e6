"""Whole tables that a job replaces while others read them.

Every run writes a complete new version beside the earlier ones::

    <table>/version=<number>/

and readers take the newest version that was finished. A version counts once
Spark has put its ``_SUCCESS`` file there, so a run that stops half-way changes
nothing, and readers that began before a new version keep the files they read.
Old versions stay until the storage's own lifecycle rules remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherlens.sources.fs import HadoopFs

_PREFIX = "version="


def versions(spark: SparkSession, table: str, finished: bool = True) -> list[int]:
    """Numbers of the table's versions in ascending order."""
    fs = HadoopFs(spark, table)
    names = [d for d in fs.subfolders() if d.startswith(_PREFIX)]
    return sorted(int(d.removeprefix(_PREFIX)) for d in names if not finished or fs.exists(d, "_SUCCESS"))


def published(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished version of a table."""
    known = versions(spark, table)
    if not known:
        raise ValueError(f"{table} has no finished version")
    return spark.read.parquet(f"{table.rstrip('/')}/{_PREFIX}{known[-1]}")


def publish(rows: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` as the table's next version and return it as stored."""
    spark = rows.sparkSession
    number = max(versions(spark, table, finished=False), default=0) + 1
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(f"{table.rstrip('/')}/{_PREFIX}{number}")
    return published(spark, table)
