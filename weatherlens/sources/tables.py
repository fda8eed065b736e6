"""Schemas, readers and appenders of the weather tables.

Tables
------
``cities``            city dimension: one row per geocoded place.
``weather``           append-only readings. Written by this package as
                      Parquet partitioned by ``load_id`` (one folder per
                      load) and ``obs_date`` (calendar date of the wall
                      time), so period filters prune partitions and a
                      repeated load replaces exactly itself.
``weather_responses`` landed raw current-weather responses.
``place_queries``     place names asked to geocode.
``geocode_responses`` landed raw geocoding responses.

Readers accept a Parquet file or folder and read it with the declared
schema (no schema inference from file footers; a column missing from the
files reads as NULL), so later stages see one stable schema no matter
which writer produced the files. Partition columns of tables written here
(``load_id``, ``obs_date``) are discovered from the folder names.

Spark reads either the files at the root of a folder or those in its
partition folders. Writers therefore refuse a folder with files at its root;
``partition_weather`` and ``partition_cities`` copy such a table into the
layout that takes appends.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlens.sources import compacted
from weatherlens.sources.fs import HadoopFs

CITIES_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

READING_COLUMNS = ["city_id", "time", "temperature", "description"]

WEATHER_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

WEATHER_RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

PLACE_QUERIES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

GEOCODE_RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

PARTITION_COLUMNS = ["load_id", "obs_date"]

#: Lets a file list each distinct text once and refer to it. With Parquet's usual 1 MB of such texts, each
#: row would hold its whole description. Whether a list pays is judged by the first page, so pages are long, too.
LONG_TEXTS = {"parquet.dictionary.page.size": 80 << 20, "parquet.page.size": 32 << 20}


def conform(df: DataFrame, schema: T.StructType, keep_extra: tuple[str, ...] = ()) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    cols += [F.col(c) for c in keep_extra if c in df.columns]
    return df.select(*cols)


CITY_BATCH_COLUMN = "load_batch"
#: Spelling of the longitude column in older city files.
_OLD_LONGITUDE = "longtitude"


def _read_named_parts(spark: SparkSession, path: str, schema: T.StructType, name_column: str) -> DataFrame:
    """Read a table whose partition column ``name_column`` holds names, even if they look like numbers."""
    df = spark.read.schema(schema).parquet(path)
    if name_column in df.columns and df.schema[name_column].dataType != T.StringType():
        named = T.StructType([*schema.fields, T.StructField(name_column, T.StringType())])
        df = spark.read.schema(named).parquet(path)
    return df


def read_cities(spark: SparkSession, path: str, keep_batch: bool = False) -> DataFrame:
    """The city dimension. Files may spell the longitude column ``longtitude``.

    Tables written by ``append_cities`` carry a ``load_batch`` partition
    column; it is dropped unless ``keep_batch`` is set.
    """
    both = T.StructType([*CITIES_SCHEMA.fields, T.StructField(_OLD_LONGITUDE, T.DoubleType())])
    df = (_read_named_parts(spark, path, both, CITY_BATCH_COLUMN)
          .withColumn("longitude", F.coalesce("longitude", _OLD_LONGITUDE)))
    extra = (CITY_BATCH_COLUMN,) if keep_batch else ()
    return conform(df, CITIES_SCHEMA, keep_extra=extra)


def _stored_weather(spark: SparkSession, base: str, folders: list[str]) -> DataFrame:
    named = T.StructType([*WEATHER_SCHEMA.fields, T.StructField("load_id", T.StringType()),
                          T.StructField("obs_date", T.DateType())])
    df = spark.read.schema(named).option("basePath", base).parquet(*folders)
    return conform(df, WEATHER_SCHEMA, keep_extra=tuple(PARTITION_COLUMNS))


def read_loads(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    """The readings in some of a weather table's load folders."""
    root = path.rstrip("/")
    return _stored_weather(spark, root, [f"{root}/{f}" for f in folders])


def read_compacted_dates(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    """The readings in some date folders of a weather table's compacted part."""
    return _stored_weather(spark, f"{path.rstrip('/')}/{compacted.FOLDER}", folders)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """All readings; partition columns are kept when the table has them.

    Of a compacted table, the compacted dates and the loads since then.
    """
    fs = HadoopFs(spark, path)
    state = compacted.current(fs)
    if state is None:
        df = _read_named_parts(spark, path, WEATHER_SCHEMA, "load_id")
        return conform(df, WEATHER_SCHEMA, keep_extra=tuple(PARTITION_COLUMNS))
    stale = state.stale_loads(fs.files(compacted.REPLACED))
    rows = read_compacted_dates(spark, path, state.date_folders(path))
    if stale:
        rows = rows.where(~F.col("load_id").isin(sorted(stale)))
    copied = set(state.loads) - stale
    since = [folder for load, folder in compacted.load_folders(fs).items() if load not in copied]
    return rows.unionByName(read_loads(spark, path, since)) if since else rows


def _read_landed(spark: SparkSession, path: str, schema: T.StructType, load_id: str | None) -> DataFrame:
    df = _read_named_parts(spark, path, schema, "load_id")
    return conform(df if load_id is None else df.where(F.col("load_id") == load_id), schema)


def read_weather_responses(spark: SparkSession, path: str, load_id: str | None = None) -> DataFrame:
    """Landed current-weather responses: all, or those of one landed load."""
    return _read_landed(spark, path, WEATHER_RESPONSES_SCHEMA, load_id)


def read_place_queries(spark: SparkSession, path: str) -> DataFrame:
    """Place names asked to geocode."""
    return spark.read.schema(PLACE_QUERIES_SCHEMA).parquet(path)


def read_geocode_responses(spark: SparkSession, path: str, load_id: str | None = None) -> DataFrame:
    """Landed geocoding responses: all, or those of one landed load."""
    return _read_landed(spark, path, GEOCODE_RESPONSES_SCHEMA, load_id)


def table_file(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def append_observations(readings: DataFrame, table_path: str, load_id: str,
                        loaded_at: _dt.datetime | None = None,
                        attach: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Append one load of readings to the weather table.

    Rows land under ``load_id=<load_id>/obs_date=<date>``. The write replaces
    the folder of its own load as a whole, so a repeated load leaves nothing
    of its earlier run, and rows of other loads are never touched.
    ``loaded_at`` comes from the argument, else
    from a ``loaded_at`` column of the input, else the current time.

    Rows are rebalanced on ``obs_date`` before the write (the ``REBALANCE``
    hint): each task writes few date folders, and adaptive execution splits
    a hot date over several tasks and merges small ones, without the
    sampling pass a range partitioning would need. Inside each task rows
    are sorted by date, city and time (the writer's required order
    is a prefix, so Spark adds no sort of its own), so Parquet row groups
    cover few cities and filters on ``city_id`` skip most of them.

    ``attach`` may add wide columns after the shuffle, for example
    descriptions through a broadcast join on a small index, so the shuffle
    moves narrow rows (the sort inside each task comes after it); any input
    column not in the weather schema is dropped before the write.
    """
    if loaded_at is not None:
        stamp = F.lit(loaded_at).cast("timestamp")
    elif "loaded_at" in readings.columns:
        stamp = F.col("loaded_at").cast("timestamp")
    else:
        stamp = F.current_timestamp()
    extra = [c for c in readings.columns if c not in READING_COLUMNS and c != "loaded_at"]
    present = [c for c in READING_COLUMNS if c in readings.columns]
    out = (readings
           .select(*present, *extra, stamp.alias("loaded_at"))
           .withColumn("obs_date", F.col("time").cast("date")))
    if not re.fullmatch(r"[\w.+-]+", load_id):
        raise ValueError(f"load id {load_id!r} may hold only letters, digits and _ . + -")
    _check_folder_table(out, table_path, "load_id")
    staged = out.hint("rebalance", "obs_date")
    if attach is not None:
        staged = attach(staged)
    final = (conform(staged, WEATHER_SCHEMA, keep_extra=("obs_date",))
             .sortWithinPartitions("obs_date", "city_id", "time"))
    again = HadoopFs(out.sparkSession, table_path).exists(f"load_id={load_id}")
    (final.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .options(**LONG_TEXTS)
        .partitionBy("obs_date")
        .parquet(f"{table_path.rstrip('/')}/load_id={load_id}"))
    if again:
        compacted.note_replacement(out.sparkSession, table_path, load_id)


LOADS_FOLDER = "_loads"


def load_completed(spark: SparkSession, table_path: str, load_id: str) -> bool:
    """Whether a load finished writing (its marker exists in the table folder)."""
    return HadoopFs(spark, table_path).exists(LOADS_FOLDER, load_id)


def mark_load_completed(spark: SparkSession, table_path: str, load_id: str) -> None:
    """Record that a load finished; readers ignore ``_``-prefixed folders."""
    fs = HadoopFs(spark, table_path)
    if not fs.exists(LOADS_FOLDER, load_id):
        fs.touch(LOADS_FOLDER, load_id)


def copy_load_markers(spark: SparkSession, source: str, target: str) -> None:
    """Let a copy of a weather table recognise the finished loads of its source."""
    for load_id in HadoopFs(spark, source).files(LOADS_FOLDER):
        mark_load_completed(spark, target, load_id)


def _check_folder_table(df: DataFrame, path: str, first_column: str) -> None:
    # Partition folders would hide files at the root, and folders of two layouts cannot be read together.
    fs = HadoopFs(df.sparkSession, path)
    if fs.is_file():
        raise ValueError(f"{path} is a file; partitioned tables are folders")
    if fs.data_files():
        raise ValueError(f"{path} has files outside partition folders, which an append would hide; "
                         "copy it with partition_weather or partition_cities first")
    if any("=" in d and not d.startswith(f"{first_column}=") for d in fs.subfolders()):
        raise ValueError(f"{path} is not partitioned by {first_column} first; copy it into a new table")


def partition_weather(spark: SparkSession, source: str, target: str, load_id: str = "existing") -> None:
    """Copy a weather table of any layout into a new one that takes appends."""
    append_observations(read_weather(spark, source).select(*WEATHER_SCHEMA.names), target, load_id)


def partition_cities(spark: SparkSession, source: str, target: str, batch_id: str = "existing") -> None:
    """Copy a city table of any layout into a new one that takes appends."""
    append_cities(read_cities(spark, source), target, batch_id)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Idempotent partitioned write: replaces only the partitions present in ``df``."""
    _check_folder_table(df, path, partition_cols[0])
    (df.hint("rebalance", *partition_cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .options(**LONG_TEXTS)
       .partitionBy(*partition_cols)
       .parquet(path))


def number_new_cities(new_rows: DataFrame, existing: DataFrame, order_cols: list[str],
                      buckets: int = 64, above: int | None = None) -> DataFrame:
    """Give each new row a fresh ``city_id`` above every existing one, or above ``above``.

    Numbering with one global window would run in a single task, so rows are
    hashed into buckets, numbered inside each bucket, and shifted by the
    running total of the bucket sizes (a small table of ``buckets`` rows).
    The existing maximum is a single scalar read once on the driver. Order
    columns should include a unique key so that repeated rows spread over
    buckets. Ids are dense and distinct; which row gets which id follows
    the hash.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets))
    staged = new_rows.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    staged = staged.withColumn("_rn", F.row_number().over(within))
    sizes = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most ``buckets`` rows: a single-task running sum is bounded.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    base = above if above is not None else existing.agg(F.max("city_id").alias("m")).first()["m"] or 0
    numbered = (staged
                .join(F.broadcast(offsets), "_bucket")
                .withColumn("city_id", F.lit(int(base)) + F.col("_offset") + F.col("_rn")))
    return numbered.drop("_bucket", "_rn", "_offset")


def append_cities(cities: DataFrame, table_path: str, batch_id: str) -> None:
    """Append new city rows (already numbered) to the city dimension as one batch.

    Rows land under ``load_batch=<batch_id>`` with dynamic partition
    overwrite: rerunning a batch replaces its own rows and adds nothing.
    """
    rows = conform(cities, CITIES_SCHEMA).withColumn(CITY_BATCH_COLUMN, F.lit(batch_id))
    write_partitioned(rows, table_path, [CITY_BATCH_COLUMN])
