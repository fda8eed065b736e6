"""Relational-database copies of the city and weather tables over JDBC.

Appends use Spark's JDBC writer in batches (one connection per task, not
per row). Reads are partitioned: the key range is split into
``num_partitions`` strides so that every executor reads a slice in
parallel. Wall times stay zone-free: reads ask for ``TIMESTAMP_NTZ``
(``preferTimestampNTZ``) so a ``timestamp without time zone`` column keeps
its clock value whatever the session zone.

Credentials travel only in the connection properties handed to Spark's
data source; they are not put in columns, table names or log messages
written here. ``properties`` comes from the caller (for example from a
secret store), never from this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlens.sources.tables import CITIES_SCHEMA, READING_COLUMNS, WEATHER_SCHEMA, conform

KEY_COLUMNS = {"cities": "city_id", "weather": "city_id"}
SCHEMAS = {"cities": CITIES_SCHEMA, "weather": WEATHER_SCHEMA}

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_read", T.LongType()),
])


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 batch_size: int = 10_000) -> None:
    """Append every row to ``table`` (same column names)."""
    schema = SCHEMAS.get(table)
    out = conform(df, schema) if schema is not None else df
    (out.write.mode("append")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties))


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               num_partitions: int = 8) -> DataFrame:
    """Read ``table`` in parallel slices of its key range.

    The key bounds come from one ``min``/``max`` query pushed to the
    database; rows outside the bounds (and NULL keys) still land in the
    first or last slice, so nothing is lost.
    """
    key = KEY_COLUMNS.get(table)
    opts = dict(properties)
    opts["preferTimestampNTZ"] = "true"
    if key is None or num_partitions <= 1:
        return spark.read.options(**opts).jdbc(url, table)
    bounds = (spark.read.options(**opts)
              .jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b")
              .first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.options(**opts).jdbc(url, table)
    return spark.read.options(**opts).jdbc(
        url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions)


def roundtrip(spark: SparkSession, tables: dict[str, DataFrame], url: str,
              properties: dict[str, str], num_partitions: int = 8) -> DataFrame:
    """Append each table, read it back in parallel; report rows written and read."""
    rows = []
    for name in ("cities", "weather"):
        if name not in tables:
            continue
        df = tables[name]
        if name == "weather":
            df = df.select(*READING_COLUMNS, "loaded_at")
        written = df.count()
        append_table(df, url, name, properties)
        read = read_table(spark, url, name, properties, num_partitions).agg(
            F.count(F.lit(1)).alias("n")).first()["n"]
        rows.append((name, written, read))
    return spark.createDataFrame(rows, RESULT_SCHEMA)
