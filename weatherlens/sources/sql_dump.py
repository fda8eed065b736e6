r"""Plain-text database backups as tables, without a database.

A dump holds each table as a block: a line ``COPY <table> (<columns>) FROM
stdin;``, one line per row, and a line ``\.``. Other lines are SQL and don't
matter here. Fields are divided by tabs; a missing value is ``\N``; backslashes
and control characters in texts are escaped.

Files are split and read in parallel. Which block a line belongs to follows from
the few lines that open or close one, so lines are stored once with their place
in the file. File names must not hold colons, which Hadoop can't read.

Entry point::

    python -m weatherlens.sources.sql_dump --dump FILE_OR_FOLDER --out FOLDER
"""

from __future__ import annotations

import argparse
import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlens.operators.joins import bounded_broadcast
from weatherlens.session import build_session, scratch_dir
from weatherlens.sources.published import publish
from weatherlens.sources.tables import (
    CITIES_SCHEMA, LONG_TEXTS, READING_COLUMNS, WEATHER_SCHEMA, append_cities, append_observations, read_weather,
)

_OPENS = r"^COPY (?:[^ ]+\.)?([^ .]+) \((.*)\) FROM stdin;$"
_END = "\\."
_ESCAPES = {"\\t": "\t", "\\n": "\n", "\\r": "\r", "\\b": "\b", "\\f": "\f", "\\v": "\v"}
#: What the database writes for a value of each type; text may be anything.
_WRITTEN = {
    T.LongType(): r"^-?\d+$",
    T.DoubleType(): r"^(-?\d+(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity)$",
    T.TimestampNTZType(): r"^\d{4,}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$",
}
#: Spelling of the longitude column in older databases.
_OLD_LONGITUDE = "longtitude"
LOAD_ID = "imported"


def unescaped(field: Column) -> Column:
    r"""The text that a field stands for. Cut at escaped backslashes, its parts hold no other ones."""

    def plain(part: Column) -> Column:
        for written, character in _ESCAPES.items():
            part = F.replace(part, F.lit(written), F.lit(character))
        return part

    escaped = F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\")
    return F.when(F.contains(field, F.lit("\\")), escaped).otherwise(field)  # few texts hold any


def block_lines(spark: SparkSession, dump: str) -> DataFrame:
    """``file``, ``table``, ``names`` of the columns and ``line`` for each row of each block.

    Raises ``ValueError`` if a block has no end line, as in a backup that was cut short.
    """
    folder = scratch_dir(spark, "dump-lines")
    place = F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("nth"))
    spark.read.option("lineSep", "\n").text(dump).select(
        F.col("_metadata.file_path").alias("file"), place.alias("place"), F.col("value").alias("line")).write.parquet(folder)
    lines = spark.read.parquet(folder)
    opens = F.col("line").rlike(_OPENS)
    in_file = Window.partitionBy("file").orderBy("place")
    marks = lines.where(opens | (F.col("line") == _END)).select("*", opens.alias("opens"))
    # Within a block, a line that looks like the start of one is a row.
    turns = (marks.withColumn("before", F.lag("opens", 1, False).over(in_file)).where("opens <> before")
             .withColumn("end", F.lead("place").over(in_file)).where("opens"))
    names = F.transform(F.split(F.regexp_extract("line", _OPENS, 2), ", *"),
                        lambda n: F.replace(F.btrim(n, F.lit('"')), F.lit(_OLD_LONGITUDE), F.lit("longitude")))
    blocks = bounded_broadcast(turns.select("file", F.col("place").alias("start"), "end", names.alias("names"),
                                            F.btrim(F.regexp_extract("line", _OPENS, 1), F.lit('"')).alias("table")))
    cut = blocks.where("end is null").first()
    if cut:
        raise ValueError(f"{cut['file']} ends within the rows of {cut['table']}")
    inside = (F.col("place") > F.col("start")) & (F.col("place") < F.col("end"))
    return lines.join(blocks, "file").where(inside).select("file", "table", "names", "line")


def parsed(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``lines`` with the columns of ``schema`` and ``fits``, whether the line has its block's columns and types.

    Columns that a block lacks are NULL.
    """
    rows = lines.withColumn("fields", F.split("line", "\t", -1))
    written, values, fits = [], [], F.size("fields") == F.size("names")
    for column in schema:
        at = F.array_position("names", F.lit(column.name)).cast("int") - 1
        text = F.when(at >= 0, F.get("fields", at))
        written.append(F.when(text != "\\N", text).alias(f"_{column.name}"))
        field = F.col(f"_{column.name}")
        if column.dataType == T.StringType():
            value = unescaped(field)
        else:
            value = F.when(field.rlike(_WRITTEN[column.dataType]), field.try_cast(column.dataType))
        values.append(value.alias(column.name))
        fits = fits & (field.isNull() | F.col(column.name).isNotNull())
    return rows.select("*", *written).select("*", *values).select(*lines.columns, *schema.names, fits.alias("fits"))


def _parsed_once(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``parsed`` lines as stored; only those that don't fit keep their text.

    A filter on ``fits`` would otherwise take each line apart again for every use of a field.
    """
    rows = parsed(lines, schema)
    folder = scratch_dir(lines.sparkSession, "dump-rows")
    rows.drop("names").withColumn("line", F.when(~F.col("fits"), F.col("line"))).write.options(**LONG_TEXTS).parquet(folder)
    return lines.sparkSession.read.parquet(folder)


def import_dump(spark: SparkSession, dump: str, target: str, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Write the dump's readings and cities as tables of their own; return the readings as stored.

    They land in ``<target>/weather`` and ``<target>/cities``; lines that don't fit their
    columns land in ``<target>/quarantine``. A second import into the same folder replaces the first.
    """
    lines = block_lines(spark, dump)
    kept = T.StructType([f for f in WEATHER_SCHEMA if f.name in READING_COLUMNS])
    readings = _parsed_once(lines.where("table = 'weather'"), kept)
    cities = _parsed_once(lines.where("table = 'cities'"), CITIES_SCHEMA)
    append_observations(readings.where("fits").select(READING_COLUMNS), f"{target}/weather", LOAD_ID, loaded_at)
    append_cities(cities.where("fits"), f"{target}/cities", LOAD_ID)
    publish(readings.where("not fits").select("file", "table", "line").unionByName(
        cities.where("not fits").select("file", "table", "line")), f"{target}/quarantine")
    return read_weather(spark, f"{target}/weather").select(READING_COLUMNS)


def _main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weatherlens.sources.sql_dump")
    parser.add_argument("--dump", required=True)
    parser.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    import_dump(build_session(), args.dump, args.out)


if __name__ == "__main__":
    _main()
