"""Incremental ingest: landed weather responses to readings, continuously.

A Structured Streaming file source reads newly landed response files with
a declared schema; ``foreachBatch`` hands each micro-batch to the batch
ingest job (``weatherlens.plans.ingest.ingest_batch``). That job appends to
the same partitioned weather table batch loads use, through dynamic
partition overwrite, so batch-appended rows stay visible to every reader
(a streaming file sink would hide them behind its own log).

Each micro-batch is one load named ``stream-<query id>-<batch id>``. The
query id is stored in the checkpoint and survives restarts, and Structured
Streaming replays an unfinished batch with the same id and the same files,
so a replay overwrites its own load and nothing is appended twice. Late
responses are appended like any other; there is no watermark.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weatherlens.plans.ingest import ingest_batch
from weatherlens.sources.tables import WEATHER_RESPONSES_SCHEMA
from weatherlens.streaming.live import read_stream
from weatherlens.streaming.merge import query_id

STREAM_LOAD_PREFIX = "stream-"


def start_ingest_stream(spark: SparkSession, landing_path: str, weather_table: str,
                        quarantine_path: str, checkpoint_path: str, tz: str = "UTC",
                        glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Start the incremental ingest; ``available_now`` drains what has landed and stops."""
    stream = read_stream(spark, landing_path, WEATHER_RESPONSES_SCHEMA, glob, max_files_per_trigger)
    ids: dict[str, str] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if "query" not in ids:
            ids["query"] = query_id(batch.sparkSession, checkpoint_path)
        load_id = f"{STREAM_LOAD_PREFIX}{ids['query']}-{batch_id:010d}"
        ingest_batch(batch, weather_table, quarantine_path, load_id, tz)

    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def _main(argv: list[str] | None = None) -> None:
    import argparse

    from weatherlens.session import build_session

    parser = argparse.ArgumentParser(prog="weatherlens.streaming.ingest")
    parser.add_argument("--landing", required=True)
    parser.add_argument("--weather", required=True)
    parser.add_argument("--quarantine", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--tz", default="UTC")
    parser.add_argument("--drain", action="store_true", help="process what has landed, then stop")
    args = parser.parse_args(argv)
    spark = build_session()
    start_ingest_stream(spark, args.landing, args.weather, args.quarantine, args.checkpoint,
                        args.tz, available_now=args.drain).awaitTermination()


if __name__ == "__main__":
    _main()
