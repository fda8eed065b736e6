"""Compacting loads and live reports while loads, streams and readers go on."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_df
from weatherlens.plans import compaction
from weatherlens.plans.compaction import compact_weather, files_per_date
from weatherlens.plans.derived import curate_readings
from weatherlens.plans.ingest import ingest_batch
from weatherlens.sources import compacted
from weatherlens.sources.tables import append_observations, read_weather

READINGS = "city_id long, time timestamp_ntz, temperature double, description string, loaded_at timestamp"
START = _dt.datetime(2024, 1, 1)


def load(spark, table, number, value=1.0, rows=3):
    """One load with readings of two dates, an orphan and a missing temperature among them."""
    times = [START + _dt.timedelta(days=k, hours=number) for k in (0, 1)]
    data = [(c, t, value if c else None, f"load {number}", START) for t in times for c in range(rows)]
    append_observations(spark.createDataFrame(data, READINGS), table, f"hourly-{number}")


def stored(spark, table):
    return sorted((r.city_id, r.time, r.temperature or 0, r.description, r.loaded_at, r.load_id) for r in read_weather(spark, table).collect())


def test_loads_are_compacted_without_a_change(spark, workdir):
    table = os.path.join(workdir, "w")
    for k in range(4):
        load(spark, table, k)
    before = stored(spark, table)
    running = read_weather(spark, table)
    assert compact_weather(spark, table) == ["2024-01-01", "2024-01-02"]
    assert stored(spark, table) == before
    assert running.count() == len(before)
    assert [(r.loads, r.readings, r.files) for r in files_per_date(spark, table).collect()] == [(4, 12, 1), (4, 12, 1)]
    assert compact_weather(spark, table) == []
    load(spark, table, 4)
    assert len(stored(spark, table)) == len(before) + 6
    compact_weather(spark, table)
    assert len(stored(spark, table)) == len(before) + 6
    assert {r.files for r in files_per_date(spark, table).collect()} == {1}


def test_a_compacted_load_can_be_replaced(spark, workdir):
    table = os.path.join(workdir, "w")
    load(spark, table, 0)
    load(spark, table, 1)
    compact_weather(spark, table)
    load(spark, table, 0)
    assert len(stored(spark, table)) == 12
    load(spark, table, 0, value=9.0, rows=2)
    replaced = stored(spark, table)
    assert len(replaced) == 10 and {r[2] for r in replaced if r[5] == "hourly-0"} == {0, 9.0}
    compact_weather(spark, table)
    assert stored(spark, table) == replaced
    assert {r.files for r in files_per_date(spark, table).collect()} == {1}


def test_a_stopped_compaction_changes_nothing(spark, workdir, monkeypatch):
    table = os.path.join(workdir, "w")
    load(spark, table, 0)

    def stop(*_):
        load(spark, table, 1)  # a load that arrives meanwhile
        raise KeyboardInterrupt

    record = compacted.record
    monkeypatch.setattr(compacted, "record", stop)
    with pytest.raises(KeyboardInterrupt):
        compact_weather(spark, table)
    assert len(stored(spark, table)) == 12

    def delayed(fs, state):
        load(spark, table, 0, value=5.0)  # replaced after it was copied, before the copy counts
        record(fs, state)

    monkeypatch.setattr(compacted, "record", delayed)
    compact_weather(spark, table)
    assert {r[2] for r in stored(spark, table) if r[5] == "hourly-0"} == {0, 5.0}
    assert len(stored(spark, table)) == 12


def test_large_dates_get_more_files(spark, workdir, monkeypatch):
    monkeypatch.setattr(compaction, "ROWS_PER_FILE", 10)
    table = os.path.join(workdir, "w")
    load(spark, table, 0, rows=35)
    compact_weather(spark, table)
    assert all(1 <= r.files <= 4 and r.readings == 35 for r in files_per_date(spark, table).collect())
    assert len(stored(spark, table)) == 70


def in_parts(weather, folder, parts):
    for k in (1, 0):
        half = weather.where(F.pmod(F.xxhash64("loaded_at", "city_id"), F.lit(2)) == k)
        half.repartition(parts).write.mode("append").parquet(folder)
