"""Writing jobs: ingest, city loading, backfill and snapshots on small tables."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
from pyspark.sql import functions as F

from weatherlens.plans import ingest
from weatherlens.sources import snapshot
from weatherlens.sources.tables import (
    append_cities, append_observations, partition_weather, read_cities, read_weather, table_file,
)

GOOD = '{"dt":%d,"main":{"temp":%s},"weather":[{"description":"%s"}]}'


def _weather_responses(spark):
    # Made-up landed responses for the test.
    rows = [
        (1, 1, 200, GOOD % (1706184000, "3.5", "light rain"), None),
        (2, 2, 200, GOOD % (1706187600, "7", "clear sky"), None),
        (3, 1, 429, '{"cod":429}', None),
        (4, 2, None, None, "timeout"),
        (5, 1, 200, '{"dt":17061', None),
        (6, 1, 200, GOOD % (1706184000, "3.5", "light rain"), None),
    ]
    return spark.createDataFrame(
        [(rid, cid, _dt.datetime(2024, 1, 25, 12, rid), s, b, e) for rid, cid, s, b, e in rows],
        "response_id long, city_id long, fetched_at timestamp, status int, body string, error string")


def _existing_weather(spark, path):
    rows = [(1, _dt.datetime(2024, 1, 20, 8), 1.5, "mist"), (9, _dt.datetime(2024, 1, 21, 9), None, None)]
    df = spark.createDataFrame(rows, "city_id long, time timestamp_ntz, temperature double, description string")
    append_observations(df, path, "seed", loaded_at=_dt.datetime(2024, 1, 21, 10))


def _snapshot_of(spark, path):
    return sorted(tuple(r) for r in read_weather(spark, path).collect())


def test_ingest_appends_replays_and_quarantines(spark, workdir):
    table, quarantine = os.path.join(workdir, "weather"), os.path.join(workdir, "quarantine")
    _existing_weather(spark, table)
    before = _snapshot_of(spark, table)
    out = ingest.ingest_batch(_weather_responses(spark), table, quarantine, "hourly-2024012512")
    assert sorted(r.city_id for r in out.collect()) == [1, 1, 2]
    after_first = _snapshot_of(spark, table)
    assert len(after_first) == len(before) + 3
    assert set(before) <= set(after_first)
    ingest.ingest_batch(_weather_responses(spark), table, quarantine, "hourly-2024012512")
    assert _snapshot_of(spark, table) == after_first
    reasons = {r.response_id: r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {3: "http_status", 4: "transport", 5: "bad_payload"}
    ingest.ingest_batch(_weather_responses(spark), table, quarantine, "hourly-2024012513")
    assert len(_snapshot_of(spark, table)) == len(before) + 6


def test_ingest_partitions_by_date_and_load(spark, workdir):
    table = os.path.join(workdir, "weather")
    ingest.ingest_batch(_weather_responses(spark), table, os.path.join(workdir, "q"), "load-a")
    folders = sorted(os.listdir(table))
    assert "load_id=load-a" in folders
    assert "obs_date=2024-01-25" in os.listdir(os.path.join(table, "load_id=load-a"))


def test_load_cities_numbers_above_existing(spark, workdir):
    cities_path = os.path.join(workdir, "cities")
    spark.createDataFrame([(5, "Old", 1.0, 2.0, "AA", "seed"), (17, "Older", 3.0, 4.0, None, "seed")],
                          "city_id long, name string, latitude double, longitude double, "
                          "country string, load_batch string"
                          ).write.partitionBy("load_batch").parquet(cities_path)
    body = '[{"name":"%s","lat":%s,"lon":2.5,"country":"BB"}]'
    # Made-up geocoding responses for the test.
    rows = [(i, 100 + i, "q", _dt.datetime(2024, 1, 1), 200, body % ("Same", i), None) for i in range(1, 7)]
    rows += [(7, 107, "x", _dt.datetime(2024, 1, 1), 200, "[]", None),
             (8, 108, "y", _dt.datetime(2024, 1, 1), None, None, "refused")]
    responses = spark.createDataFrame(
        rows, "response_id long, request_id long, query string, fetched_at timestamp, "
              "status int, body string, error string")
    out = ingest.load_cities(responses, cities_path, os.path.join(workdir, "q"), batch_id="b1").collect()
    ids = [r.city_id for r in out]
    assert len(out) == 6 and len(set(ids)) == 6 and min(ids) > 17
    stored = read_cities(spark, cities_path).collect()
    assert len(stored) == 8
    assert {r.city_id for r in stored if r.name == "Same"} == set(ids)
    again = ingest.load_cities(responses, cities_path, os.path.join(workdir, "q"), batch_id="b1").collect()
    assert sorted(r.city_id for r in again) == sorted(ids)
    assert read_cities(spark, cities_path).count() == 8
    ingest.load_cities(responses, cities_path, os.path.join(workdir, "q"), batch_id="b2")
    after = read_cities(spark, cities_path).collect()
    assert len(after) == 14 and len({r.city_id for r in after}) == 14
    # Readings refer to the ids of the first batch: running it once more keeps them.
    late = ingest.load_cities(responses, cities_path, os.path.join(workdir, "q"), batch_id="b1").collect()
    assert sorted(late) == sorted(out)
    with pytest.raises(ValueError, match="other responses"):
        ingest.load_cities(responses.where("response_id < 5"), cities_path, os.path.join(workdir, "q"),
                           batch_id="b1")
    assert sorted(read_cities(spark, cities_path).collect()) == sorted(after)


def test_appends_never_hide_rows_at_the_root(spark, workdir, sf0001):
    flat, table = os.path.join(workdir, "flat"), os.path.join(workdir, "table")
    weather = read_weather(spark, table_file(sf0001, "weather"))
    weather.write.parquet(flat)
    with pytest.raises(ValueError, match="partition_weather"):
        append_observations(weather.limit(1), flat, "more")
    partition_weather(spark, flat, table)
    append_observations(weather.limit(1), table, "more")
    assert read_weather(spark, table).count() == weather.count() + 1


def test_both_longitude_spellings_in_one_table(spark, workdir):
    path = os.path.join(workdir, "cities")
    for i, name in enumerate(("longtitude", "longitude")):
        spark.createDataFrame([(i, "A", 1.0, 2.0 + i, "AA")],
                              f"city_id long, name string, latitude double, {name} double, country string"
                              ).write.mode("append").parquet(path)
    assert sorted(r.longitude for r in read_cities(spark, path).collect()) == [2.0, 3.0]


def test_restored_cities_take_new_batches_with_any_name(spark, workdir, sf0001):
    root, restored = os.path.join(workdir, "snaps"), os.path.join(workdir, "restored")
    flat = read_cities(spark, table_file(sf0001, "cities"))
    snapshot.snapshot_tables(spark, {"cities": flat}, root, stamp="2024-01-25_1000")
    snapshot.restore_snapshot(spark, root, restored)
    cities = os.path.join(restored, "cities")
    append_cities(flat.limit(1), cities, "007")
    snapshot.snapshot_tables(spark, {"cities": read_cities(spark, cities, keep_batch=True)}, root,
                             stamp="2024-01-25_1100")
    kept = snapshot.read_snapshot(spark, root)["cities"]
    assert dict(kept.groupBy("load_batch").count().collect()) == {"restored": 40, "007": 1}


def _backfill_inputs(spark, workdir):
    table = os.path.join(workdir, "weather")
    rows = [(1, _dt.datetime(2024, 1, 25, 1), 10.0, "a"), (1, _dt.datetime(2024, 1, 25, 5), 4.0, "b"),
            (2, _dt.datetime(2024, 1, 25, 3), None, "c"), (3, _dt.datetime(2024, 1, 20, 0), 1.0, None),
            (4, _dt.datetime(2024, 1, 25, 2), 20.0, "a"), (9, _dt.datetime(2024, 1, 25, 2), 50.0, "a")]
    df = spark.createDataFrame(rows, "city_id long, time timestamp_ntz, temperature double, description string")
    append_observations(df, table, "seed", loaded_at=_dt.datetime(2024, 1, 26))
    cities_path = os.path.join(workdir, "cities")
    # City 4 shares its name with city 1; city 2 has only a NULL reading; city 3 none today.
    spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "A")], "city_id long, name string") \
        .withColumn("latitude", F.lit(0.0)).withColumn("longitude", F.lit(0.0)) \
        .withColumn("country", F.lit("AA")).write.parquet(cities_path)
    return table, cities_path


def test_a_load_stores_each_long_description_once(spark, workdir):
    # Made-up descriptions: 2,000 texts of 1,280 characters, each on ten readings.
    text = F.concat(*[F.sha2(F.concat(F.col("id") % 2000, F.lit(f"-{k}")), 256) for k in range(20)])
    rows = spark.range(20_000).coalesce(1).select(
        F.col("id").alias("city_id"), F.lit(_dt.datetime(2024, 1, 20, 8)).cast("timestamp_ntz").alias("time"),
        F.lit(1.5).alias("temperature"), text.alias("description"))
    table = os.path.join(workdir, "weather")
    append_observations(rows, table, "long")
    stored = sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(table) for f in files)
    assert stored < 2 * 2000 * 1280
    assert read_weather(spark, table).agg(F.countDistinct("description"), F.count("*")).first()[:] == (2000, 20_000)


def test_each_landed_load_is_ingested_once(spark, workdir):
    landing, table = os.path.join(workdir, "landing"), os.path.join(workdir, "weather")
    quarantine = os.path.join(workdir, "q")
    for hour in (1, 2):
        _weather_responses(spark).withColumn("load_id", F.lit(f"202401250{hour}")).write.mode(
            "append").partitionBy("load_id").parquet(landing)
        assert ingest.ingest_landed(spark, landing, table, quarantine) == [f"202401250{hour}"]
        assert read_weather(spark, table).count() == 3 * hour


def test_snapshot_retention(spark, workdir, sf0001):
    root = os.path.join(workdir, "snaps")
    os.makedirs(os.path.join(root, "unrelated"))
    open(os.path.join(root, "notes.txt"), "w").close()
    tables = {"cities": read_cities(spark, table_file(sf0001, "cities")),
              "weather": read_weather(spark, table_file(sf0001, "weather"))}
    for minute in range(4):
        out = snapshot.snapshot_tables(spark, tables, root, stamp=f"2024-01-25_100{minute}", keep=2)
    assert dict(out.collect()) == {"weather": 7000, "cities": 40}
    assert snapshot.live_snapshots(spark, root) == ["2024-01-25_1002", "2024-01-25_1003"]
    assert os.path.exists(os.path.join(root, "notes.txt"))
    assert os.path.isdir(os.path.join(root, "unrelated"))
    with pytest.raises(Exception):
        snapshot.snapshot_tables(spark, tables, root, stamp="2024-01-25_1003", keep=1)
    assert snapshot.live_snapshots(spark, root) == ["2024-01-25_1002", "2024-01-25_1003"]


def test_salted_join_equals_plain_join(spark, sf001):
    from tests.compare import assert_same_rows, rows_of_df
    from weatherlens.operators.joins import salted_join, with_cities
    w = read_weather(spark, table_file(sf001, "weather"))
    c = read_cities(spark, table_file(sf001, "cities"))
    dim = c.select("city_id", "name", "latitude", "longitude", "country")
    for how in ("left", "inner"):
        plain = w.join(dim, "city_id", how)
        salted = salted_join(w, dim, "city_id", how, buckets=5, hot_share=0.05, sample_fraction=1.0)
        assert_same_rows(rows_of_df(salted.select(*plain.columns)), rows_of_df(plain))
        forced = with_cities(w, c, how, max_broadcast_rows=0)
        assert_same_rows(rows_of_df(forced.select(*plain.columns)), rows_of_df(plain))


def test_quality_checks_without_broadcast_match_sql(spark, odd_dir, monkeypatch):
    from tests.compare import assert_same_rows, rows_of_df, rows_of_sql
    from weatherlens.operators import joins, quality
    from weatherlens.plans import reports
    # Force the salted path of every lookup join.
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    original = joins.lookup_join
    monkeypatch.setattr(quality, "lookup_join",
                        lambda f, s, k, how="inner": original(f, s, k, how, max_rows=0))
    w = read_weather(spark, table_file(odd_dir, "weather"))
    assert_same_rows(rows_of_df(quality.duplicate_readings(w)),
                     rows_of_sql(odd_dir, reports.DUPLICATE_READINGS_SQL))
    assert_same_rows(rows_of_df(quality.conflicting_readings(w)),
                     rows_of_sql(odd_dir, reports.CONFLICTING_READINGS_SQL))


def test_snapshot_of_partitioned_weather(spark, workdir, sf0001):
    table = os.path.join(workdir, "weather")
    append_observations(read_weather(spark, table_file(sf0001, "weather")), table, "seed")
    root = os.path.join(workdir, "snaps")
    out = snapshot.snapshot_tables(spark, {"weather": read_weather(spark, table),
                                           "cities": read_cities(spark, table_file(sf0001, "cities"))},
                                   root, stamp="2024-01-25_1200")
    assert dict(out.collect()) == {"weather": 7000, "cities": 40}
    copy = read_weather(spark, os.path.join(root, "2024-01-25_1200", "weather"))
    assert sorted(map(tuple, copy.collect())) == sorted(map(tuple, read_weather(spark, table).collect()))


def test_cli_runs_parameterised_analyses(spark, sf001, workdir):
    from weatherlens.plans import cli
    w, c = table_file(sf001, "weather"), table_file(sf001, "cities")
    out = os.path.join(workdir, "out")
    df = cli.main(["city-stats", "--weather", w, "--cities", c, "--period", "last_7_days",
                   "--as-of", "2024-01-25", "--name", "Norvik", "--out", out], spark=spark)
    assert spark.read.parquet(out).count() == df.count() == 1
    with pytest.raises(Exception):
        cli.main(["city-stats", "--weather", w, "--cities", c, "--out", out], spark=spark)
    cold = cli.main(["extremes", "--weather", w, "--cities", c, "--kind", "min", "--grain", "week",
                     "--ordered", "--show"], spark=spark)
    assert cold.columns == ["bucket", "temperature", "name"]


def test_writers_refuse_a_file_target(spark, sf0001, workdir):
    target = os.path.join(workdir, "not-a-table.parquet")
    with open(target, "w") as fh:
        fh.write("placeholder")
    df = read_weather(spark, table_file(sf0001, "weather"))
    with pytest.raises(ValueError):
        append_observations(df, target, "never")
    assert open(target).read() == "placeholder"


def test_restore_newest_live_snapshot(spark, workdir, sf0001):
    root = os.path.join(workdir, "snaps")
    cities = read_cities(spark, table_file(sf0001, "cities"))
    weather = read_weather(spark, table_file(sf0001, "weather"))
    snapshot.snapshot_tables(spark, {"weather": weather, "cities": cities}, root,
                             stamp="2024-01-25_1000", keep=1)
    snapshot.snapshot_tables(spark, {"weather": weather.limit(10), "cities": cities}, root,
                             stamp="2024-01-25_1100", keep=1)
    out = snapshot.restore_snapshot(spark, root, os.path.join(workdir, "restored"))
    assert dict(out.collect()) == {"weather": 10, "cities": 40}
    with pytest.raises(ValueError):
        snapshot.read_snapshot(spark, root, "2024-01-25_1000")
    with pytest.raises(Exception):
        snapshot.restore_snapshot(spark, root, os.path.join(workdir, "restored"))


def test_extremes_without_broadcast_match_sql(spark, odd_dir, monkeypatch):
    from tests.compare import assert_same_rows, rows_of_df, rows_of_sql
    from weatherlens.operators import extremes, joins
    from weatherlens.plans import reports
    # Force the shuffle-join paths of every size-checked broadcast.
    original = joins.bounded_broadcast
    monkeypatch.setattr(extremes, "bounded_broadcast", lambda df, max_rows=0: original(df, 0))
    original_with = joins.with_cities
    monkeypatch.setattr(extremes, "with_cities",
                        lambda r, c, how="inner", columns=None: original_with(
                            r, c, how, columns, max_broadcast_rows=0, salt_buckets=4))
    w = read_weather(spark, table_file(odd_dir, "weather"))
    c = read_cities(spark, table_file(odd_dir, "cities"))
    assert_same_rows(rows_of_df(extremes.hottest_cities(w, c, "hour")),
                     rows_of_sql(odd_dir, reports.HOTTEST_HOURLY_SQL))
    assert_same_rows(rows_of_df(extremes.coldest_cities(w, c, "day")),
                     rows_of_sql(odd_dir, reports.COLDEST_DAILY_SQL))


def test_finished_load_is_not_rewritten(spark, workdir):
    import glob
    table, quarantine = os.path.join(workdir, "weather"), os.path.join(workdir, "q")
    ingest.ingest_batch(_weather_responses(spark), table, quarantine, "hourly-x")
    files = sorted(glob.glob(os.path.join(table, "*", "*", "*.parquet")))
    again = ingest.ingest_batch(_weather_responses(spark), table, quarantine, "hourly-x")
    assert sorted(glob.glob(os.path.join(table, "*", "*", "*.parquet"))) == files
    assert sorted(r.city_id for r in again.collect()) == [1, 1, 2]
    ingest.ingest_batch(_weather_responses(spark), table, quarantine, "hourly-x", replace=True)
    rewritten = sorted(glob.glob(os.path.join(table, "*", "*", "*.parquet")))
    assert rewritten != files and len(rewritten) == len(files)
    assert read_weather(spark, table).count() == 3
