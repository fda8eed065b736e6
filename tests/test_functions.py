"""Column functions: period bounds, zone-free buckets, draws, the parse/reject law."""

from __future__ import annotations

import datetime as _dt
import json

import pytest
from hypothesis import strategies as st
from weatherlens.functions.periods import period_bounds, span_of
from weatherlens.functions.timefns import bucket_start, wall_time_from_epoch

D = _dt.date


@pytest.mark.parametrize("as_of, period, want", [
    (D(2024, 1, 25), "today", (D(2024, 1, 25), D(2024, 1, 26))),
    (D(2024, 1, 25), "yesterday", (D(2024, 1, 24), D(2024, 1, 25))),
    (D(2024, 1, 25), "current_week", (D(2024, 1, 22), None)),
    (D(2024, 1, 25), "last_7_days", (D(2024, 1, 19), None)),
    (D(2024, 1, 25), "last_week", (D(2024, 1, 15), D(2024, 1, 22))),
    (D(2024, 1, 22), "current_week", (D(2024, 1, 22), None)),
    (D(2024, 1, 28), "last_week", (D(2024, 1, 15), D(2024, 1, 22))),
    (D(2024, 3, 1), "yesterday", (D(2024, 2, 29), D(2024, 3, 1))),
])
def test_period_bounds(as_of, period, want):
    assert period_bounds(as_of=as_of, period=period) == want


def test_unknown_period_is_an_error():
    with pytest.raises(ValueError):
        period_bounds("fortnight", D(2024, 1, 25))


def test_span_covers_open_periods():
    assert span_of(["today", "last_week"], D(2024, 1, 25)) == (D(2024, 1, 15), D(2024, 1, 26))
    assert span_of(["yesterday", "current_week"], D(2024, 1, 25)) == (D(2024, 1, 22), None)


def test_buckets_ignore_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-31 02:30:00' AS time").select(
            bucket_start("hour").alias("h"), bucket_start("day").alias("d"),
            bucket_start("week").alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.h == _dt.datetime(2024, 3, 31, 2, 0)
    assert row.d == _dt.datetime(2024, 3, 31, 0, 0)
    assert row.w == _dt.datetime(2024, 3, 25, 0, 0)


def test_wall_time_in_zones(spark):
    df = spark.createDataFrame([(1706184000,), (1719835200,)], "dt long")
    got = df.select(wall_time_from_epoch("dt", "UTC").alias("u"),
                    wall_time_from_epoch("dt", "Europe/Warsaw").alias("w")).collect()
    assert got[0].u == _dt.datetime(2024, 1, 25, 12, 0) and got[0].w == _dt.datetime(2024, 1, 25, 13, 0)
    assert got[1].u == _dt.datetime(2024, 7, 1, 12, 0) and got[1].w == _dt.datetime(2024, 7, 1, 14, 0)


def _body():
    good = st.fixed_dictionaries({
        "dt": st.one_of(st.integers(0, 2_000_000_000), st.none(), st.text(max_size=3)),
        "main": st.one_of(st.fixed_dictionaries({"temp": st.one_of(
            st.floats(-80, 80, allow_nan=False), st.integers(-80, 80), st.none())}), st.none()),
        "weather": st.lists(st.fixed_dictionaries({"description": st.one_of(
            st.text(max_size=12), st.none())}), max_size=2),
    }).map(json.dumps)
    return st.one_of(good, good.map(lambda s: s[: len(s) // 2]), st.text(max_size=20), st.none())


def _geo_body():
    match = st.fixed_dictionaries({
        "name": st.one_of(st.text(max_size=8), st.none()),
        "lat": st.one_of(st.floats(-90, 90, allow_nan=False), st.integers(-90, 90), st.none()),
        "lon": st.one_of(st.floats(-180, 180, allow_nan=False), st.none()),
        "country": st.one_of(st.sampled_from(["NO", "PL", ""]), st.none()),
    })
    good = st.lists(match, max_size=3).map(json.dumps)
    return st.one_of(good, good.map(lambda s: s[: len(s) // 2]),
                     st.just('{"message":"bad key"}'), st.text(max_size=10), st.none())


def test_new_city_ids_are_dense_above_existing(spark):
    from weatherlens.sources.tables import number_new_cities
    existing = spark.createDataFrame([(41,), (7,)], "city_id long")
    new = spark.range(1000).selectExpr("id AS response_id", "'Same' AS name")
    ids = sorted(r.city_id for r in number_new_cities(new, existing, ["response_id"], buckets=16).collect())
    assert ids == list(range(42, 1042))


def test_shuffle_partition_sizing():
    from weatherlens.session import shuffle_partitions_for
    mb = 1024 * 1024
    assert shuffle_partitions_for(0) == 1
    assert shuffle_partitions_for(128 * mb) == 1
    assert shuffle_partitions_for(128 * mb + 1) == 2
    assert shuffle_partitions_for(100 * 1024 ** 4) == 819200
