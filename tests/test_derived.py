"""Derived tables and findings: against SQL, against plain Python, and their laws on small tables."""

from __future__ import annotations

import datetime as _dt
import json
import os
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_df, rows_of_sql
from weatherlens.functions.names import plain_name
from weatherlens.operators import forecast, gaps, places, spells
from weatherlens.operators.curation import trusted_readings
from weatherlens.plans import derived
from weatherlens.plans.gaps import fill_gaps
from weatherlens.sources.published import publish, published
from weatherlens.sources.tables import append_cities, append_observations, partition_weather, read_cities, read_weather, table_file

READINGS = "city_id long, time timestamp_ntz, temperature double, description string, loaded_at timestamp"
CITIES = "city_id long, name string, latitude double, longitude double, country string"


def hour(k, minute=0):
    return _dt.datetime(2024, 1, 1) + _dt.timedelta(hours=k, minutes=minute)


@pytest.mark.parametrize("name", ["curate_readings", "merge_duplicate_cities", "late_readings_daily", "rain_spells", "revised_daily_reports",
                                  "compare_with_neighbours"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = rows_of_df(getattr(derived, name)(spark, tables))
    assert_same_rows(got, rows_of_sql(tables, getattr(derived, name.upper() + "_SQL")))


def test_trusted_reading_follows_the_rules_in_order(spark):
    rows = [(1, hour(0), 5.0, "old", hour(1)), (1, hour(0), None, "no value", hour(9)), (1, hour(0), float("nan"), "no value", hour(9)),
            (1, hour(0), 300.15, None, hour(2)), (1, hour(0), 27.0, "a", hour(2)), (1, hour(0), 27.0, "b", hour(2)), (1, hour(0), 26.0, "z", hour(2)),
            (2, hour(0), None, "only", hour(1))]
    for part in (rows, rows[::-1], rows + rows[3:4]):
        found = trusted_readings(spark.createDataFrame(part, READINGS)).collect()
        assert [tuple(r) for r in found] == [(1, hour(0), 27.0, "b", hour(2), len(part) - 1)]


def test_gaps_are_filled_on_a_line(spark, workdir):
    table, cities = os.path.join(workdir, "weather"), os.path.join(workdir, "cities")
    rows = [(1, hour(0, 30), 10.0, None, hour(1)), (1, hour(0, 45), 12.0, "mist", hour(1)), (1, hour(4, 45), 4.0, "rain", hour(5)),
            (1, hour(5), 4.0, "rain", hour(5)), (2, hour(3), 1.0, "snow", hour(4)), (9, hour(0), 1.0, "", hour(4)), (9, hour(5), 1.0, "", hour(5))]
    append_observations(spark.createDataFrame(rows, READINGS), table, "first")
    append_cities(spark.createDataFrame([(k, "A", 1.0, 1.0, "AA") for k in (1, 2)], CITIES), cities, "first")
    before = sorted(map(tuple, read_weather(spark, table).select("city_id", "time", "temperature").collect()))
    expected = [(1, hour(k), 12.0 - 2 * (k - 0.75), "mist", 3) for k in (1, 2, 3)]
    for _ in range(2):  # a rerun replaces its own estimates and doesn't build on them
        assert sorted(map(tuple, fill_gaps(spark, table, cities).collect())) == expected
        assert read_weather(spark, table).count() == len(rows) + 3
    append_observations(spark.createDataFrame([(1, hour(2, 10), 0.0, "late", hour(9))], READINGS), table, "late")
    assert {r.time for r in fill_gaps(spark, table, cities).collect()} == {hour(1), hour(3)}
    stored = read_weather(spark, table).where("load_id = 'first'").select("city_id", "time", "temperature")
    assert sorted(map(tuple, stored.collect())) == before
    assert gaps.missed_hours(trusted_readings(read_weather(spark, table)).where("city_id = 1")).isEmpty()


def test_merging_cities_loses_no_reading_and_ends(spark, workdir):
    weather, cities = os.path.join(workdir, "weather"), os.path.join(workdir, "cities")
    rows = [(7, "A", 0.0, 1.0, None), (3, "A", -0.0, 1.0, None), (5, "A", 0.0, 1.0, "AA"), (8, "a", 0.0, 1.0, None),
            (1, None, 0.0, 1.0, None), (2, None, 0.0, 1.0, None), (9, "A", 0.0, 1.0, None)]
    append_cities(spark.createDataFrame(rows, CITIES), cities, "first")
    readings = [(c, hour(0), 1.0, "same", hour(1)) for c in (7, 7, 9, 3, 42)]
    append_observations(spark.createDataFrame(readings, READINGS), weather, "first")
    for source_w, source_c, target in ((weather, cities, "one"), (f"{workdir}/one/weather", f"{workdir}/one/cities", "two")):
        out = {r.city_id: (r.kept_id, r.readings) for r in derived.merge_cities(spark, source_w, source_c, f"{workdir}/{target}").collect()}
        if target == "one":
            assert out == {7: (3, 2), 3: (3, 1), 5: (5, 0), 8: (8, 0), 1: (1, 0), 2: (2, 0), 9: (3, 1)}
        else:
            assert out == {3: (3, 4), 5: (5, 0), 8: (8, 0), 1: (1, 0), 2: (2, 0)}
        moved = read_weather(spark, f"{workdir}/{target}/weather")
        assert sorted(r.city_id for r in moved.collect()) == [3, 3, 3, 3, 42]
        assert {r.load_id for r in moved.collect()} == {"first"}
        assert {r.city_id for r in read_cities(spark, f"{workdir}/{target}/cities").collect()} == {3, 5, 8, 1, 2}
    assert read_weather(spark, weather).where("city_id = 7").count() == 2


# Made-up requests: one name in many spellings, with an accent in either form.
SPELLINGS = ["Żółw  Town", unicodedata.normalize("NFD", "żółw town"), "\tŻÓŁW TOWN ", "żółw town"]


def requests(spark):
    rows = [*enumerate(SPELLINGS, 10), (20, "Nowhere"), (21, "nowhere "), (30, "  \t"), (31, None), (40, "Known"), (41, "KNOWN"), (50, "Never asked")]
    body = json.dumps([{"name": "Known", "lat": 1, "lon": 2, "country": "AA"}, {"name": "Other", "lat": 9, "lon": 9, "country": "BB"}])
    responses = [(1, 11, 429, "{}"), (2, 13, None, None), (3, 20, 200, "[]"), (4, 41, 200, body), (5, 40, 200, body[:20]), (6, 41, 200, body), (7, 999, 200, body)]
    return (spark.createDataFrame([(k, q, hour(0)) for k, q in rows], "request_id long, query string, requested_at timestamp"),
            spark.createDataFrame([(k, r, "", hour(1), s, b, None) for k, r, s, b in responses],
                                  "response_id long, request_id long, query string, fetched_at timestamp, status int, body string, error string"))


def test_spellings_never_split_a_name(spark):
    assert {plain_name(s) for s in SPELLINGS} == {"żółw town"}
    assert plain_name("J̌") == plain_name("ǰ")  # a letter without a composed capital
    asked, responses = requests(spark)
    backlog = places.geocode_backlog(asked, responses)
    assert sorted(map(tuple, backlog.collect())) == [(10, SPELLINGS[0], 4, 2), (50, "Never asked", 1, 0)]


def test_typed_names_lead_to_cities(spark):
    asked, responses = requests(spark)
    rows = [(8, "Known", 1.0, 2.0, "AA"), (5, "Known", 1.0, 2.0, "AA"), (2, "Known", 1.0, 2.0, "BB"), (1, "Other", 9.0, 9.0, "BB")]
    found = places.place_names(asked, responses, spark.createDataFrame(rows, CITIES))
    assert [tuple(r) for r in found.collect()] == [("known", 5, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_weekly_mean(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = derived.forecast_next_day(spark, tables)
    rows = {(r.city_id, r.hour): r.temperature for r in out.collect()}
    weather, cities = read_weather(spark, table_file(tables, "weather")), read_cities(spark, table_file(tables, "cities"))
    as_of = derived.AS_OF
    week, errors, plain = defaultdict(list), [], []
    trusted = derived.known_readings(weather, cities).collect()
    for r in trusted:
        if as_of - _dt.timedelta(days=6) <= r.time.date() <= as_of:
            week[r.city_id].append(r.temperature)
    assert {c for c, _ in rows} == set(week) and len(rows) == 24 * len(week) and None not in rows.values()
    for r in trusted:
        if r.time.date() == as_of + _dt.timedelta(days=1) and r.city_id in week:
            errors.append(abs(r.temperature - rows[r.city_id, r.time.replace(minute=0, second=0, microsecond=0)]))
            plain.append(abs(r.temperature - sum(week[r.city_id]) / len(week[r.city_id])))
    assert sum(errors) < 0.75 * sum(plain)
    later = F.when(F.col("time") > F.lit("2024-01-26").cast("timestamp_ntz"), 99.0).otherwise(F.col("temperature"))
    changed = derived.known_readings(weather.withColumn("temperature", later).repartition(5), cities)
    assert {(r.city_id, r.hour): r.temperature for r in forecast.next_day(changed, as_of).collect()} == rows


def test_one_reading_is_enough_for_a_forecast(spark):
    one = spark.createDataFrame([(1, _dt.datetime(2024, 1, 25, 12), 8.0, "", hour(0)), (2, _dt.datetime(2024, 1, 18, 12), 8.0, "", hour(0)),
                                 (3, _dt.datetime(2024, 1, 25, 12), float("inf"), "", hour(0))], READINGS)
    out = forecast.next_day(one, derived.AS_OF).collect()
    assert {r.city_id for r in out} == {1, 3} and all(4 < r.temperature < 12 for r in out if r.city_id == 1)


def test_rain_goes_on_over_midnight(spark):
    times = [(22, "rain"), (23.5, "rain"), (24.5, "rain"), (26, "light rain"), (29.5, "rain"), (30, "mist"), (31, "rain"), (47, "rain"), (49, None), (50, "rain"), (97, "rain")]
    rows = [(1, hour(0) + _dt.timedelta(hours=h), 1.0, d, hour(99)) for h, d in times]
    out = sorted((r.start_time, r.end_time, r.readings) for r in spells.rain_spells(spark.createDataFrame(rows, READINGS)).collect())
    at = [hour(0) + _dt.timedelta(hours=h) for h, _ in times]
    assert out == [(at[0], at[3], 4), (at[4], at[4], 1), (at[6], at[6], 1), (at[7], at[7], 1), (at[9], at[9], 1), (at[10], at[10], 1)]


def nightly_by_hand(weather, responses, cities):
    """The nightly report, row by row."""
    place, kept = {}, {}
    for c in sorted(cities, key=lambda c: c.city_id):
        key = (c.name, c.latitude, c.longitude, c.country)
        kept[c.city_id] = c.city_id if None in key[:3] else place.setdefault(key, c.city_id)
    best = {}
    received = [(r.city_id, r.time, r.temperature, r.description, r.loaded_at) for r in weather]
    for r in responses:
        if r.reason is None:
            received.append((r.city_id, r.time + _dt.timedelta(hours=1), r.temperature, r.description, r.fetched_at))
    for city, time, t, text, loaded in received:
        if city in kept and t is not None and t == t:
            rank = (loaded, t - 273.15 if t > 200 else t, text is not None, (text or "").encode())
            best[kept[city], time] = max(best.get((kept[city], time), rank), rank)
    days = defaultdict(list)
    for (city, time), rank in best.items():
        days[city, time.date()].append((time.hour, rank[1], b"rain" in rank[3]))
    return {(city, day): (len(v), len({h for h, *_ in v}), len({h for h, _, wet in v if wet}), round(max(t for _, t, _ in v), 6), round(min(t for _, t, _ in v), 6))
            for (city, day), v in days.items()}


def test_unfinished_versions_do_not_count(spark, workdir):
    table = os.path.join(workdir, "t")
    publish(spark.range(3), table)
    os.makedirs(f"{table}/version=2")  # a run that was stopped
    assert published(spark, table).count() == 3
    assert publish(spark.range(5), table).count() == 5 == published(spark, table).count()


def test_empty_tables(spark):
    weather, cities = spark.createDataFrame([], READINGS), spark.createDataFrame([], CITIES)
    trusted = derived.known_readings(weather, cities)
    asked, responses = requests(spark)
    for out in (trusted, gaps.missed_hours(trusted), forecast.next_day(trusted, derived.AS_OF), spells.rain_spells(trusted), places.kept_cities(cities),
                places.place_names(asked, responses, cities), places.geocode_backlog(asked.limit(0), responses)):
        assert out.isEmpty()


def test_entry_point_writes_trusted_readings(spark, sf0001, workdir):
    table = os.path.join(workdir, "w")
    partition_weather(spark, table_file(sf0001, "weather"), table)
    derived._main(["trusted", "--weather", table, "--out", f"{workdir}/t"])
    assert_same_rows(rows_of_df(published(spark, f"{workdir}/t").drop("obs_date")), rows_of_sql(sf0001, derived.CURATE_READINGS_SQL))
