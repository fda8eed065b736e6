"""Properties against brute-force answers on small generated tables."""

from __future__ import annotations

import datetime as _dt
import math
import statistics
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from weatherlens.operators import extremes, rain, stats

BASE = _dt.datetime(2024, 1, 22, 0, 0)
CITIES = [(1, "Berlin", "DE"), (2, "Hamburg", "DE"), (3, "Madrid", "ES"),
          (4, "Paris", "FR"), (5, "Berlin", "US"), (6, "Oslo", None)]
DESCRIPTIONS = ["light rain", "Rain", "clear sky", "rain and snow", None, "drizzle"]

reading = st.tuples(
    st.sampled_from([1, 2, 3, 5, 6, 99]),
    st.integers(min_value=0, max_value=4 * 24 * 60 - 1),
    st.one_of(st.none(), st.integers(min_value=-30, max_value=30).map(lambda x: x / 2)),
    st.sampled_from(DESCRIPTIONS),
)
tables = st.lists(reading, min_size=1, max_size=40)


def _frames(spark, rows, partitions):
    data = [(c, BASE + _dt.timedelta(minutes=m), t, d) for c, m, t, d in rows]
    w = spark.createDataFrame(
        data, "city_id long, time timestamp_ntz, temperature double, description string"
    ).repartition(partitions)
    c = spark.createDataFrame(CITIES, "city_id long, name string, country string")
    return data, w, c


def _bucket(t: _dt.datetime, grain: str) -> _dt.datetime:
    if grain == "hour":
        return t.replace(minute=0, second=0, microsecond=0)
    day = t.replace(hour=0, minute=0, second=0, microsecond=0)
    if grain == "day":
        return day
    return day - _dt.timedelta(days=day.weekday())


def _brute_extremes(data, grain, pick):
    names = {c: n for c, n, _ in CITIES}
    buckets = defaultdict(list)
    for c, t, temp, _ in data:
        if temp is not None:
            buckets[_bucket(t, grain)].append((c, temp))
    out = []
    for b, rows in buckets.items():
        m = pick(temp for _, temp in rows)
        out += [(b, m, names[c]) for c, temp in rows if temp == m and c in names]
    return Counter(out)


SETTINGS = dict(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@settings(**SETTINGS)
@given(rows=tables, partitions=st.integers(min_value=1, max_value=5),
       grain=st.sampled_from(["hour", "day", "week"]))
def test_extremes_equal_brute_force(spark, rows, partitions, grain):
    data, w, c = _frames(spark, rows, partitions)
    hot = Counter(tuple(r) for r in extremes.hottest_cities(w, c, grain).collect())
    cold = Counter(tuple(r) for r in extremes.coldest_cities(w, c, grain).collect())
    assert hot == _brute_extremes(data, grain, max)
    assert cold == _brute_extremes(data, grain, min)


@settings(**SETTINGS)
@given(rows=tables, partitions=st.integers(min_value=1, max_value=5))
def test_city_stats_equal_brute_force(spark, rows, partitions):
    data, w, c = _frames(spark, rows, partitions)
    as_of = _dt.date(2024, 1, 24)
    got = {r.name: r for r in stats.city_stats(w, c, "current_week", as_of).collect()}
    names = {cid: n for cid, n, _ in CITIES}
    groups = defaultdict(list)
    for cid, t, temp, _ in data:
        if cid in names and t.date() >= _dt.date(2024, 1, 22):
            groups[names[cid]].append(temp)
    assert set(got) == set(groups)
    for name, temps in groups.items():
        vals = [x for x in temps if x is not None]
        r = got[name]
        assert r.max_temp == (max(vals) if vals else None)
        assert r.min_temp == (min(vals) if vals else None)
        if len(vals) >= 2:
            assert math.isclose(r.stddev_temp, statistics.stdev(vals), rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert r.stddev_temp is None


@settings(**SETTINGS)
@given(rows=tables, partitions=st.integers(min_value=1, max_value=5))
def test_daily_rain_equal_brute_force(spark, rows, partitions):
    data, w, c = _frames(spark, rows, partitions)
    names = {cid: n for cid, n, _ in CITIES}
    want = Counter((names[cid], t.date()) for cid, t, _, d in data
                   if cid in names and d is not None and "rain" in d)
    got = {(r.name, r.day): r.rainy_hours for r in rain.rainy_hours_daily(w, c).collect()}
    assert got == dict(want)


@settings(**SETTINGS)
@given(hot=st.integers(1, 5), copies=st.integers(0, 60), others=st.lists(st.integers(1, 9), max_size=40),
       buckets=st.integers(1, 7), how=st.sampled_from(["inner", "left"]))
def test_salted_join_equals_plain_join(spark, hot, copies, others, buckets, how):
    from weatherlens.operators.joins import salted_join
    keys = [hot] * copies + others
    facts = spark.createDataFrame([(k, i) for i, k in enumerate(keys)] or [(0, -1)], "k long, v long")
    dim = spark.createDataFrame([(k, f"n{k}") for k in range(1, 7)], "k long, name string")
    plain = Counter(tuple(r) for r in facts.join(dim, "k", how).collect())
    salted = Counter(tuple(r) for r in salted_join(facts, dim, "k", how, buckets=buckets,
                                                   hot_share=0.05, sample_fraction=1.0)
                     .select("k", "v", "name").collect())
    assert salted == plain


def test_hot_keys_finds_a_key_holding_a_third_of_rows(spark):
    from weatherlens.operators.joins import hot_keys
    # Made-up rows for the test: key 1 holds a third of 30,000 rows.
    rows = spark.range(30000).selectExpr("CASE WHEN id % 3 = 0 THEN 1 ELSE 2 + id % 997 END AS k")
    found = {r.k for r in hot_keys(rows, "k").collect()}
    assert 1 in found and len(found) <= 100
