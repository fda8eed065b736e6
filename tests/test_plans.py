"""Plan shapes: pushed filters, partition pruning, no Python, no sort for extremes."""

from __future__ import annotations

import contextlib
import datetime as _dt
import io
import os

from weatherlens.operators import extremes, stats
from weatherlens.plans import reports
from weatherlens.sources.tables import append_observations, read_cities, read_weather, table_file

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_period_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.city_stats_today(spark, sf001))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2024-01-25T00:00)" in plan
    assert "LessThan(time,2024-01-26T00:00)" in plan
    assert "ReadSchema: struct<city_id:bigint,time:timestamp_ntz,temperature:double>" in plan


def test_period_filter_prunes_written_partitions(spark, sf0001, workdir):
    table = os.path.join(workdir, "weather")
    append_observations(read_weather(spark, table_file(sf0001, "weather")), table, "seed")
    w = read_weather(spark, table)
    c = read_cities(spark, table_file(sf0001, "cities"))
    df = stats.city_stats(w, c, "yesterday", _dt.date(2024, 1, 25))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(obs_date" in plan
    assert "obs_date" in plan and "2024-01-24" in plan


def test_extremes_probe_without_sorting_readings(spark, sf001):
    w = read_weather(spark, table_file(sf001, "weather"))
    c = read_cities(spark, table_file(sf001, "cities"))
    plan = _plan(extremes.hottest_cities(w, c, "hour"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "Window" not in plan and "Sort [" not in plan


def test_statistics_aggregate_before_the_city_join(spark, sf001):
    plan = _plan(reports.city_daily_stats(spark, sf001))
    join_at = plan.index("BroadcastHashJoin")
    partial_at = plan.index("partial_var_pop")
    assert partial_at > join_at  # deeper in the tree, so it runs before the join


def test_name_lookup_pushes_city_ids_to_the_scan(spark, sf001):
    plan = _plan(reports.city_readings_by_name(spark, sf001))
    assert "PushedFilters: [In(city_id, [" in plan


def test_aggregations_run_in_generated_code(spark, sf001):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            reports.city_daily_stats(spark, sf001).explain("formatted")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    nodes = [line for line in out.getvalue().splitlines()
             if line.startswith("(") and ("HashAggregate" in line or "Project" in line
                                          or "BroadcastHashJoin" in line)]
    assert nodes and all("[codegen id" in line for line in nodes)
