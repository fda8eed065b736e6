"""Backups written by hand for the test, read back as tables."""

from __future__ import annotations

import datetime as _dt
import os

import pytest

from weatherlens.sources import sql_dump
from weatherlens.sources.published import published
from weatherlens.sources.sql_dump import import_dump
from weatherlens.sources.tables import read_cities

DUMP = r"""SET client_encoding = 'UTF8';
\.
COPY public.notes (note) FROM stdin;
COPY public.weather (city_id, "time", temperature, description) FROM stdin;
1	2024-01-01 00:00:00	1	not a reading
\.
COPY public.weather (city_id, "time", temperature, description) FROM stdin;
7	2024-03-31 02:30:00	-0.1	a\\nb\nc\\\\t\\\td
7	2024-03-31 02:30:00	-0.1	a\\nb\nc\\\\t\\\td
8	2024-01-25 13:10:00.123456	1e-07	\N
\N	2024-01-25 13:10:00	\N	
8	2024-01-25 13:10:00	NaN	\\N
8	2024-01-25 13:10:00	Infinity	 Łódź\r\v 
8	2024-01-25	1	no time of day
8	2024-01-25 13:10:00	warm	no number
8	2024-01-25 13:10:00	1
8	2024-01-25 13:10:00	1	one	more
\.
COPY public.cities (city_id, name, latitude, longtitude, country) FROM stdin;
7	Norvik	1.25	-2.5	\N
x	Norvik	1.25	-2.5	\N
\.
8	2024-01-25 13:10:00	1	outside
"""
T1, T2 = _dt.datetime(2024, 3, 31, 2, 30), _dt.datetime(2024, 1, 25, 13, 10)


def test_rows_of_blocks_and_nothing_else(spark, workdir):
    os.mkdir(os.path.join(workdir, "dumps"))
    with open(os.path.join(workdir, "dumps", "a.sql"), "w", encoding="utf-8", newline="") as f:
        f.write(DUMP)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64b")  # splits everywhere, within blocks too
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        for _ in range(2):  # a second import replaces the first
            rows = import_dump(spark, os.path.join(workdir, "dumps"), os.path.join(workdir, "out")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    text = "a\\nb\nc\\\\t\\\td"
    wanted = [(7, T1, -0.1, text)] * 2 + [(8, T2.replace(microsecond=123456), 1e-07, None), (None, T2, None, ""),
                                          (8, T2, float("nan"), "\\N"), (8, T2, float("inf"), " Łódź\r\v ")]
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, wanted))
    assert [tuple(r) for r in read_cities(spark, os.path.join(workdir, "out", "cities")).collect()] == [(7, "Norvik", 1.25, -2.5, None)]
    bad = published(spark, os.path.join(workdir, "out", "quarantine")).groupBy("table").count().collect()
    assert {r["table"]: r["count"] for r in bad} == {"weather": 4, "cities": 1}


def test_lines_are_taken_apart_once(spark, workdir, monkeypatch):
    path, plans = os.path.join(workdir, "a.sql"), []
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(DUMP)
    for name in ("append_observations", "append_cities", "publish"):
        def noted(rows, *rest, write=getattr(sql_dump, name)):
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
            return write(rows, *rest)
        monkeypatch.setattr(sql_dump, name, noted)
    import_dump(spark, path, os.path.join(workdir, "out"))
    assert len(plans) == 3 and not any("split(" in p for p in plans)


def test_a_backup_cut_short_is_an_error(spark, workdir):
    path = os.path.join(workdir, "a.sql")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(DUMP[:DUMP.index("8\t2024-01-25\t")])
    with pytest.raises(ValueError, match="weather"):
        import_dump(spark, path, os.path.join(workdir, "out"))
    assert not os.path.exists(os.path.join(workdir, "out"))


def test_empty_blocks_give_empty_tables(spark, workdir):
    path = os.path.join(workdir, "a.sql")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('COPY public.weather (city_id, "time", temperature, description) FROM stdin;\n\\.\n')
    assert import_dump(spark, path, os.path.join(workdir, "out")).isEmpty()
