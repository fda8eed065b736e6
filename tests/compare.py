"""Order-insensitive comparison of Spark results with DuckDB SQL answers."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("cities", "weather", "weather_responses", "place_queries", "geocode_responses")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_sql(tables_dir: str, sql: str) -> list[tuple]:
    con = duck(tables_dir)
    try:
        return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def rows_of_df(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if ordered:
        assert actual == expected
        return
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return
    missing = list((e - a).elements())
    extra = list((a - e).elements())
    if len(missing) == len(extra):
        # Rounding to 6 places can split two values that differ in the last
        # bits; pair the leftovers with a tolerance before failing.
        left = list(missing)
        for row in extra:
            hit = next((i for i, m in enumerate(left) if _close(row, m)), None)
            if hit is None:
                break
            left.pop(hit)
        else:
            return
    raise AssertionError(f"rows differ: {len(actual)} vs {len(expected)}; "
                         f"missing {missing[:5]}; unexpected {extra[:5]}")


def _close(r1: tuple, r2: tuple) -> bool:
    if len(r1) != len(r2):
        return False
    for x, y in zip(r1, r2):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6):
                return False
        elif x != y:
            return False
    return True
