"""Response parsing, rejects and request URLs."""

from __future__ import annotations

import datetime as _dt

import pytest

from tests.compare import assert_same_rows, rows_of_df, rows_of_sql


def _form_encode(text: str) -> str:
    out = []
    for b in text.encode("utf-8"):
        ch = chr(b)
        if ch.isascii() and (ch.isalnum() or ch in "-_.*"):
            out.append(ch)
        elif ch == " ":
            out.append("+")
        else:
            out.append("%%%02X" % b)
    return "".join(out)


WEATHER_CASES = [
    # Made-up response bodies for the test.
    (1, 200, '{"dt":1706184000,"main":{"temp":3.5},"weather":[{"description":"light rain"},{"description":"mist"}]}', None, None),
    (2, 200, '{"dt":1706184000,"main":{"temp":7},"weather":[{"description":"clear sky"}],"extra":1}', None, None),
    (3, 200, '{"dt":1706184000,"main":{"temp":1.0},"weather":[]}', None, "bad_payload"),
    (4, 200, '{"dt":1706184000,"weather":[{"description":"mist"}]}', None, "bad_payload"),
    (5, 200, '{"dt":1706184000,"main":{"temp":null},"weather":[{"description":"mist"}]}', None, "bad_payload"),
    (6, 200, '{"dt":17061', None, "bad_payload"),
    (7, 429, '{"cod":429}', None, "http_status"),
    (8, None, None, "timeout", "transport"),
    (9, 200, '{"dt":1706184000,"main":{"temp":2.0},"weather":[{"description":"x"}]} trailing', None, "bad_payload"),
    (10, 200, None, None, "bad_payload"),
    (11, 200, '[{"dt":1706184000}]', None, "bad_payload"),
    (12, 200, '{"dt":1706184000,"main":{"temp":1.0},"weather":[{"description":"x"}]}', "reset", "transport"),
]


def _responses(spark, cases):
    return spark.createDataFrame(
        [(rid, 10 + rid, _dt.datetime(2024, 1, 25, 12), s, b, e) for rid, s, b, e, _ in cases],
        "response_id long, city_id long, fetched_at timestamp, status int, body string, error string")


GEO_CASES = [
    # Made-up geocoding bodies for the test.
    (1, 200, '[{"name":"A","lat":1,"lon":2.5,"country":"AA"},{"name":"B"}]', None, None),
    (2, 200, "[]", None, "no_match"),
    (3, 200, '{"message":"bad key"}', None, "bad_payload"),
    (4, 200, '[{"name":"A","lat":1', None, "bad_payload"),
    (5, 200, '[{"name":"A","country":"AA"}]', None, "bad_payload"),
    (6, 401, '{"cod":401}', None, "http_status"),
    (7, None, None, "refused", "transport"),
    (8, 200, "[null]", None, "bad_payload"),
]


def test_coordinate_text_is_shortest_plain_decimal(spark):
    from weatherlens.functions.urls import coordinate_text
    vals = [-0.00098, 0.0001234567, 61.4427, -71.2043, 0.001, 179.9999999, -89.5, None]
    rows = spark.createDataFrame([(v,) for v in vals], "v double").select(
        "v", coordinate_text("v").alias("s")).collect()
    for r in rows:
        if r.v is None:
            assert r.s is None
        else:
            assert float(r.s) == r.v and "E" not in r.s
            assert r.s == repr(r.v) or abs(r.v) < 1e-3
