"""Call the weather and geocoding services from the cluster, one request per row.

A table of cities (or of place-name requests) becomes a table of landed
responses: one row per request with the HTTP status, the raw body and the
transport error, if any. Nothing is parsed here; parsing runs later on the
landed table, so a retry or a replay of the parsing never calls the
services again.

The fan-out is ``repartition(n)`` followed by ``mapInPandas``: each task
sends the requests of its rows through a *transport*, optionally with a few
concurrent connections, and paces them so the whole job stays under the
service's rate limit (``n`` tasks x ``concurrency`` x ``1 / min_interval``
requests per second at most).

A transport is any picklable callable ``transport(url) -> (status, body)``
that raises on transport failure. ``HttpTransport`` adds the access key to
the URL only at send time, so keys never appear in columns, plans or error
text (errors are reported by exception type and status only).
"""

from __future__ import annotations

import datetime as _dt
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.functions.urls import geocode_request_url, weather_request_url

Transport = Callable[[str], tuple[int, str]]

WEATHER_LANDED_SCHEMA = ("city_id long, url string, fetched_at timestamp, status int, "
                         "body string, error string")
GEOCODE_LANDED_SCHEMA = ("request_id long, query string, url string, fetched_at timestamp, "
                         "status int, body string, error string")


class HttpTransport:
    """HTTPS GET with a timeout; the key is appended as ``appid`` at send time."""

    def __init__(self, api_key: str | Callable[[], str], timeout: float = 5.0):
        self._key = api_key
        self.timeout = timeout

    def __repr__(self) -> str:
        return f"HttpTransport(timeout={self.timeout})"

    def _api_key(self) -> str:
        return self._key() if callable(self._key) else self._key

    def __call__(self, url: str) -> tuple[int, str]:
        sep = "&" if "?" in url else "?"
        full = f"{url}{sep}appid={urllib.parse.quote_plus(self._api_key())}"
        try:
            with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except Exception as err:
            # Report the failure without the URL, which carries the key.
            raise ConnectionError(type(err).__name__) from None


def _call(transport: Transport, url: str | None) -> tuple[_dt.datetime, int | None, str | None, str | None]:
    if url is None:
        return _dt.datetime.now(_dt.timezone.utc), None, None, "no request: missing url"
    try:
        status, body = transport(url)
        return _dt.datetime.now(_dt.timezone.utc), int(status), body, None
    except Exception as err:
        return _dt.datetime.now(_dt.timezone.utc), None, None, f"{type(err).__name__}: {err}"


def _fetcher(transport: Transport, concurrency: int, min_interval: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = [0.0]
        lock = threading.Lock()

        def paced(url):
            if min_interval > 0:
                with lock:
                    wait = last[0] + min_interval - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last[0] = time.monotonic()
            return _call(transport, url)

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                urls = [None if pd.isna(u) else u for u in batch["url"]]
                results = list(pool.map(paced, urls))
                out = batch.copy()
                out["fetched_at"] = pd.to_datetime([r[0] for r in results], utc=True)
                out["status"] = pd.array([r[1] for r in results], dtype="Int32")
                out["body"] = [r[2] for r in results]
                out["error"] = [r[3] for r in results]
                yield out
    return run


def fetch_observations(cities: DataFrame, transport: Transport, endpoint: str,
                       partitions: int = 8, concurrency: int = 1,
                       min_interval: float = 0.0) -> DataFrame:
    """Land one current-weather response (or transport error) per city."""
    requests = cities.select("city_id", weather_request_url(endpoint).alias("url"))
    return (requests.repartition(partitions)
            .mapInPandas(_fetcher(transport, concurrency, min_interval), WEATHER_LANDED_SCHEMA))


def geocode_places(place_queries: DataFrame, transport: Transport, endpoint: str,
                   partitions: int = 8, concurrency: int = 1,
                   min_interval: float = 0.0) -> DataFrame:
    """Land one geocoding response (or transport error) per place-name request."""
    requests = place_queries.select("request_id", "query",
                                    geocode_request_url(endpoint).alias("url"))
    return (requests.repartition(partitions)
            .mapInPandas(_fetcher(transport, concurrency, min_interval), GEOCODE_LANDED_SCHEMA))


def with_response_ids(landed: DataFrame, start: int = 0) -> DataFrame:
    """Give landed rows distinct 64-bit ids above ``start`` without a shuffle."""
    return landed.withColumn("response_id", F.monotonically_increasing_id() + F.lit(start + 1))
