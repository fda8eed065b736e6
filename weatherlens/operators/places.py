"""Places that are known under several ids or names.

A geocoder answers each request on its own, so one place can enter the city
table twice, and one name is asked for in many spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlens.functions.names import plain_names
from weatherlens.operators.joins import lookup_join
from weatherlens.operators.payloads import NO_MATCH, classify_geocodes, parse_geocodes


def _place() -> Column:
    """What makes two rows one place, or NULL for a row without a name or coordinates.

    As parts of one value, a missing country equals a missing country.
    """
    whole = F.col("name").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return F.when(whole, F.struct("name", "latitude", "longitude", "country")).alias("place")


def kept_cities(cities: DataFrame) -> DataFrame:
    """``city_id`` and the id that its place keeps: the smallest of all rows with equal
    name, coordinates and country. Rows without a name or coordinates keep their own."""
    places = cities.select("city_id", _place())
    repeated = (places.where("place is not null").groupBy("place")
                .agg(F.min("city_id").alias("kept_id"), F.max("city_id").alias("last_id"))
                .where("last_id > kept_id").drop("last_id"))
    return lookup_join(places, repeated, "place", "left").select(
        "city_id", F.coalesce("kept_id", "city_id").alias("kept_id"))


def under_kept_ids(readings: DataFrame, kept: DataFrame) -> DataFrame:
    """Readings with their city's kept id; those of unknown cities stay as they are."""
    moved = kept.where("kept_id < city_id")
    joined = lookup_join(readings, moved, "city_id", "left")
    return joined.select(*[F.coalesce("kept_id", "city_id").alias(c) if c == "city_id" else F.col(c) for c in readings.columns])


def named_requests(place_queries: DataFrame) -> DataFrame:
    """Requests with their name in one written form; requests without a name drop out."""
    named = place_queries.select("request_id", "query", plain_names("query").alias("typed_name"))
    return named.where("typed_name != ''")


def geocode_backlog(place_queries: DataFrame, responses: DataFrame) -> DataFrame:
    """Names without an answer, each with its first request and the number of requests and attempts.

    A name is answered by a usable match or by the service's word that it knows no such place.
    Responses are counted per request before they meet the names.
    """
    answer = F.col("reason").isNull() | (F.col("reason") == NO_MATCH)
    tried = classify_geocodes(responses).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(answer).alias("settled"))
    requests = named_requests(place_queries).groupBy("typed_name", "request_id").agg(
        F.count(F.lit(1)).alias("requests"), F.min("query").alias("query"))
    names = requests.join(tried, "request_id", "left").groupBy("typed_name").agg(
        F.min(F.struct("request_id", "query")).alias("first"), F.sum("requests").alias("requests"),
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"), F.max("settled").alias("settled"))
    return names.where(~F.coalesce("settled", F.lit(False))).select("first.request_id", "first.query", "requests", "attempts")


def place_names(place_queries: DataFrame, responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Typed names, the city each was answered with, and the number of such answers.

    A place that was loaded twice counts under its smallest id.
    """
    places = cities.groupBy(_place()).agg(F.min("city_id").alias("city_id")).where("place is not null")
    matches = parse_geocodes(responses).groupBy("request_id", _place()).agg(F.count(F.lit(1)).alias("answers"))
    answered = lookup_join(matches, places, "place").select("request_id", "city_id", "answers")
    names = named_requests(place_queries).select("request_id", "typed_name").distinct()
    return names.join(answered, "request_id").groupBy("typed_name", "city_id").agg(F.sum("answers").alias("answers"))
