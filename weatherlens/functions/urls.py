"""Request URLs for the weather and geocoding services.

URLs are built as columns so that a table of cities or place names becomes a
table of requests without leaving the JVM. The access key is never part of a
column: the transport adds it when it sends the request (see
``weatherlens.sources.fetch``), so keys cannot leak into tables, plans or
logs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_encode(text: str | Column) -> Column:
    """``application/x-www-form-urlencoded`` encoding of the UTF-8 bytes.

    Letters, digits and ``- _ . *`` stay, a blank becomes ``+`` and every
    other byte becomes ``%`` plus two upper-case hex digits. NULL stays NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.url_encode(c)


def coordinate_text(value: str | Column) -> Column:
    """Shortest decimal text of a double that reads back as the same value.

    Spark writes doubles with the fewest digits that read back exactly, but
    switches to exponent form below 0.001 in magnitude; such values go
    through a decimal cast (exact for those digits) and lose trailing zeros.
    """
    c = (F.col(value) if isinstance(value, str) else value).cast("double")
    plain = F.regexp_replace(c.cast("decimal(38,24)").cast("string"), "0+$", "")
    small = (F.abs(c) < F.lit(1e-3)) & (c != F.lit(0.0))
    return F.when(small, plain).otherwise(c.cast("string"))


def weather_request_url(base: str, latitude: str | Column = "latitude",
                        longitude: str | Column = "longitude") -> Column:
    """Current-weather request in metric units; NULL when a coordinate is NULL."""
    return F.concat(F.lit(base + "?lat="), coordinate_text(latitude),
                    F.lit("&lon="), coordinate_text(longitude),
                    F.lit("&units=metric"))


def geocode_request_url(base: str, query: str | Column = "query") -> Column:
    """Direct-geocoding request asking for one match; NULL for a NULL query."""
    return F.concat(F.lit(base + "?q="), form_encode(query), F.lit("&limit=1"))
