"""String predicates over weather descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading counts as rainy when its description contains this lower-case
# substring, compared case-sensitively ("light rain" yes, "Rain" no).
RAIN_MARKER = "rain"


def is_rainy(description: str | Column = "description") -> Column:
    """True for descriptions containing ``rain``; NULL descriptions never match.

    ``contains`` is handed to the Parquet reader as a ``StringContains``
    filter and stays inside whole-stage code generation.
    """
    c = F.col(description) if isinstance(description, str) else description
    return c.contains(RAIN_MARKER)
