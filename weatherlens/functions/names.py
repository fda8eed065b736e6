"""Place names in one written form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_name(text: str | None) -> str | None:
    """A typed name composed, in lower case and with single blanks between its words.

    Names that differ only in case, in composed or separate accents or in white space (tabs and
    no-break spaces are some) get the same form. Lower-casing can separate accents anew, so
    composition comes last, too.
    """
    if text is None:
        return None
    lower = unicodedata.normalize("NFC", text).lower()
    return " ".join(unicodedata.normalize("NFC", lower).split())


@F.pandas_udf(T.StringType())
def plain_names(texts: pd.Series) -> pd.Series:
    """``plain_name`` of a column; Spark has no function for Unicode composition."""
    return texts.map(plain_name)
