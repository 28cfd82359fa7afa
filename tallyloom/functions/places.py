"""Normalize place names for matching regardless of accents, hyphens and spacing."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, pandas_udf, regexp_replace

from tallyloom.functions.text import WHITE_SPACE


def strip_accents(text: Column) -> Column:
    """Apply Unicode NFD normalization and remove combining marks.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct values only.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    @pandas_udf("string")
    def strip_marks(values: pd.Series) -> pd.Series:
        decomposed = values.str.normalize("NFD")
        characters = set("".join(decomposed.dropna()))
        marks = [ord(c) for c in characters if unicodedata.category(c).startswith("M")]
        return decomposed.str.translate(dict.fromkeys(marks))

    return strip_marks(text)


def place_key(name: Column) -> Column:
    """Build a match key: strip accents, collapse spaces and hyphens to one space, and trim."""
    return btrim(regexp_replace(strip_accents(name), "[ -]+", " "), lit(WHITE_SPACE))
