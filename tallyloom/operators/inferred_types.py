"""Infer numeric types for string columns from their values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tallyloom.functions.numbers import is_integer, is_number
from tallyloom.functions.text import is_missing, quoted, tidied

# Ordered from narrowest to widest.
_TYPES = ("long", "double", "string")


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of `columns` to long or double if all its non-missing values fit.

    Long accepts 64-bit integers with no decimal point or exponent; double accepts any finite
    number. Columns with any other value, or with no values, are unchanged. `df` is scanned twice.
    """
    if not columns:
        return df
    type_ranks = []
    for col in map(F.col, map(quoted, columns)):
        is_long = is_integer(col) & tidied(col).try_cast("long").isNotNull()
        is_double = is_number(col) & (
            F.abs(tidied(col).try_cast("double")) < float("inf")
        )
        rank = (
            when(is_missing(col), None).when(is_long, 0).when(is_double, 1).otherwise(2)
        )
        type_ranks.append(coalesce(F.max(rank), lit(2)))
    types = {
        name: _TYPES[rank] for name, rank in zip(columns, df.agg(*type_ranks).first())
    }
    numeric = {name: dtype for name, dtype in types.items() if dtype != "string"}
    return df.withColumns(
        {n: tidied(F.col(quoted(n))).cast(dtype) for n, dtype in numeric.items()}
    )
