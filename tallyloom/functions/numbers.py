"""Numeric string parsing and exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    regexp_replace,
    when,
)

from tallyloom.functions.text import WHITE_SPACE, has_ends_between, build_padded_pattern

_INTEGER = r"[+-]?\d++"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Spark's decimal cast rejects `0e99` and takes minutes on `1e-99999999`. Both should parse as zero.
_ZERO_WITH_EXPONENT = r"^[^1-9]*[eE]|[eE]-0*+\d{6}"


def is_number(text: Column) -> Column:
    """Check whether trimmed text is ASCII digits with optional sign, decimal point and exponent."""
    return text.rlike(build_padded_pattern(_NUMBER))


def is_integer(text: Column) -> Column:
    """Check whether trimmed text is a number with no decimal point or exponent."""
    return text.rlike(build_padded_pattern(_INTEGER))


def money(text: Column) -> Column:
    """Parse text as decimal(18,2), rounding half away from zero; return null for invalid input.

    Amounts use decimals because floating-point sums vary with partitioning.
    """
    return _normalize_for_decimal_cast(text).try_cast("decimal(18,2)")


def parse_whole_number(text: Column) -> Column:
    """Parse text like `2`, `2.0` or `2e3` as long; null if invalid, fractional or out of range."""

    def significant_digits(number: Column) -> Column:
        return btrim(regexp_replace(number, "[eE].*|[^0-9]", ""), lit("0"))

    # The cast silently rounds off the fraction, so compare significant digits to detect rounding.
    value = _normalize_for_decimal_cast(text).try_cast("decimal(20)").try_cast("long")
    value_str = value.cast("string")
    is_canonical = (text == value_str) | (text == concat(value_str, lit(".0")))
    return when(
        is_canonical | (significant_digits(text) == significant_digits(value_str)),
        value,
    )


def _normalize_for_decimal_cast(text: Column) -> Column:
    """Normalize text so the decimal cast accepts it exactly when numeric, preserving its value."""
    # Fast path: without padding, exponents or non-ASCII digits, the cast validates the input, so
    # skip the regex. Failed casts are slow, so common invalid values are excluded here too.
    is_plain = has_ends_between(text, "-", "9") & (octet_length(text) == length(text))
    for character in "eE,":
        is_plain &= ~text.contains(character)
    return (
        when(is_plain, text)
        .when(~is_number(text), None)
        .when(text.rlike(_ZERO_WITH_EXPONENT), "0")
        .otherwise(btrim(text, lit(WHITE_SPACE)))
    )


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts as decimal(38,2), returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0)).cast("decimal(38,2)")


def sum_counts(count: Column | str) -> Column:
    """Sum counts, returning 0 for empty or all-null input."""
    return coalesce(F.sum(count), lit(0))


def blend_estimates(group_estimate: Column, prior: Column, weight: Column) -> Column:
    """Shrink a group estimate toward the prior, giving the group a `weight` between 0 and 1."""
    return prior + coalesce(weight * (group_estimate - prior), lit(0))


def percentage(part: Column, total: Column, decimals: int = 1) -> Column:
    """Return `part` as a percentage of `total`, rounded half up, or 0 if `total` is 0.

    Integer division avoids floating-point error on exact rounding ties such as 1/16.
    """
    scale = 10**decimals
    rounded = call_function("div", part * (200 * scale) + total, total * 2)
    return when(total > 0, rounded / scale).otherwise(0.0)
