"""Strict single-line CSV parsing that, unlike Spark's reader, detects malformed quoting.

A field that starts with a quote must end with a closing quote and escape embedded quotes by
doubling them. Elsewhere, quotes and backslashes are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on very long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",][^,]*+)?+'


def is_well_quoted(line: Column) -> Column:
    """Check whether every quoted field in the line is properly closed."""
    return line.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether an otherwise valid line ends in an unterminated quoted field."""
    return line.rlike(rf'^(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    tokens = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    fast_path = when(~line.contains('"'), split(line, ","))
    return fast_path.when(is_well_quoted(line), transform(tokens, _unquote))


def header_fields(line: Column) -> Column:
    """Parse column names from a header line; return an empty array if it is empty or malformed."""
    text = regexp_replace(line, f"^{_BYTE_ORDER_MARK}", "")
    return coalesce(when(text != "", csv_fields(text)), array().cast("array<string>"))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
