"""Helpers for timezone-naive timestamps, all independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    left,
    lit,
    regexp_replace,
    rpad,
    substring,
    trunc,
    when,
)

from tallyloom.functions.text import WHITE_SPACE, build_padded_pattern

ISO = "ISO"

# Formats found in exports, in priority order: ambiguous dates are parsed day-first.
EXPORT_TIME_FORMATS = (
    ISO,
    "dd/MM/yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
    "dd.MM.yyyy",
)

_YEAR = r"(?!0000)\d{4}"
_ISO_PATTERN = (
    _YEAR + r"-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?"
)
_FIELD = re.compile("yyyy|MM|dd|HH|mm|ss")


def parse_time(text: Column, time_format: str = ISO) -> Column:
    """Read trimmed text as timestamp_ntz; null unless all of it fits and names a real time.

    `ISO` is a date, alone or with a time and up to six fraction digits. Any other format is built
    from yyyy, MM, dd and optionally HH, mm and ss. Such text is rearranged into ISO form, because
    `try_to_timestamp` goes through the session's zone and shifts times that daylight saving skips.
    """
    iso_text = (
        _extract_iso_text(text)
        if time_format == ISO
        else _reformat_as_iso(text, time_format)
    )
    return iso_text.try_cast("timestamp_ntz")


def _extract_iso_text(text: Column) -> Column:
    exact_match = when(text.rlike(rf"^{_ISO_PATTERN}\z"), text)
    return exact_match.when(
        text.rlike(build_padded_pattern(_ISO_PATTERN)), btrim(text, lit(WHITE_SPACE))
    )


def _reformat_as_iso(text: Column, time_format: str) -> Column:
    fields = _FIELD.findall(time_format)
    if not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(f"time format {time_format!r} needs yyyy, MM and dd")
    field_patterns = {
        field: f"({_YEAR})" if field == "yyyy" else r"(\d\d)" for field in fields
    }
    regex = build_padded_pattern(
        _FIELD.sub(lambda m: field_patterns[m[0]], re.escape(time_format))
    )
    group_refs = {field: f"${index}" for index, field in enumerate(fields, 1)}
    iso_template = _FIELD.sub(
        lambda m: group_refs.get(m[0], "00"), "yyyy-MM-dd HH:mm:ss"
    )
    # Check for a separator first: it is much cheaper than the regex and rejects most non-matches.
    is_match = text.contains(_FIELD.sub("", time_format)[:1]) & text.rlike(regex)
    return when(is_match, regexp_replace(text, regex, iso_template))


def parse_first_matching_format(text: Column, formats: Sequence[str]) -> Column:
    """Parse a timestamp using the first matching format, or return null if none match."""
    return coalesce(*(parse_time(text, time_format) for time_format in formats))


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format a timestamp as a string with exactly six fractional digits."""
    text = timestamp.cast("string")
    return concat(left(text, lit(19)), lit("."), rpad(substring(text, 21, 6), 6, "0"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from `start` to `end` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM, or return 'none' if it is null."""
    return coalesce(substring(timestamp.cast("date").cast("string"), 1, 7), lit("none"))
