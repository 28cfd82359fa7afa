"""Missing-value and whitespace handling for exported text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, octet_length, substring, when

# Missing-value markers that spreadsheets, databases and C runtimes write to CSV files.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All 29 whitespace characters; the ideographic space U+3000 has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def quoted(name: str) -> str:
    """Quote a column name from the data so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make names case-insensitively unique by appending the position to duplicate or empty ones."""
    seen, unique_names = {""}, []
    for position, name in enumerate(names, 1):
        while name.casefold() in seen:
            name += f"_{position}"
        seen.add(name.casefold())
        unique_names.append(name)
    return unique_names


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals, avoiding one JVM call per element."""
    return ", ".join(
        "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" for text in values
    )


def text_array(values: Iterable[str]) -> Column:
    """Build a string array literal."""
    return expr(f"CAST(array({to_sql_literals(values)}) AS ARRAY<STRING>)")


def is_present(text: Column) -> Column:
    """Check that untrimmed text is neither empty nor a missing-value marker; null if it is null."""
    exceeds_marker_length = octet_length(text) > max(map(len, MISSING_MARKERS))
    return exceeds_marker_length | ~text.isin("", *MISSING_MARKERS)


def is_missing(text: Column) -> Column:
    """Check whether text is null, empty or an exact missing-value marker. Never returns null."""
    return ~is_present(text).eqNullSafe(True)


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return when(is_present(text), text)


def has_ends_between(text: Column, low: str, high: str) -> Column:
    """Check whether the first and last characters are in an ASCII range, using only two bytes."""
    last_byte = substring(text.cast("binary"), -1, 1)
    first_in_range = (text >= low) & (text < chr(ord(high) + 1))
    return first_in_range & last_byte.between(low.encode(), high.encode())


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only strips ASCII spaces.

    Trimming by a character set is slow, so it is skipped when both ends are visible ASCII.
    """
    is_trimmed = has_ends_between(text, "!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def build_padded_pattern(pattern: str) -> str:
    """Build an anchored regex that matches `pattern` with optional surrounding whitespace."""
    return rf"^[{WHITE_SPACE}]*+(?:{pattern})[{WHITE_SPACE}]*+\z"


def tidied(text: Column) -> Column:
    """Trim text, or return null if missing. Whitespace-only text becomes an empty string."""
    return when(is_present(text), trimmed(text))
