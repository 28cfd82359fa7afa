"""The queries restated in plain DuckDB SQL, a readable definition that tests compare them with.

Each `.sql` file in the package is one SELECT over the input tables. It may use any other file's
name as a table, and the shorthands below with a column as their argument.
"""

import re
from collections.abc import Iterator
from pathlib import Path

from tallyloom.functions.text import MISSING_MARKERS, WHITE_SPACE

PACKAGE_FOLDER = Path(__file__).parent

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_WHITESPACE_SQL = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
)

# Each shorthand may use the ones after it; `$x` stands for the column.
SQL_MACROS = {
    "money": "CASE WHEN is_number($x) THEN TRY_CAST(trimmed($x) AS DECIMAL(18, 2)) END",
    "is_number": f"regexp_full_match(trimmed($x), '{_NUMBER_PATTERN}')",
    "iso_time": (
        f"CASE WHEN regexp_full_match(trimmed($x), '{_ISO_TIMESTAMP_PATTERN}') AND trimmed($x) >= '0001'"
        " THEN TRY_CAST(trimmed($x) AS TIMESTAMP) END"
    ),
    "tidied": "CASE WHEN present($x) IS NOT NULL THEN trimmed($x) END",
    "present": f"CASE WHEN $x NOT IN ('', {_MISSING_MARKERS_SQL}) THEN $x END",
    "trimmed": f"trim($x, {_WHITESPACE_SQL})",
    "bucket": "(('0x' || md5($x)[1:8])::BIGINT % 1000)",
}


def build_statement(name: str, *more_folders: Path) -> str:
    """The named file as one statement, with all that it uses as common table expressions."""
    files = {
        path.stem: path
        for f in (PACKAGE_FOLDER, *more_folders)
        for path in f.rglob("*.sql")
    }
    bodies = dict(_resolve_dependencies(name, files))
    tables = ",\n".join(f"{table} AS (\n{body})" for table, body in bodies.items())
    text = f"WITH {tables}\nSELECT * FROM {name}"
    for shorthand, meaning in SQL_MACROS.items():
        replacement = meaning.replace("\\", r"\\").replace("$x", r"\1")
        text = re.sub(rf"\b{shorthand}\(([\w.]+)\)", replacement, text)
    return text


def _resolve_dependencies(
    name: str, files: dict[str, Path]
) -> Iterator[tuple[str, str]]:
    body = files[name].read_text(encoding="utf-8")
    for used in re.findall(r"\b(?:FROM|JOIN) (\w+)", body):
        if used in files:
            yield from _resolve_dependencies(used, files)
    yield name, body
