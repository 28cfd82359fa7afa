"""Read and write UTF-8 CSV files with headers, preserving values exactly."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    format_string,
    left,
    lit,
    raise_error,
    when,
)

from tallyloom.errors import UnreadableSourceError
from tallyloom.functions.text import deduplicate_column_names, text_array
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import AUXILIARY_TABLES, SOURCES, UNKNOWN
from tallyloom.sources.spec import SourceSpec
from tallyloom.sources.text_lines import read_lines, read_records
from tallyloom.storage.files import list_names

_CSV_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8"}
_MAX_ERROR_SNIPPET_LENGTH = 200


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with a folder of CSV files. Nulls and empty strings become empty fields."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        path,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, with all columns as strings.

    Records end with LF or CRLF, and blank lines are skipped. Empty fields become null, and short
    records are padded with nulls. Parsing rules do not depend on file size, and large files are
    read in parallel even if they contain multiline fields.

    Malformed data is never silently dropped. An unclosed quote raises `UnreadableSourceError`
    eagerly. Invalid quoting, extra fields or a mismatched header fail the action that reads them;
    see `refusals_as_errors_of`.
    """
    header_row, records_df = read_records(spark, path)
    if header_row is None:
        return records_df.select()
    header = header_row.fields
    if header is None or re.search("\r(?!\n)", header_row.record):
        reason = f"the header is badly quoted or ended in {header_row.file_path}"
        raise UnreadableSourceError(path.rpartition("/")[2], reason)

    fields = col("fields")
    reason = (
        when(fields.isNull(), "a record is badly quoted")
        .when(
            col("is_header") & (fields != text_array(header)), "there is another header"
        )
        .when(
            array_size(fields) > len(header),
            f"a record has more than {len(header)} fields",
        )
    )
    snippet = left("record", lit(_MAX_ERROR_SNIPPET_LENGTH))
    error_expr = raise_error(
        format_string("%s in %s: %s", reason, "file_path", snippet)
    )
    validated = when(reason.isNotNull(), error_expr).when(
        ~col("is_header"), array(fields)
    )
    # Unlike a projected column, the input to explode is evaluated exactly once for every record.
    fields_df = records_df.select(explode(validated).alias("fields"))
    value_exprs = (
        f"nullif(get(fields, {position}), '')" for position in range(len(header))
    )
    return fields_df.selectExpr(*value_exprs).toDF(*deduplicate_column_names(header))


@contextmanager
def refusals_as_errors_of(spec: SourceSpec) -> Iterator[None]:
    """Re-raise `read_csv` parse errors as an `UnreadableSourceError` that names the source."""
    try:
        yield
    except UnreadableSourceError as error:
        raise UnreadableSourceError(spec.name, error.problem) from error
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        reason = error.getMessageParameters()["errorMessage"]
        raise UnreadableSourceError(spec.name, reason) from error


def _file_name_pattern(spec: SourceSpec) -> str:
    """Return a regex for CSV file names that contain the source name as a whole word."""
    return rf"(?i)(?<![a-z]){re.escape(spec.name)}(?![a-z]).*\.csv(\.\w+)?$"


def list_csv_exports(spark: SparkSession, folder: str, spec: SourceSpec) -> list[str]:
    """List the entries in a folder that are candidates for a source's export.

    Exact matches take precedence, such as `orders.csv` or `orders` for the source "orders".
    Otherwise, any CSV file with that word in its name matches, such as `shop_orders_2024.csv.gz`,
    unless the file name also contains the name of another auxiliary table.
    """
    names = [
        name for name in list_names(spark, folder) if not name.startswith((".", "_"))
    ]
    exact = [
        name for name in names if re.fullmatch(rf"(raw_)?{spec.name}(\.csv)?", name)
    ]
    exclude_pattern = "|".join(
        table.name for table in AUXILIARY_TABLES if table is not spec
    )
    candidates = (
        name for name in names if not re.search(exclude_pattern, name, re.IGNORECASE)
    )
    return exact or [
        name for name in candidates if re.search(_file_name_pattern(spec), name)
    ]


def locate_csv_export(spark: SparkSession, folder: str, spec: SourceSpec) -> str:
    """Return the path of a source's export, raising unless the folder has exactly one match."""
    matches = list_csv_exports(spark, folder, spec)
    if not matches:
        raise UnreadableSourceError(
            spec.name, f"{folder} holds no CSV export with that name"
        )
    if len(matches) > 1:
        raise UnreadableSourceError(
            spec.name, f"{folder} holds several: {', '.join(matches)}"
        )
    return f"{folder}/{matches[0]}"


def read_csv_export(spark: SparkSession, folder: str, spec: SourceSpec) -> DataFrame:
    """Read a source's CSV export as strings and check that it has the required columns."""
    try:
        with refusals_as_errors_of(spec):
            raw_df = read_csv(spark, locate_csv_export(spark, folder, spec))
    except AnalysisException as error:
        raise UnreadableSourceError(spec.name, str(error)) from error
    spec.require_columns(raw_df.columns)
    return raw_df


def read_csv_exports(
    spark: SparkSession, folder: str, specs: Sequence[SourceSpec] = SOURCES
) -> dict[SourceSpec, DataFrame]:
    """Read CSV exports from a folder concurrently, defaulting to all five sources."""
    reads = (partial(read_csv_export, spark, folder, spec) for spec in specs)
    return dict(zip(specs, run_concurrently(spark, reads)))


def write_csv_exports(exports: Mapping[SourceSpec, DataFrame], folder: str) -> None:
    """Write exports in the folder layout that `read_csv_exports` expects."""
    spark = next(iter(exports.values())).sparkSession
    writes = (
        partial(write_csv, df, f"{folder}/{spec.name}") for spec, df in exports.items()
    )
    run_concurrently(spark, writes)


def read_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files into the one-row-per-line DataFrame that `Delivery` expects.

    Each file is assigned to the first source that matches its name, or to 'unknown' if none does.
    """
    file_name = expr(
        "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))"
    )
    matches = (
        when(file_name.rlike(_file_name_pattern(spec)), spec.name) for spec in SOURCES
    )
    return read_lines(spark, folder).select(
        file_name.alias("file_name"),
        coalesce(*matches, lit(UNKNOWN)).alias("source_name"),
        "line_no",
        "line_text",
    )
