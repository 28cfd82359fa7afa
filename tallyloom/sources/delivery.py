"""Parse and validate a delivery of heterogeneous CSV files, stored with one row per line.

Line 1 of a file is its header and every later non-empty line is a record. Fields are mapped to
columns by name, using each file's own header. Lines are parsed in their existing partitions, so one
large file is no slower than many small ones.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    lower,
    map_from_arrays,
    transform,
    try_element_at,
    when,
)

from tallyloom.functions.csv_text import csv_fields, header_fields
from tallyloom.functions.text import is_present, null_if_missing, text_array, trimmed
from tallyloom.operators.cleaning import typed
from tallyloom.operators.skew import LookupTable
from tallyloom.sources.catalog import SOURCES
from tallyloom.sources.spec import MoneyRule, ColumnRule, SourceSpec, TimestampRule

FILE_KEY_COLUMNS = ("file_name", "source_name")
LINE_KEY_COLUMNS = ("file_name", "line_no")
QUARANTINE_REASONS = ("file_rejected", "malformed", "bad_value")

_IS_RECORD = "line_no > 1 AND line_text != ''"


class Delivery:
    """File-level and record-level views of a DataFrame of lines (see `EXPORT_LINES_SCHEMA`).

    Args:
        lines_df: The input lines, which are scanned multiple times.
        specs: The recognized sources. Files from any other source are rejected.
        aliases: If given, header names are trimmed, lowercased and then renamed by this mapping.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        specs: Sequence[SourceSpec] = SOURCES,
        aliases: Mapping[str, str] | None = None,
    ):
        self._lines = lines_df
        self._specs = specs
        self._required = names_by_source({spec: spec.required for spec in specs})
        self._headers = LookupTable(self._read_headers(aliases), FILE_KEY_COLUMNS)

    def _read_headers(self, aliases: Mapping[str, str] | None) -> DataFrame:
        raw_header = col("as_written")
        header = (
            raw_header if aliases is None else _normalize_header(raw_header, aliases)
        )
        return (
            self._lines.where("line_no = 1")
            .withColumn("as_written", header_fields(col("line_text")))
            .select(
                *FILE_KEY_COLUMNS,
                header.alias("header"),
                self._is_complete(header).alias("accepted"),
                self._is_complete(raw_header).alias("accepted_as_written"),
            )
        )

    def _is_complete(self, header: Column) -> Column:
        return array_size(array_except(self._required, header)).eqNullSafe(0)

    def headers(self) -> DataFrame:
        """Return the `header` and `accepted` flag of each file that has a first line."""
        return self._headers.rows

    def files(self) -> DataFrame:
        """Return one row per file with its `missing_columns`, `accepted` flag and `n_records`."""
        counts_df = self._lines.groupBy(*FILE_KEY_COLUMNS).agg(
            expr(f"count_if({_IS_RECORD}) AS n_records")
        )
        missing_columns = array_except(
            self._required, coalesce("header", text_array([]))
        )
        return self._headers.attach(counts_df).select(
            "source_name",
            "file_name",
            concat_ws(",", missing_columns).alias("missing_columns"),
            expr("accepted IS TRUE AS accepted"),
            "n_records",
        )

    def records(self) -> DataFrame:
        """Return each record with its `fields`, its file's `header` and a `well_formed` flag."""
        parsed_df = self._lines.where(_IS_RECORD).withColumn(
            "fields", csv_fields(col("line_text"))
        )
        well_formed = expr("(array_size(fields) = array_size(header)) IS TRUE")
        return self._headers.attach(parsed_df).withColumn("well_formed", well_formed)

    def _loadable(self, spec: SourceSpec) -> DataFrame:
        source_df = self.records().where(col("source_name") == spec.name)
        return source_df.where("accepted AND well_formed")

    def export(self, spec: SourceSpec, *extra_columns: Column | str) -> DataFrame:
        """Return well-formed records from a source's accepted files, with its declared columns.

        Values are strings, and columns missing from a file are null. `extra_columns` are selected
        from `records` and prepended to the result.
        """
        return self._loadable(spec).select(
            *extra_columns, *_extract_columns(spec.layout.names)
        )

    def good_records(self, spec: SourceSpec) -> DataFrame:
        """Return a source's typed records with file name and line number, excluding `bad_records`.

        Columns outside the source's declared schema are preserved in the `other_values` map.
        """
        validated_df = _with_unreadable_columns(self._loadable(spec), [spec])
        valid_df = validated_df.where("unreadable = ''")
        extra_names = array_except("header", text_array(spec.layout.names))
        extra_values = transform(
            extra_names, lambda name: null_if_missing(get_value_by_header(name))
        )
        records_df = valid_df.select(
            *LINE_KEY_COLUMNS,
            *_extract_columns(spec.layout.names),
            map_from_arrays(extra_names, extra_values).alias("other_values"),
        )
        return typed(records_df, spec.with_rules(file_name=ColumnRule()))

    def bad_records(self, check_values: bool = True) -> DataFrame:
        """Return invalid records, each with the first applicable reason in `QUARANTINE_REASONS`.

        With `check_values`, this includes records with an amount or timestamp that is present but
        cannot be parsed; `bad_columns` then lists the affected columns.
        """
        reason_sql = """CASE WHEN accepted IS NOT TRUE THEN 'file_rejected'
                         WHEN NOT well_formed THEN 'malformed'
                         WHEN unreadable != '' THEN 'bad_value' END"""
        return (
            _with_unreadable_columns(
                self.records(), self._specs if check_values else []
            )
            .withColumn("reason", expr(reason_sql))
            .where("reason IS NOT NULL")
            .withColumn(
                "bad_columns", expr("IF(reason = 'bad_value', unreadable, NULL)")
            )
            .select(
                "source_name", *LINE_KEY_COLUMNS, "reason", "bad_columns", "line_text"
            )
        )

    def cells(self) -> DataFrame:
        """Unpivot well-formed records into rows of `source_name`, `column_name` and `value`."""
        return (
            self.records()
            .where("well_formed")
            .selectExpr(
                "source_name", "header", "posexplode(fields) AS (position, value)"
            )
            .where("array_position(header, header[position]) = position + 1")
            .selectExpr("source_name", "header[position] AS column_name", "value")
        )


def names_by_source(names: Mapping[SourceSpec, Sequence[str]]) -> Column:
    """Return the array of names for each row's `source_name`, or null for an unlisted source."""
    cases = (
        when(col("source_name") == s.name, text_array(n)) for s, n in names.items()
    )
    return coalesce(*cases)


def get_value_by_header(name: Column | str) -> Column:
    """Return a record's value for the first header column matching `name`, or null if none does."""
    return get("fields", array_position("header", name).cast("int") - 1)


def _extract_columns(names: Iterable[str]) -> list[Column]:
    return [get_value_by_header(name).alias(name) for name in names]


def _normalize_header(header: Column, aliases: Mapping[str, str]) -> Column:
    alias_map = map_from_arrays(text_array(aliases), text_array(aliases.values()))
    normalized = transform(header, lambda name: lower(trimmed(name)))
    return transform(
        normalized, lambda name: coalesce(try_element_at(alias_map, name), name)
    )


def _with_unreadable_columns(
    records_df: DataFrame, specs: Sequence[SourceSpec]
) -> DataFrame:
    """Add `unreadable`, a sorted, comma-separated list of unparseable money/timestamp columns."""
    raw_values, parse_failures = {}, []
    for spec in specs:
        for name in sorted(
            spec.columns_with(MoneyRule) + spec.columns_with(TimestampRule)
        ):
            alias = f"_text_{len(raw_values)}"
            raw_values[alias] = when(
                col("source_name") == spec.name, get_value_by_header(name)
            )
            rule, text = spec.rules[name], col(alias)
            parsed = (
                rule.typed(text) if isinstance(rule, MoneyRule) else rule.cleaned(text)
            )
            parse_failures.append(when(is_present(text) & parsed.isNull(), name))
    # `stack` blocks predicate pushdown, which would duplicate the parsing in every filter.
    return (
        records_df.withColumns(raw_values)
        .withColumn("unreadable", concat_ws(",", *parse_failures))
        .selectExpr(*records_df.columns, "stack(1, unreadable) AS unreadable")
    )
