"""Apply a `SourceSpec` to an export: cast types, deduplicate, clean values and filter rows."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
)

from tallyloom.functions.text import quoted, text_array, tidied
from tallyloom.operators.copies import merge_duplicates
from tallyloom.sources.spec import ColumnRule, SourceSpec, TextRule
from tallyloom.storage.scratch import Store

COPY_COUNT_COL = "_copies"
_CLEAN_KEY = "_clean_key"


# Columns are immutable and take many JVM calls to build, so cache them across jobs in a process.
@lru_cache(maxsize=1024)
def _cast_column(rule: ColumnRule, name: str) -> Column:
    return rule.typed(col(quoted(name))).alias(name)


@lru_cache(maxsize=1024)
def _clean_column(rule: ColumnRule, name: str) -> Column:
    return rule.cleaned(col(quoted(name))).alias(name)


@lru_cache(maxsize=1024)
def _cast_and_clean_column(rule: ColumnRule, name: str) -> Column:
    raw = col(quoted(name))
    value = (
        tidied(raw.cast("string"))
        if rule == TextRule()
        else rule.cleaned(rule.typed(raw))
    )
    return value.alias(name)


def build_cast_exprs(raw: DataFrame, spec: SourceSpec) -> list[Column]:
    """Build the expressions that cast each column of `raw` to its target type."""
    return [_cast_column(spec.rule_for(field), field.name) for field in raw.schema]


def clean_join_key(raw: DataFrame, spec: SourceSpec, name: str) -> Column:
    """Return an expression that casts and cleans a join key column of `raw`."""
    spec.require_columns(raw.columns)
    return _cast_and_clean_column(spec.rule_for(raw.schema[name]), name)


def pack_rows_with_key(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Pack each raw row into a struct column named after its source, alongside its cleaned key."""
    return raw.select(clean_join_key(raw, spec, spec.key), struct("*").alias(spec.name))


def unpack_rows(packed_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Extract one source's raw rows from `pack_rows_with_key` output, which may mix sources."""
    return packed_df.where(isnotnull(spec.name)).select(f"{spec.name}.*")


def typed(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Validate required columns, convert missing values to null and parse monetary amounts."""
    spec.require_columns(raw.columns)
    return raw.select(build_cast_exprs(raw, spec))


def build_cleaning_exprs(typed_df: DataFrame, spec: SourceSpec) -> dict[str, Column]:
    """Map each column name in `typed_df` to its cleaning expression."""
    return {
        field.name: _clean_column(spec.rule_for(field), field.name)
        for field in typed_df.schema
    }


def repair_values(typed_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Trim, parse and fill the values of typed rows, keeping every row."""
    return typed_df.select(*build_cleaning_exprs(typed_df, spec).values())


def is_valid_row(
    spec: SourceSpec, cleaning_exprs: dict[str, Column] | None = None
) -> Column:
    """Return a non-null predicate that checks a row against the spec's allowed values.

    Assumes values are already cleaned unless given `cleaning_exprs` (see `build_cleaning_exprs`).
    """
    is_valid = lit(True)
    for name, allowed in spec.allowed.items():
        value = cleaning_exprs[name] if cleaning_exprs else col(quoted(name))
        is_valid &= coalesce(array_contains(text_array(allowed), value), lit(False))
    return is_valid


def repair_and_filter(typed_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Apply all cleaning steps that follow deduplication. Supports streaming DataFrames."""
    return _filter_valid_rows(repair_values(typed_df, spec), spec)


def _filter_valid_rows(df: DataFrame, spec: SourceSpec) -> DataFrame:
    if spec.allowed:
        df = df.where(is_valid_row(spec))
    for step in spec.extra_steps:
        df = df.transform(step)
    return df


def deduplicate_with_counts(
    raw: DataFrame, spec: SourceSpec, store: Store | None = None
) -> DataFrame:
    """Return the distinct typed rows with their occurrence counts in `COPY_COUNT_COL`.

    If a `store` is given to persist the typed rows, only possible duplicates are shuffled.
    """
    df = typed(raw, spec)
    if store:
        return merge_duplicates(
            store(df).withColumn(COPY_COUNT_COL, expr("1L")), df.columns
        )
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias(COPY_COUNT_COL))


def clean(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Deduplicate and clean an export. Rows that only become equal after cleaning are all kept.

    Duplicates are combined map-side and the shuffle partitions on all columns, so key skew cannot
    unbalance the partitions.
    """
    return repair_and_filter(typed(raw, spec).distinct(), spec)


def clean_values(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Cast and clean an export's values without dropping rows. Supports streaming DataFrames."""
    spec.require_columns(raw.columns)
    return raw.select(
        [_cast_and_clean_column(spec.rule_for(f), f.name) for f in raw.schema]
    )


def clean_keeping_duplicates(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Clean an export like `clean`, but skip deduplication.

    Use this when duplicates do not affect the result. It avoids a full-row shuffle and lets the
    scan prune unused columns.
    """
    return _filter_valid_rows(clean_values(raw, spec), spec)


def clean_clustered(
    raw: DataFrame, spec: SourceSpec, tasks: int | None = None
) -> DataFrame:
    """Clean like `clean` and partition by the cleaned key, into `tasks` partitions if given.

    Deduplication and all downstream aggregations and joins on that key then share one shuffle.
    All rows for a key go to one partition, so only use this for sources without hot keys.
    """
    keyed = raw.withColumn(_CLEAN_KEY, clean_join_key(raw, spec, spec.key))
    partitioned = (
        keyed.repartition(tasks, _CLEAN_KEY) if tasks else keyed.repartition(_CLEAN_KEY)
    )
    deduplicated = partitioned.select(
        *build_cast_exprs(raw, spec), _CLEAN_KEY
    ).distinct()
    columns = build_cleaning_exprs(raw, spec) | {
        spec.key: col(_CLEAN_KEY).alias(spec.key)
    }
    return _filter_valid_rows(deduplicated.select(*columns.values()), spec)
