"""Audit the changes that cleaning makes to retained rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tallyloom.functions.text import is_missing, quoted, text_array, trimmed
from tallyloom.operators.aggregates import union_with_labels
from tallyloom.operators.cleaning import (
    build_cleaning_exprs,
    is_valid_row,
    typed,
    build_cast_exprs,
)
from tallyloom.operators.copies import merge_duplicates
from tallyloom.sources.exports import read_exports
from tallyloom.sources.spec import MoneyRule, ColumnRule, SourceSpec, TimestampRule


def _add_cleaned_columns(
    typed_df: DataFrame, raw_df: DataFrame, spec: SourceSpec
) -> DataFrame:
    """Add the cleaned value of the n-th column as `_new_n`, and the validity flag `_kept`."""
    cleaned = build_cleaning_exprs(raw_df, spec)
    new_values = (value.alias(f"_new_{n}") for n, value in enumerate(cleaned.values()))
    return typed_df.select("*", *new_values, is_valid_row(spec, cleaned).alias("_kept"))


def audit_columns(raw_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Compute the `cleaning_audit` rows for one export, in the same pass as deduplication."""
    names = [quoted(name) for name in raw_df.columns]
    indices = range(len(names))
    missing = (is_missing(expr(f"string({name})")).cast("long") for name in names)
    counts = [
        expr("1L AS _copies"),
        *(m.alias(f"_missing_{n}") for n, m in enumerate(missing)),
    ]
    deduplicated = merge_duplicates(
        raw_df.select(*build_cast_exprs(raw_df, spec), *counts), raw_df.columns
    )
    column_metrics = (
        f"""struct(
            coalesce(sum(_copies), 0) AS rows_before,
            coalesce(sum(_missing_{n}), 0) AS nulls_before,
            count_if(_kept) AS rows_after,
            count_if(_kept AND _new_{n} IS NULL) AS nulls_after,
            count_if(_kept AND {names[n]} IS NULL AND _new_{n} IS NOT NULL) AS nulls_filled)"""
        for n in indices
    )
    return (
        _add_cleaned_columns(deduplicated, raw_df, spec)
        .selectExpr(f"array({', '.join(column_metrics)}) AS figures")
        .select(explode(map_from_arrays(text_array(raw_df.columns), "figures")))
        .selectExpr("key AS column_name", "value.*")
        .selectExpr(
            "*",
            "try_divide(100 * nulls_filled, nulls_filled + nulls_after) AS pct_filled",
        )
    )


def _change(name: str, rule: ColumnRule, new: Column) -> Column:
    """Return a struct of `column_name`, `old_value` and `new_value`, or null if unchanged."""
    old = col(quoted(name))
    is_changed = (
        old.isNotNull() & new.isNull()
        if isinstance(rule, TimestampRule)
        else ~old.eqNullSafe(new)
    )
    change = struct(
        lit(name).alias("column_name"),
        old.cast("string").alias("old_value"),
        new.cast("string").alias("new_value"),
    )
    return when(is_changed, change)


def find_changed_cells(raw_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Return the `cell_change_log` rows for one export."""
    changes = (
        _change(field.name, spec.rule_for(field), col(f"_new_{n}"))
        for n, field in enumerate(raw_df.schema)
    )
    key = expr(f"string(_new_{raw_df.columns.index(spec.key)}) AS _key")
    name = col("column_name")
    old = col("old_value")
    new = col("new_value")
    change_kind = (
        when(old.isNull(), "filled")
        .when(name.isin(spec.columns_with(MoneyRule)), "clipped")
        .when(name.isin(spec.columns_with(TimestampRule)), "time_lost")
        .when(new == trimmed(old), "trimmed")
        .otherwise("recased")
    )
    # Few cells change, so deduplicate only the changes rather than all rows.
    return (
        _add_cleaned_columns(typed(raw_df, spec), raw_df, spec)
        .where("_kept")
        .select(
            *map(quoted, raw_df.columns), key, explode(array(*changes)).alias("_change")
        )
        .where("_change IS NOT NULL")
        .distinct()
        .selectExpr("_key AS key_value", "_change.*")
        .select("key_value", name, change_kind.alias("change_kind"), old, new)
    )


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and nulls before and after cleaning, and nulls filled, per exported column."""
    exports = read_exports(spark, folder).items()
    return union_with_labels(
        "source_name", {s.name: audit_columns(df, s) for s, df in exports}
    )


def cell_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new value of every cell that cleaning changed in a retained row.

    A change is 'filled', 'clipped' (a negative amount), 'time_lost' (an unparseable timestamp),
    'recased' or 'trimmed'. Type casts and successfully parsed timestamps do not count as changes.
    """
    exports = read_exports(spark, folder).items()
    return union_with_labels(
        "source_name", {s.name: find_changed_cells(df, s) for s, df in exports}
    )
