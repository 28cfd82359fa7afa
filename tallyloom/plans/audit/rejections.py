"""Find the rows excluded from the reconciled table, along with their rejection reasons."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyloom.functions.numbers import sum_counts
from tallyloom.functions.text import quoted
from tallyloom.operators.aggregates import union_with_labels, sum_by_key
from tallyloom.operators.cleaning import (
    COPY_COUNT_COL,
    build_cleaning_exprs,
    is_valid_row,
    typed,
)
from tallyloom.operators.copies import MAYBE_DUPLICATE_COL, flag_possible_duplicates
from tallyloom.operators.repeat import repeat_rows
from tallyloom.operators.skew import LookupTable
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import ORDER_ITEMS, ORDERS, PAYMENTS, VALID_STATUSES
from tallyloom.sources.exports import read_exports
from tallyloom.sources.spec import SourceSpec
from tallyloom.storage.publish import publish
from tallyloom.storage.scratch import new_scratch_path

REASON_DESCRIPTIONS = {
    "duplicate": "The row is a copy of another one, which is used in its place.",
    "invalid_status": f"The order's status is none of these: {', '.join(VALID_STATUSES)}.",
    "no_items": "The order has no id, or no item was exported for it.",
    "no_payment": "The order has no id, or no payment was exported for it.",
    "no_parent_order": "The item or payment names no order, or none with a valid status.",
    "parent_dropped": "The item's order has no payment, or the payment's order has no items.",
}

# Rejection conditions for deduplicated rows, by source. The counts are null for reconciled orders.
_CHILD_REJECTION_RULES = {
    "no_parent_order": "key_value IS NULL OR _orders = 0",
    "parent_dropped": "_orders > 0",
}
_REJECTION_RULES = {
    ORDERS: {
        "invalid_status": "NOT _kept",
        "no_items": "_kept AND (key_value IS NULL OR _order_items = 0)",
        "no_payment": "_kept AND (key_value IS NULL OR _payments = 0)",
    },
    ORDER_ITEMS: _CHILD_REJECTION_RULES,
    PAYMENTS: _CHILD_REJECTION_RULES,
}


def _with_key_and_validity(df: DataFrame, spec: SourceSpec) -> DataFrame:
    cleaned = build_cleaning_exprs(df, spec)
    key = cleaned[spec.key].cast("string")
    return df.withColumns({"key_value": key, "_kept": is_valid_row(spec, cleaned)})


def _find_incomplete_orders(exports: dict[SourceSpec, DataFrame]) -> DataFrame:
    """Return the order ids missing from at least one of orders, items and payments."""
    source_keys = (
        _with_key_and_validity(typed(exports[spec], spec), spec)
        .where("_kept")
        .selectExpr("key_value", f"1 AS _{spec.name}")
        for spec in _REJECTION_RULES
    )
    return sum_by_key("key_value", *source_keys).where(
        "least(_orders, _order_items, _payments) = 0"
    )


def _find_rejection_candidates(
    df: DataFrame, spec: SourceSpec, incomplete_orders: LookupTable
) -> DataFrame:
    """Return a superset of the typed rows to reject, without shuffling the remaining rows."""
    flagged = _with_key_and_validity(flag_possible_duplicates(df, df.columns), spec)
    if spec not in _REJECTION_RULES:
        return flagged.where(MAYBE_DUPLICATE_COL).drop(MAYBE_DUPLICATE_COL)
    return (
        incomplete_orders.mark(flagged, "_may_be_incomplete")
        .where(
            f"{MAYBE_DUPLICATE_COL} OR _may_be_incomplete OR key_value IS NULL OR NOT _kept"
        )
        .drop(MAYBE_DUPLICATE_COL, "_may_be_incomplete")
    )


def _evaluate_rejection_rules(
    raw_df: DataFrame, spec: SourceSpec, incomplete_orders: LookupTable
) -> tuple[DataFrame, dict[str, str]]:
    """Return the deduplicated candidates and, per reason, the SQL for a row's rejection count."""
    typed_df = typed(raw_df, spec)
    candidates = _find_rejection_candidates(typed_df, spec, incomplete_orders)
    df = candidates.groupBy(*map(quoted, candidates.columns)).agg(
        F.count("*").alias(COPY_COUNT_COL)
    )
    count_exprs = {"duplicate": f"{COPY_COUNT_COL} - 1"}
    if spec in _REJECTION_RULES:
        df = incomplete_orders.attach(df, origin=_with_key_and_validity(typed_df, spec))
        count_exprs |= {
            reason: f"bigint({condition})"
            for reason, condition in _REJECTION_RULES[spec].items()
        }
    return df, count_exprs


def count_rejections(exports: dict[SourceSpec, DataFrame]) -> DataFrame:
    """Count each source's rejected rows by reason. `rows_rejected` counts each such row once."""
    incomplete_orders = LookupTable(_find_incomplete_orders(exports), "key_value")
    counts = {}
    for spec, raw_df in exports.items():
        df, count_exprs = _evaluate_rejection_rules(raw_df, spec, incomplete_orders)
        is_rejected = " OR ".join(["false", *_REJECTION_RULES.get(spec, {}).values()])
        count_exprs["rows_rejected"] = f"{COPY_COUNT_COL} - IF({is_rejected}, 0, 1)"
        sum_exprs = (dict.fromkeys(REASON_DESCRIPTIONS, "0") | count_exprs).items()
        counts[spec.name] = df.agg(
            *(sum_counts(expr(sql)).alias(name) for name, sql in sum_exprs)
        )
    return union_with_labels("source_name", counts)


def _get_rejected_rows(
    raw_df: DataFrame, spec: SourceSpec, incomplete_orders: LookupTable
) -> DataFrame:
    df, count_exprs = _evaluate_rejection_rules(raw_df, spec, incomplete_orders)
    stack_args = ", ".join(
        f"'{reason}', {count}" for reason, count in count_exprs.items()
    )
    reasons = expr(f"stack({len(count_exprs)}, {stack_args}) AS (reason, _times)")
    return repeat_rows(
        df.select(*map(quoted, raw_df.columns), "key_value", reasons), "_times"
    )


def rejected_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each source's rejected rows, after casting, with reasons; return keys and reasons.

    A row is rejected as a 'duplicate', for an 'invalid_status', as an order with 'no_items' or
    'no_payment' (or both, producing two rows), or as an item or payment with 'no_parent_order' or
    whose order was rejected ('parent_dropped').
    """
    output = output or new_scratch_path(spark, "rejected")
    exports = read_exports(spark, folder)
    incomplete_orders = LookupTable(_find_incomplete_orders(exports), "key_value")
    writes = (
        partial(
            publish,
            _get_rejected_rows(raw_df, spec, incomplete_orders),
            f"{output}/{spec.name}.parquet",
        )
        for spec, raw_df in exports.items()
    )
    published = zip(exports, run_concurrently(spark, writes))
    rejections = {spec.name: df.select("key_value", "reason") for spec, df in published}
    return union_with_labels("source_name", rejections)
