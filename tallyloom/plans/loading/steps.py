"""Run each cleaning step in isolation to trace which one produced a cleaned value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators.cleaning import is_valid_row, repair_values, typed
from tallyloom.sources.catalog import (
    CATEGORY,
    CUSTOMERS,
    DELIVERED_AT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    UNCATEGORIZED,
)
from tallyloom.sources.exports import read_export
from tallyloom.sources.spec import (
    MoneyRule,
    ColumnRule,
    SourceSpec,
    TextRule,
    TimestampRule,
)


def _read_typed_export(spark: SparkSession, folder: str, spec: SourceSpec) -> DataFrame:
    return typed(read_export(spark, folder, spec), spec)


def _apply_cleaning_rules(df: DataFrame, rules: dict[str, ColumnRule]) -> DataFrame:
    return df.withColumns(
        {name: rule.cleaned(col(name)) for name, rule in rules.items()}
    )


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop exact duplicates from the typed payments, without repairing any values."""
    return _read_typed_export(spark, folder, PAYMENTS).distinct()


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the typed orders' ISO purchase and delivery timestamps, using null on failure."""
    orders = _read_typed_export(spark, folder, ORDERS)
    timestamp_cols = [
        name for name in (PURCHASED_AT, DELIVERED_AT) if name in orders.columns
    ]
    return _apply_cleaning_rules(orders, dict.fromkeys(timestamp_cols, TimestampRule()))


def trim_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Trim all string columns of the typed customers, without filling nulls or changing case."""
    trim_only_spec = CUSTOMERS.with_rules(
        customer_city=TextRule(), customer_state=TextRule()
    )
    return repair_values(_read_typed_export(spark, folder, CUSTOMERS), trim_only_spec)


def filter_allowed(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the typed orders to those whose raw, untrimmed status is valid."""
    return _read_typed_export(spark, folder, ORDERS).where(is_valid_row(ORDERS))


def fill_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing amounts in the typed items with 0, leaving negative amounts unchanged."""
    fill_rules = dict.fromkeys(ORDER_ITEMS.columns_with(MoneyRule), MoneyRule(fill=0))
    return _apply_cleaning_rules(
        _read_typed_export(spark, folder, ORDER_ITEMS), fill_rules
    )


def clip_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Clip negative amounts in the typed payments to 0, leaving missing amounts null."""
    return _apply_cleaning_rules(
        _read_typed_export(spark, folder, PAYMENTS),
        {"payment_value": MoneyRule(floor=0)},
    )


def fill_label(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing categories in the typed products with `UNCATEGORIZED`, without trimming."""
    return _read_typed_export(spark, folder, PRODUCTS).fillna(UNCATEGORIZED, CATEGORY)


def normalize_case(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase the city and uppercase the state of the typed customers, without filling nulls."""
    case_exprs = {
        name: rule.case(col(name))
        for name, rule in CUSTOMERS.rules.items()
        if rule.case
    }
    return _read_typed_export(spark, folder, CUSTOMERS).withColumns(case_exprs)
