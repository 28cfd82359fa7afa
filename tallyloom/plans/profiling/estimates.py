"""Approximate profiling for exports that are too large to check exactly on every run."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.aggregates import union_with_labels
from tallyloom.operators.cleaning import clean_join_key
from tallyloom.operators.sketches import (
    find_frequent_values,
    build_key_sketch,
    estimate_money_quantiles,
)
from tallyloom.plans.reconciliation.orders import join_order_details
from tallyloom.plans.reconciliation.rollups import sum_payments
from tallyloom.sources.catalog import (
    CUSTOMERS,
    RELATIONSHIPS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
)
from tallyloom.sources.exports import load_sources, read_exports
from tallyloom.sources.spec import SourceSpec


def _keys(raw_df: DataFrame, spec: SourceSpec, column: str) -> DataFrame:
    return raw_df.select(clean_join_key(raw_df, spec, column))


def _coverage(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    sketches = union_with_labels(
        "side",
        {"child": build_key_sketch(child_df), "parent": build_key_sketch(parent_df)},
    )
    overlap = "greatest(least(child_keys + parent_keys - all_keys, child_keys, parent_keys), 0)"
    return sketches.selectExpr(
        "sum(n_rows) FILTER (WHERE side = 'child') AS child_rows",
        "sum(hll_sketch_estimate(sketch)) FILTER (WHERE side = 'child') AS child_keys",
        "sum(hll_sketch_estimate(sketch)) FILTER (WHERE side = 'parent') AS parent_keys",
        "hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE n_rows > 0)) AS all_keys",
    ).selectExpr("child_rows", "child_keys", "parent_keys", f"{overlap} AS shared_keys")


def approx_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct child, parent and shared keys for each relationship in the raw exports."""
    exports = read_exports(spark, folder)
    coverage = {
        name: _coverage(
            *(_keys(exports[spec], spec, parent.key) for spec in (child, parent))
        )
        for name, (child, parent) in RELATIONSHIPS.items()
    }
    return union_with_labels("link", coverage)


def approx_hot_keys(
    spark: SparkSession, folder: str, min_share: float = 0.0075
) -> DataFrame:
    """Find approximate hot keys in the raw exports, such as guest accounts and best sellers.

    The default reports every id with at least 1% of its column's values, and none below 0.5%.
    """
    by_source = {}
    for spec, df in read_exports(
        spark, folder, (ORDERS, ORDER_ITEMS, PAYMENTS)
    ).items():
        foreign_keys = [
            parent.key for child, parent in RELATIONSHIPS.values() if child is spec
        ]
        hot_keys = {
            key: find_frequent_values(_keys(df, spec, key), min_share)
            for key in foreign_keys
        }
        by_source[spec.name] = union_with_labels("column_name", hot_keys)
    return union_with_labels("source_name", by_source)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 of `total_paid` for reconciled orders, per customer state."""
    orders, items, payments, customers = load_sources(
        spark, folder, ORDERS, ORDER_ITEMS, PAYMENTS, CUSTOMERS
    )
    return estimate_money_quantiles(
        join_order_details(
            orders, items.distinct_keys(), sum_payments(payments.rows), customers
        ),
        "customer_state",
        "total_paid",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )
