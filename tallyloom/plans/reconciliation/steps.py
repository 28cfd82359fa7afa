"""Individual reconciliation steps, for tracing where an order was dropped or duplicated."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.reconciliation.outcome import reconciliation_stats
from tallyloom.plans.reconciliation.rollups import (
    payment_summary,
    sum_items,
    sum_payments,
    summarize_baskets,
    summarize_payments,
)
from tallyloom.sources.catalog import (
    CATEGORY,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from tallyloom.sources.exports import load_sources, read_cleaned_export
from tallyloom.sources.spec import SourceSpec


def payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the cleaned payments per order."""
    [payments] = load_sources(spark, folder, PAYMENTS)
    return sum_payments(payments.rows)


def payment_type_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent payment type per order, by row count rather than amount."""
    return payment_summary(spark, folder).select("order_id", "payment_type")


def product_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `product_id` and `category` of each cleaned product row."""
    return read_cleaned_export(spark, folder, PRODUCTS).selectExpr(
        "product_id", f"{CATEGORY} AS category"
    )


def join_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Left join cleaned orders to their item totals, which are null for orders without items."""
    orders, items = load_sources(spark, folder, ORDERS, ORDER_ITEMS)
    return orders.join(sum_items(items.rows), "order_id")


def join_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Left join cleaned orders to their item totals and payment summary; either may be null."""
    orders, items, payments = load_sources(spark, folder, ORDERS, ORDER_ITEMS, PAYMENTS)
    with_item_totals = orders.with_rows(orders.join(sum_items(items.rows), "order_id"))
    return with_item_totals.join(summarize_payments(payments.rows), "order_id")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with both items and a payment, before any fan-out from the customer join."""
    return join_payments(spark, folder).where(
        "total_price IS NOT NULL AND total_paid IS NOT NULL"
    )


def join_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every cleaned order with customer columns, once per matching customer row."""
    orders, customers = load_sources(spark, folder, ORDERS, CUSTOMERS)
    return orders.attach(customers)


def join_category(spark: SparkSession, folder: str) -> DataFrame:
    """Left join cleaned orders to their dominant category, null for orders without items."""
    orders, items, products = load_sources(spark, folder, ORDERS, ORDER_ITEMS, PRODUCTS)
    categories = summarize_baskets(items, products.rows).select(
        "order_id", "dominant_category"
    )
    return orders.join(categories, "order_id")


def _find_unmatched_orders(
    spark: SparkSession, folder: str, spec: SourceSpec
) -> DataFrame:
    orders, child_source = load_sources(spark, folder, ORDERS, spec)
    return orders.join(child_source.distinct_keys(), "order_id", "left_anti")


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return all columns of the cleaned orders that have no items."""
    return _find_unmatched_orders(spark, folder, ORDER_ITEMS)


def orders_without_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return all columns of the cleaned orders that have no payment."""
    return _find_unmatched_orders(spark, folder, PAYMENTS)


def reconciled_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input order count, reconciled order count and percentage reconciled."""
    stats = reconciliation_stats(spark, folder)
    return stats.select("orders_in", "orders_after_join", "pct_reconciled")
