"""The reconciled table: one denormalized row per order that has both items and a payment."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.text import quoted
from tallyloom.plans.reconciliation.rollups import summarize_baskets, summarize_payments
from tallyloom.sources.catalog import SOURCES
from tallyloom.sources.exports import load_sources
from tallyloom.sources.source import Source


def join_order_details(
    orders: Source, baskets: DataFrame, payments: DataFrame, customers: Source
) -> DataFrame:
    """Join orders to their per-order item and payment summaries, and then to their customers.

    The joins on `order_id` run first because they share the same partitioning.
    """
    facts = baskets.join(payments, "order_id")
    matched = orders.yielding_to(facts.columns, "_x").join(facts, "order_id", "inner")
    enriched = orders.with_rows(matched).attach(customers, keep=facts.columns)
    output_columns = sorted(
        enriched.columns, key=lambda name: name == "dominant_category"
    )
    return enriched.selectExpr(*map(quoted, output_columns))


def reconcile(
    orders: Source, items: Source, payments: Source, customers: Source, products: Source
) -> DataFrame:
    """Join the five cleaned sources into the reconciled table."""
    baskets = summarize_baskets(items, products.rows)
    return join_order_details(
        orders, baskets, summarize_payments(payments.by_key()), customers
    )


def reconciled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one denormalized row per order with both items and a payment, regardless of amounts.

    Each row has the order, its totals, most frequent payment type, dominant category and customer
    columns (null if unmatched). Conflicting rows for an order or customer each produce a row with
    the full totals; use `reconcile_strict` to deduplicate them.
    """
    return reconcile(*load_sources(spark, folder, *SOURCES))
