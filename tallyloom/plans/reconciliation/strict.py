"""Reconciliation with all optional repairs, so orders and revenue are never double-counted."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.times import EXPORT_TIME_FORMATS
from tallyloom.operators.aggregates import get_most_complete_rows
from tallyloom.operators.keys import require_unique
from tallyloom.plans.reconciliation.orders import reconcile
from tallyloom.plans.repairs.products import with_translation
from tallyloom.sources.catalog import (
    CATEGORY,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from tallyloom.sources.exports import load_sources, read_table
from tallyloom.sources.source import Source
from tallyloom.sources.spec import TimestampRule
from tallyloom.storage.publish import publish
from tallyloom.storage.scratch import materialize, new_scratch_path

ORDERS_WITH_MIXED_DATES = ORDERS.with_rules(
    **dict.fromkeys(
        ORDERS.columns_with(TimestampRule), TimestampRule(EXPORT_TIME_FORMATS)
    )
)


def _deduplicate_by_key(source: Source) -> Source:
    return source.with_rows(
        get_most_complete_rows(source.rows, source.spec.key).drop("n_candidates")
    )


def reconcile_strict(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish a reconciled table with exactly one row per order.

    Parses timestamps in all known formats, translates categories, and deduplicates orders,
    customers and products by keeping the most complete row per key. Existing output is overwritten
    only after `order_id` passes the uniqueness check.
    """
    orders, items, payments, customers, products = load_sources(
        spark,
        folder,
        ORDERS_WITH_MIXED_DATES,
        ORDER_ITEMS,
        PAYMENTS,
        CUSTOMERS,
        PRODUCTS,
    )
    translated = with_translation(
        products.rows, read_table(spark, folder, "category_translations")
    )
    products = products.with_rows(
        translated.withColumn(CATEGORY, translated.category).drop(
            "category", "translated"
        )
    )
    orders, customers, products = map(
        _deduplicate_by_key, (orders, customers, products)
    )
    reconciled = materialize(reconcile(orders, items, payments, customers, products))
    require_unique(reconciled, "order_id", "reconciled orders")
    output = output or new_scratch_path(spark, "strict")
    return publish(reconciled, f"{output}/reconciled_strict.parquet")
