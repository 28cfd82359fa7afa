"""Aggregate items and payments per order before joining, to avoid join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tallyloom.functions.numbers import sum_amounts
from tallyloom.operators.aggregates import majority_vote
from tallyloom.operators.cleaning import typed
from tallyloom.operators.skew import salted_join, find_hot_keys
from tallyloom.sources.catalog import (
    CATEGORY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    UNKNOWN,
)
from tallyloom.sources.exports import load_sources, read_exports
from tallyloom.sources.source import Source


def sum_items(items: DataFrame) -> DataFrame:
    """Compute `total_price`, `total_freight` and `n_items` (non-null product ids) per order."""
    return (
        items.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.sum("price").alias("total_price"),
            F.sum("freight_value").alias("total_freight"),
            count("product_id").alias("n_items"),
        )
    )


def sum_billed(items: DataFrame) -> DataFrame:
    """Sum price plus freight per order as `billed`."""
    billed = sum_amounts(expr("price + freight_value"))
    return (
        items.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(billed.alias("billed"))
    )


def summarize_baskets(items: Source, products: DataFrame) -> DataFrame:
    """Return the `sum_items` columns plus each order's `dominant_category`."""
    return (
        summarize_baskets_with_counts(items, products)
        .where("order_id IS NOT NULL")
        .drop("item_rows")
    )


def summarize_baskets_with_counts(items: Source, products: DataFrame) -> DataFrame:
    """Return the `summarize_baskets` result plus `item_rows`, including the null `order_id` group.

    An item's category is weighted by the number of matching product rows. If those rows conflict,
    the item joins to several categories, and its amounts are counted only for the first.
    """
    # Aggregate first so the window processes one row per product and category, despite duplicates.
    is_extra_category = (
        "row_number() OVER (PARTITION BY product_id ORDER BY _label) > 1"
    )
    categories = (
        products.where("product_id IS NOT NULL")
        .groupBy("product_id", col(CATEGORY).alias("_label"))
        .agg(count("*").alias("_votes"))
        .selectExpr("*", f"{is_extra_category} AS _is_further_label")
    )
    first_category_filter = "FILTER (WHERE _is_further_label IS NOT TRUE)"
    item_exprs = [
        "order_id",
        "price",
        "freight_value",
        "product_id IS NOT NULL AS _has_product",
    ]
    return (
        items.join_by_key(
            categories,
            "product_id",
            [*item_exprs, "_label", "_votes", "_is_further_label"],
        )
        .groupBy("order_id", "_label")
        .agg(
            expr(f"sum(price) {first_category_filter} AS price"),
            expr(f"sum(freight_value) {first_category_filter} AS freight"),
            expr(f"count_if(_has_product) {first_category_filter} AS items"),
            expr(f"count(*) {first_category_filter} AS item_rows"),
            expr("sum(_votes) AS votes"),
        )
        .groupBy("order_id")
        .agg(
            expr("CAST(sum(price) AS DECIMAL(28, 2)) AS total_price"),
            expr("CAST(sum(freight) AS DECIMAL(28, 2)) AS total_freight"),
            expr("sum(items) AS n_items"),
            expr("sum(item_rows) AS item_rows"),
            coalesce(majority_vote("_label", "votes"), lit(UNKNOWN)).alias(
                "dominant_category"
            ),
        )
    )


def sum_payments(payments: DataFrame) -> DataFrame:
    """Sum payments per order as `total_paid`."""
    with_order_id = payments.where("order_id IS NOT NULL")
    return with_order_id.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_paid")
    )


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Compute `total_paid` and the most frequent `payment_type` per order."""
    return (
        payments.where("order_id IS NOT NULL")
        .groupBy("order_id", "payment_type")
        .agg(F.sum("payment_value").alias("paid"), count("*").alias("votes"))
        .groupBy("order_id")
        .agg(
            expr("CAST(sum(paid) AS DECIMAL(28, 2)) AS total_paid"),
            majority_vote("payment_type", "votes").alias("payment_type"),
        )
    )


def item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return total price, total freight and item count per `order_id`, including orphan items."""
    [items] = load_sources(spark, folder, ORDER_ITEMS)
    return sum_items(items.rows)


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total paid and most frequent payment type (smallest on ties) per order."""
    [payments] = load_sources(spark, folder, PAYMENTS)
    return summarize_payments(payments.rows)


def order_dominant_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's most frequent item category, or 'unknown' if no product matches."""
    items, products = load_sources(spark, folder, ORDER_ITEMS, PRODUCTS)
    return summarize_baskets(items, products.rows).select(
        "order_id", "dominant_category"
    )


def join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every item with product category, weight and size, once per matching product row."""
    items, products = load_sources(spark, folder, ORDER_ITEMS, PRODUCTS)
    return items.attach(products)


def order_price_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw order with the sum of its raw item prices, before any cleaning.

    The sum is 0 if none of the order's prices can be parsed, and null if it has no items.
    """
    exports = read_exports(spark, folder, (ORDERS, ORDER_ITEMS))
    orders, items = (typed(raw_df, spec) for spec, raw_df in exports.items())
    prices = items.groupBy("order_id").agg(expr("coalesce(sum(price), 0) AS price"))
    [hot_keys] = find_hot_keys((orders, "order_id"))
    return salted_join(orders, prices, "order_id", "left", hot_keys)
