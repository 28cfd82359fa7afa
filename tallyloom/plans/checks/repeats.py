"""Detect duplicates that exact-match deduplication misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyloom.functions.numbers import sum_amounts
from tallyloom.functions.text import quoted
from tallyloom.functions.times import seconds_between
from tallyloom.operators.aggregates import union_with_labels, get_most_complete_rows
from tallyloom.operators.ordered import OrderedGroups, PreviousValue
from tallyloom.sources.catalog import ORDER_ITEMS, ORDERS, PAYMENTS, PURCHASED_AT
from tallyloom.sources.exports import load_sources


def _summarize_duplicates(df: DataFrame, amount_expr: str) -> DataFrame:
    return (
        df.where("order_id IS NOT NULL")
        .groupBy(*map(quoted, df.columns))
        .agg(expr("count(*) - 1 AS _extra"))
        .where("_extra > 0")
        .groupBy("order_id")
        .agg(
            F.sum("_extra").alias("extra_rows"),
            sum_amounts(expr(f"_extra * ({amount_expr})")).alias("extra_amount"),
        )
    )


def hidden_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count and total, per order, the items and payments that become duplicates after cleaning."""
    items, payments = load_sources(spark, folder, ORDER_ITEMS, PAYMENTS)
    duplicates_by_source = {
        ORDER_ITEMS.name: _summarize_duplicates(items.rows, "price + freight_value"),
        PAYMENTS.name: _summarize_duplicates(payments.rows, "payment_value"),
    }
    return union_with_labels("source_name", duplicates_by_source)


def compute_basket_fingerprints(items: DataFrame) -> DataFrame:
    """Compute a `basket` fingerprint of each order's multiset of (product, price) pairs.

    The fingerprint contains the item count, `total_price` and two sums of 64-bit hashes. Summing
    avoids sorting or collecting the items, so it scales to bulk orders. A false match between
    different baskets would require a 128-bit collision.
    """
    hash_exprs = (
        f"sum(CAST(xxhash64({seed}, product_id IS NULL, product_id, price) AS DECIMAL(19)))"
        f" AS hash_{seed}"
        for seed in (1, 2)
    )
    basket_expr = (
        f"struct(sum(price) AS total_price, count(*) AS size, {', '.join(hash_exprs)})"
    )
    return items.groupBy("order_id").agg(expr(basket_expr).alias("basket"))


def resubmitted_orders(
    spark: SparkSession, folder: str, max_gap_seconds: int = 600
) -> DataFrame:
    """Find orders within `max_gap_seconds` of the customer's previous order of the same basket."""
    orders, items = load_sources(spark, folder, ORDERS, ORDER_ITEMS)
    purchases = (
        get_most_complete_rows(orders.rows, "order_id")
        .selectExpr("order_id", "customer_id", f"{PURCHASED_AT} AS time")
        .dropna()
        .join(compute_basket_fingerprints(items.rows), "order_id")
    )
    hot_keys = orders.hot("customer_id")
    return (
        OrderedGroups.of(
            purchases, ["customer_id", "basket"], ["time", "order_id"], hot_keys
        )
        .scan(previous=PreviousValue("struct(order_id, time)"))
        .rows()
        .withColumn("gap", seconds_between(col("previous.time"), col("time")))
        .where(col("gap") <= max_gap_seconds)
        .selectExpr(
            "order_id",
            "previous.order_id AS previous_order_id",
            "customer_id",
            "bigint(floor(gap)) AS gap_seconds",
            "basket.total_price",
        )
    )
