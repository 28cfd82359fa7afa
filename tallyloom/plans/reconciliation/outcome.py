"""Reconciliation statistics and the reasons orders are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyloom.functions.numbers import sum_counts, percentage
from tallyloom.functions.times import month_label
from tallyloom.operators.aggregates import union_by_name, sum_by_key
from tallyloom.sources.catalog import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
)
from tallyloom.sources.exports import load_sources
from tallyloom.sources.source import Source

# A null order_id never matches in a join, even if the sources have rows with a null key.
_PRESENCE_FLAG_EXPRS = (
    "order_id IS NOT NULL AND item_rows > 0 AS has_items",
    "order_id IS NOT NULL AND payment_rows > 0 AS has_payment",
)


def build_order_ledger(
    items: DataFrame, payments: DataFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Aggregate item and payment counts and amounts by `order_id`, including the null key.

    Returns `item_rows`, `billed`, `payment_rows`, `total_paid`, the sums of the columns in
    `extra_dfs`, and the flags `has_items` and `has_payment`.
    """
    return sum_by_key(
        "order_id",
        items.selectExpr(
            "order_id", "1 AS item_rows", "price + freight_value AS billed"
        ),
        payments.selectExpr(
            "order_id", "1 AS payment_rows", "payment_value AS total_paid"
        ),
        *extra_dfs,
    ).selectExpr("*", *_PRESENCE_FLAG_EXPRS)


def order_rows(orders: DataFrame) -> DataFrame:
    """Return an extra input for `build_order_ledger` that counts orders as `order_rows`."""
    return orders.selectExpr("order_id", "1 AS order_rows")


def with_missing_child_flags(
    orders: Source, items: Source, payments: Source
) -> DataFrame:
    """Return the required columns of every order row, with `no_items` and `no_payment` flags."""
    item_keys = items.distinct_keys().withColumn("has_items", lit(True))
    payment_keys = payments.distinct_keys().withColumn("has_payment", lit(True))
    return (
        orders.with_rows(orders.select(*ORDERS.required).join(item_keys, "order_id"))
        .join(payment_keys, "order_id")
        .selectExpr(
            *ORDERS.required,
            "has_items IS NULL AS no_items",
            "has_payment IS NULL AS no_payment",
        )
    )


def with_fan_out(orders: Source, customers: DataFrame) -> DataFrame:
    """Return the required order columns and `fan_out`, each row's output count if reconciled."""
    duplicate_customers = customers.groupBy("customer_id").count().where("count > 1")
    return (
        orders.select(*ORDERS.required)
        .join(duplicate_customers, "customer_id")
        .selectExpr(*ORDERS.required, "coalesce(count, 1) AS fan_out")
    )


def compute_run_stats(
    orders: Source, items: Source, payments: Source, customers: Source
) -> DataFrame:
    """Compute the single `reconciliation_stats` row without building the reconciled table."""
    child_counts = [
        items.rows.selectExpr("order_id", "1 AS item_rows"),
        payments.rows.selectExpr("order_id", "1 AS payment_rows"),
    ]
    return compute_stats_from_child_counts(
        orders, union_by_name(child_counts), customers
    )


def compute_stats_from_child_counts(
    orders: Source, child_counts: DataFrame, customers: Source
) -> DataFrame:
    """Compute the run statistics from `item_rows` and `payment_rows` counts keyed by `order_id`."""
    order_counts = with_fan_out(orders, customers.rows).selectExpr(
        "order_id", "1 AS order_rows", "fan_out"
    )
    counter_exprs = {
        "orders_in": "order_rows",
        "order_items_in": "item_rows",
        "payments_in": "payment_rows",
        "orders_after_join": "IF(has_items AND has_payment, fan_out, 0)",
        "orders_dropped_no_items": "IF(has_items, 0, order_rows)",
        "orders_dropped_no_payment": "IF(has_payment, 0, order_rows)",
    }
    return (
        sum_by_key(
            "order_id",
            child_counts.select("order_id", "item_rows", "payment_rows"),
            order_counts,
        )
        .selectExpr("*", *_PRESENCE_FLAG_EXPRS)
        .agg(
            *(
                sum_counts(F.expr(expr)).alias(name)
                for name, expr in counter_exprs.items()
            )
        )
        .withColumn(
            "pct_reconciled", percentage(col("orders_after_join"), col("orders_in"))
        )
    )


def reconciliation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned input counts, orders kept, orders dropped by reason and percent reconciled.

    An order missing both items and a payment is counted under both reasons. Duplicate customer
    keys fan out the reconciled orders, so the percentage can exceed 100.
    """
    return compute_run_stats(
        *load_sources(spark, folder, ORDERS, ORDER_ITEMS, PAYMENTS, CUSTOMERS)
    )


def unreconciled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order rows dropped for having no items or no payment, for follow-up."""
    orders, items, payments = load_sources(spark, folder, ORDERS, ORDER_ITEMS, PAYMENTS)
    return with_missing_child_flags(orders, items, payments).where(
        "no_items OR no_payment"
    )


def monthly_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count unmatched orders per purchase month, to show when an export's quality degraded."""
    orders, items, payments, customers = load_sources(
        spark, folder, ORDERS, ORDER_ITEMS, PAYMENTS, CUSTOMERS
    )
    customer_keys = customers.distinct_keys().withColumn("is_known", lit(True))
    return (
        orders.with_rows(with_missing_child_flags(orders, items, payments))
        .join(customer_keys, "customer_id")
        .groupBy(month_label(col(PURCHASED_AT)).alias("purchase_month"))
        .agg(
            F.expr("count(*) AS orders_in"),
            F.expr("count_if(no_items) AS no_items"),
            F.expr("count_if(no_payment) AS no_payment"),
            F.expr("count_if(is_known IS NULL) AS no_customer"),
            F.expr("count_if(NOT (no_items OR no_payment)) AS orders_kept"),
        )
        .withColumn("pct_kept", percentage(col("orders_kept"), col("orders_in")))
    )
