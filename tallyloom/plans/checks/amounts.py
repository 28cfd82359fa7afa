"""Checks for payment discrepancies, outstanding balances and price outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, greatest, when

from tallyloom.operators.aggregates import sum_by_key
from tallyloom.operators.ordered import compute_lower_medians
from tallyloom.plans.reconciliation.outcome import build_order_ledger, order_rows
from tallyloom.sources.catalog import ORDER_ITEMS, ORDERS, PAYMENTS, PURCHASED_AT
from tallyloom.sources.exports import load_sources, read_cleaned_with_duplicates
from tallyloom.storage.scratch import materialize

# A difference of up to one cent is treated as a rounding error.
ROUNDING_TOLERANCE = "0.01"

# Lower bound, in days, of each aging bucket for open balances.
AGING_BUCKETS = (0, 31, 61, 91, 366)


def paid_vs_billed(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each reconciled order's billed amount, including freight, with the amount paid."""
    orders, items, payments = load_sources(spark, folder, ORDERS, ORDER_ITEMS, PAYMENTS)
    verdict = f"""CASE WHEN difference < -{ROUNDING_TOLERANCE} THEN 'underpaid'
                       WHEN difference > {ROUNDING_TOLERANCE} THEN 'overpaid'
                       ELSE 'balanced' END"""
    return (
        build_order_ledger(items.rows, payments.rows, order_rows(orders.rows))
        .where("order_rows > 0 AND has_items AND has_payment")
        .selectExpr(
            "order_id",
            "CAST(billed AS DECIMAL(38, 2)) AS billed",
            "total_paid",
            "CAST(total_paid - billed AS DECIMAL(38, 2)) AS difference",
        )
        .selectExpr("*", f"{verdict} AS verdict")
    )


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the open balances of unpaid and underpaid orders by age, as of the latest purchase.

    Reconciliation drops unpaid orders and does not detect underpaid ones. Each order counts once,
    aged from its earliest purchase time, unless any of its rows is canceled. `min_age_days` is the
    lower bound from `AGING_BUCKETS`, and is null for undated orders.
    """
    items, payments = load_sources(spark, folder, ORDER_ITEMS, PAYMENTS)
    is_open = (
        f"NOT is_canceled AND has_items AND billed - total_paid > {ROUNDING_TOLERANCE}"
    )
    daily_balances = materialize(
        read_cleaned_with_duplicates(spark, folder, ORDERS)
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            expr(f"date(min({PURCHASED_AT})) AS day"),
            expr("any(order_status = 'canceled') AS is_canceled"),
        )
        .join(build_order_ledger(items.rows, payments.rows), "order_id", "left")
        .groupBy("day")
        .agg(
            expr(f"count_if({is_open} AND NOT has_payment) AS unpaid_orders"),
            expr(f"count_if({is_open} AND has_payment) AS underpaid_orders"),
            expr(f"sum(billed - total_paid) FILTER (WHERE {is_open}) AS open_amount"),
        )
    )
    bucket = greatest(*(when(col("age") >= start, start) for start in AGING_BUCKETS))
    return sum_by_key(
        "min_age_days",
        daily_balances.where("open_amount IS NOT NULL")
        .withColumn(
            "age", datediff(daily_balances.select(F.max("day")).scalar(), "day")
        )
        .select(
            bucket.alias("min_age_days"),
            "unpaid_orders",
            "underpaid_orders",
            "open_amount",
        ),
    )


def price_outliers(
    spark: SparkSession, folder: str, factor: int = 10, min_prices: int = 5
) -> DataFrame:
    """Find items priced more than `factor` times above or below their product's exact median.

    These are typically cents entered as whole units. Zero prices are ignored, as are products
    with fewer than `min_prices` nonzero prices.
    """
    [items] = load_sources(spark, folder, ORDER_ITEMS)
    columns = ("order_id", "item_number", "product_id", "price")
    priced_items = materialize(
        items.rows.where("product_id IS NOT NULL AND price > 0").select(*columns)
    )
    medians = compute_lower_medians(
        priced_items, "product_id", "price", items.hot("product_id")
    )
    return (
        items.with_rows(priced_items)
        .join(medians.where(f"n_values >= {min_prices}"), "product_id", "inner")
        .where(f"price > {factor} * median OR {factor} * price < median")
        .selectExpr(
            *columns,
            "median AS median_price",
            "n_values AS n_prices",
            "IF(price > median, 'high', 'low') AS direction",
        )
    )
