"""Reconciled orders as sales rows with additive measures for reporting.

In the reconciled table, conflicting rows for a customer fan out each of their orders. Reports only
need the multiplicity, so here one row carries the `order_count` and `revenue` of all its copies.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyloom.plans.reconciliation.rollups import sum_payments, summarize_baskets
from tallyloom.sources.catalog import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, SOURCES
from tallyloom.sources.exports import load_sources
from tallyloom.sources.source import Source


def build_sales(orders: Source, facts: DataFrame, customers: Source) -> DataFrame:
    """Build sales rows from `facts`, which needs one row per order and a `total_paid` column."""
    matched = orders.select(*ORDERS.required).join(facts, "order_id", "inner")
    customer_state_counts = customers.rows.groupBy(
        "customer_id", "customer_state"
    ).count()
    return (
        orders.with_rows(matched)
        .join(customer_state_counts, "customer_id")
        .withColumn("order_count", expr("coalesce(count, 1)"))
        .withColumn("revenue", expr("total_paid * order_count"))
        .drop("count", "total_paid")
    )


def read_sales(spark: SparkSession, folder: str, with_category: bool) -> DataFrame:
    """Build sales rows from the exports. Without `with_category`, items are read for keys only."""
    specs = SOURCES if with_category else (ORDERS, ORDER_ITEMS, PAYMENTS, CUSTOMERS)
    orders, items, payments, customers, *products = load_sources(spark, folder, *specs)
    baskets = (
        summarize_baskets(items, products[0].rows)
        if products
        else items.distinct_keys()
    )
    return build_sales(
        orders, baskets.join(sum_payments(payments.rows), "order_id"), customers
    )


def extract_sales(reconciled: DataFrame) -> DataFrame:
    """Derive sales rows from an existing reconciled table."""
    return reconciled.withColumns({"order_count": lit(1), "revenue": col("total_paid")})


def aggregate_sales_by(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum `order_count` and `revenue` by the given columns."""
    return sales.groupBy(*group_cols).agg(
        F.sum("order_count").alias("order_count"), F.sum("revenue").alias("revenue")
    )
