"""Revenue by customer state and product category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, row_number

from tallyloom.functions.times import month_start
from tallyloom.operators.crosstab import crosstab, melt, pack_crosstab
from tallyloom.plans.reconciliation.rollups import sum_payments
from tallyloom.plans.reporting.sales import read_sales
from tallyloom.sources.catalog import (
    CATEGORY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    UNKNOWN,
)
from tallyloom.sources.exports import load_sources
from tallyloom.storage.publish import publish
from tallyloom.storage.scratch import materialize, new_scratch_path

_CROSSTAB_DIMENSIONS = ("customer_state", "dominant_category")


def state_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue by customer state and dominant category, excluding unknown customers."""
    return (
        read_sales(spark, folder, with_category=True)
        .where("customer_state IS NOT NULL")
        .groupBy(*_CROSSTAB_DIMENSIONS)
        .agg(F.sum("revenue").alias("total_paid"))
    )


def _build_revenue_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return crosstab(
        materialize(state_category_revenue(spark, folder)),
        *_CROSSTAB_DIMENSIONS,
        "total_paid",
    )


def state_category_pivot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the revenue crosstab with one row per state and one column per category.

    The pivoted schema depends on the data, so the returned rows pack labels and cells into arrays.
    """
    output = output or new_scratch_path(spark, "crosstab")
    pivoted = publish(
        _build_revenue_crosstab(spark, folder), f"{output}/revenue_crosstab.parquet"
    )
    labels, cells = pack_crosstab(pivoted)
    return pivoted.select(
        "customer_state", labels.alias("categories"), cells.alias("cells")
    )


def melt_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the revenue crosstab to long format for charting, keeping zero-valued cells."""
    return melt(
        _build_revenue_crosstab(spark, folder), *_CROSSTAB_DIMENSIONS, "total_paid"
    )


def top_categories_by_state(
    spark: SparkSession, folder: str, top_n: int = 3
) -> DataFrame:
    """Return each state's `top_n` categories by revenue, with their share of the state total."""
    revenue = materialize(state_category_revenue(spark, folder))
    state_totals = revenue.groupBy("customer_state").agg(
        F.sum("total_paid").alias("state_total")
    )
    state_window = Window.partitionBy("customer_state")
    rank_window = state_window.orderBy(desc("total_paid"), "dominant_category")
    share_expr = "try_divide(double(total_paid), double(state_total)) AS state_share"
    return (
        revenue.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .join(state_totals, "customer_state")
        .selectExpr(
            "customer_state", "place", "dominant_category", "total_paid", share_expr
        )
    )


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of order counts, distinct customers and revenue by month, state and category.

    `grouped_by` encodes each row's grouping set, from 'msc' (all dimensions) to '---' (grand
    total). It distinguishes subtotals from groups whose month or state is null.
    """
    dim_codes = {"purchase_month": "m", "customer_state": "s", "dominant_category": "c"}
    grouping_exprs = (
        f"IF(grouping({name}) = 0, '{code}', '-')" for name, code in dim_codes.items()
    )
    return (
        read_sales(spark, folder, with_category=True)
        .withColumn("purchase_month", month_start(col(PURCHASED_AT)))
        .cube(*dim_codes)
        .agg(
            expr(" || ".join(grouping_exprs)).alias("grouped_by"),
            F.sum("order_count").alias("order_count"),
            count_distinct("customer_id").alias("n_customers"),
            F.sum("revenue").alias("revenue"),
        )
        .select("grouped_by", *dim_codes, "order_count", "n_customers", "revenue")
    )


def category_revenue_allocated(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue by category, allocating each order's payments to its items pro rata by price.

    If all prices in an order are 0, payments are split equally. Each reconciled order counts once.
    """
    orders, items, payments, products = load_sources(
        spark, folder, ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS
    )
    categories = products.rows.groupBy("product_id").agg(
        F.min(CATEGORY).alias("category")
    )
    payment_totals = sum_payments(payments.rows).join(
        orders.distinct_keys(), "order_id"
    )
    # Each window partition has one row per category, regardless of the order's item count.
    share_expr = """coalesce(
        try_divide(double(price), double(sum(price) OVER (PARTITION BY order_id))),
        item_rows / sum(item_rows) OVER (PARTITION BY order_id))"""
    return (
        items.where("order_id IS NOT NULL")
        .select("order_id", "product_id", "price")
        .join(categories, "product_id")
        .fillna(UNKNOWN, "category")
        .groupBy("order_id", "category")
        .agg(F.sum("price").alias("price"), count("*").alias("item_rows"))
        .join(payment_totals, "order_id")
        .selectExpr(
            "category", "item_rows", f"double(total_paid) * {share_expr} AS allocated"
        )
        .groupBy("category")
        .agg(
            count("*").alias("n_orders"),
            F.sum("item_rows").alias("item_rows"),
            F.sum("allocated").alias("allocated_revenue"),
        )
    )
