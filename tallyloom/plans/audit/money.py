"""Reconcile reported revenue with the exports, in total and by audit sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, row_number

from tallyloom.functions.numbers import sum_amounts
from tallyloom.operators.aggregates import sum_by_key
from tallyloom.operators.cleaning import (
    COPY_COUNT_COL,
    build_cleaning_exprs,
    deduplicate_with_counts,
)
from tallyloom.plans.reconciliation.outcome import with_fan_out
from tallyloom.plans.reconciliation.rollups import sum_payments, summarize_baskets
from tallyloom.sources.catalog import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
)
from tallyloom.sources.exports import (
    load_sources,
    read_export,
    read_cleaned_with_duplicates,
)
from tallyloom.storage.scratch import materialize

# Maps each revenue bridge stage to the SQL expression for one order id's contribution.
_STAGES = {
    "raw": "raw",
    "without_repeats": "without_repeats",
    "cleaned": "cleaned",
    "valid_order": "IF(order_rows > 0, cleaned, 0)",
    "with_items": "IF(order_rows > 0 AND item_rows > 0, cleaned, 0)",
    "order_rows": "IF(item_rows > 0, cleaned * order_rows, 0)",
    "reconciled": "IF(item_rows > 0, cleaned * reconciled_rows, 0)",
    "dated": "IF(item_rows > 0, cleaned * dated_rows, 0)",
}


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the difference between the raw payment total and reported revenue by stage.

    The stages deduplicate, clip negative amounts, drop payments without a valid order or without
    items, apply the join fan-out from duplicate order and then customer keys, and drop undated
    orders. `delta` is the change from the previous stage.
    """
    orders, customers = load_sources(spark, folder, ORDERS, CUSTOMERS)
    payments = deduplicate_with_counts(read_export(spark, folder, PAYMENTS), PAYMENTS)
    cleaned = build_cleaning_exprs(payments, PAYMENTS)
    order_totals = sum_by_key(
        "order_id",
        payments.select(
            cleaned["order_id"],
            expr(f"payment_value * {COPY_COUNT_COL} AS raw"),
            expr("payment_value AS without_repeats"),
            cleaned["payment_value"].alias("cleaned"),
        ),
        read_cleaned_with_duplicates(spark, folder, ORDER_ITEMS).selectExpr(
            "order_id", "1 AS item_rows"
        ),
        with_fan_out(orders.where("order_id IS NOT NULL"), customers.rows).selectExpr(
            "order_id",
            "1 AS order_rows",
            "fan_out AS reconciled_rows",
            f"IF({PURCHASED_AT} IS NULL, 0, fan_out) AS dated_rows",
        ),
    )
    stage_totals = order_totals.agg(
        *(sum_amounts(expr(sql)).alias(n) for n, sql in _STAGES.items())
    )
    stage_pairs = zip(_STAGES, ["NULL", *_STAGES])
    stack_args = (
        f"{n}, '{name}', {name}, {name} - {prev}"
        for n, (name, prev) in enumerate(stage_pairs, 1)
    )
    return stage_totals.selectExpr(
        f"stack({len(_STAGES)}, {', '.join(stack_args)}) AS (stage_no, stage, amount, delta)"
    )


def audit_sample(spark: SparkSession, folder: str, size: int = 20) -> DataFrame:
    """Return a sample of reconciled orders, stratified by category, for manual review.

    Selects the orders whose ids have the smallest SHA-256, so an auditor can reproduce the sample.
    """
    orders, items, payments, products = load_sources(
        spark, folder, ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS
    )
    population = materialize(
        summarize_baskets(items, products.rows)
        .join(sum_payments(payments.rows), "order_id")
        .join(orders.distinct_keys(), "order_id")
        .select("order_id", "dominant_category", "total_paid")
    )
    # Each task applies the row_number limit before the shuffle, so large categories cause no skew.
    window = Window.partitionBy("dominant_category").orderBy(
        expr("sha2(string(order_id), 256)")
    )
    category_counts = population.groupBy("dominant_category").agg(
        count("*").alias("category_orders")
    )
    return (
        population.withColumn("draw_no", row_number().over(window))
        .where(col("draw_no") <= size)
        .join(category_counts, "dominant_category")
        .select(
            "order_id", "dominant_category", "draw_no", "category_orders", "total_paid"
        )
    )
