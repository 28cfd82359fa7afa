"""Detect distribution drift, such as when an export silently changes its codes or units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from tallyloom.functions.times import month_start
from tallyloom.operators.aggregates import union_by_name
from tallyloom.operators.ordered import (
    NextValue,
    OrderedGroups,
    PreviousValue,
    RunningSum,
)
from tallyloom.operators.skew import LookupTable
from tallyloom.plans.reconciliation.rollups import summarize_baskets, summarize_payments
from tallyloom.plans.reporting.sales import build_sales
from tallyloom.sources.catalog import PURCHASED_AT, SOURCES
from tallyloom.sources.exports import load_sources
from tallyloom.storage.scratch import materialize

MONITORED_CATEGORICAL_COLUMNS = (
    "order_status",
    "payment_type",
    "customer_state",
    "dominant_category",
)


def _count_monthly_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count reconciled rows as `n`, grouped by `month`, `column_name` and `label` or `amount`."""
    orders, items, payments, customers, products = load_sources(spark, folder, *SOURCES)
    payment_summary = summarize_payments(payments.by_key()).withColumn(
        "amount", col("total_paid")
    )
    facts = summarize_baskets(items, products.rows).join(payment_summary, "order_id")
    stack_args = [
        *(f"'{name}', {name}, NULL" for name in MONITORED_CATEGORICAL_COLUMNS),
        "'total_paid', NULL, amount",
    ]
    return (
        build_sales(orders.where(isnotnull(PURCHASED_AT)), facts, customers)
        .select(
            month_start(col(PURCHASED_AT)).alias("month"),
            expr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, label, amount)"
            ),
            "order_count",
        )
        .groupBy("month", "column_name", "label", "amount")
        .agg(expr("sum(order_count) AS n"))
    )


def _build_month_lookup(counts: DataFrame) -> LookupTable:
    """Build a lookup of `n_rows` for each month and its previous and next non-empty months."""
    monthly_totals = (
        counts.where("amount IS NOT NULL")
        .groupBy("month")
        .agg(expr("sum(n) AS n_rows"))
    )
    month_struct = "struct(month, n_rows)"
    ordered_months = OrderedGroups.of(monthly_totals, [], ["month"])
    return LookupTable(
        ordered_months.scan(
            before=PreviousValue(month_struct), after=NextValue(month_struct)
        ).rows(),
        "month",
    )


def value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the month-over-month distribution drift of each monitored column, from 0 to 1.

    For categorical columns, `distance` is the total variation distance, with null treated as a
    category. For `total_paid` it is the Kolmogorov-Smirnov statistic: the largest difference between
    the two months' cumulative distributions. Months without reconciled orders are skipped.
    """
    counts = materialize(_count_monthly_values(spark, folder))
    months = _build_month_lookup(counts)
    # Scale the proportions by both months' row counts to keep their differences exact.
    decimal_count = "CAST(n AS DECIMAL(17))"
    stack_args = f"month, {decimal_count} * before.n_rows, after.month, -{decimal_count} * after.n_rows"
    differences = materialize(
        months.attach(counts)
        .selectExpr(
            "column_name", "label", "amount", f"stack(2, {stack_args}) AS (month, gap)"
        )
        .where("gap IS NOT NULL")
        .groupBy("month", "column_name", "label", "amount")
        .agg(expr("sum(gap) AS gap"))
    )
    by_amount = OrderedGroups.of(
        differences.where("amount IS NOT NULL"), ["month"], ["amount"]
    )
    cdf_differences = by_amount.scan(gap_so_far=RunningSum("gap")).rows()
    distances = (
        union_by_name([cdf_differences, differences.where("amount IS NULL")])
        .groupBy("column_name", "month")
        .agg(
            expr(
                "coalesce(double(max(abs(gap_so_far))), double(sum(abs(gap))) / 2) AS gap"
            )
        )
    )
    return months.attach(distances).selectExpr(
        "column_name",
        "month AS purchase_month",
        "before.month AS previous_month",
        "n_rows",
        "before.n_rows AS previous_rows",
        "gap / (double(n_rows) * before.n_rows) AS distance",
    )
