"""Checks for missing or inconsistent order timestamps and for anomalies in daily order volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, median

from tallyloom.operators.calendar import fill_calendar
from tallyloom.sources.catalog import DELIVERED_AT, ORDERS, PURCHASED_AT
from tallyloom.sources.exports import read_cleaned_export

# Some exports give dates without a time of day, so only an earlier day counts as "before".
DATE_RULES = {
    "no_purchase_time": f"{PURCHASED_AT} IS NULL",
    "delivered_before_purchase": f"date({DELIVERED_AT}) < date({PURCHASED_AT})",
    "delivered_without_date": f"order_status = 'delivered' AND {DELIVERED_AT} IS NULL",
    "date_without_delivery": (
        f"order_status IN ('processing', 'invoiced', 'shipped') AND {DELIVERED_AT} IS NOT NULL"
    ),
}


def order_date_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `DATE_RULES` violation in the cleaned orders, named in `problem`."""
    stack_args = ", ".join(
        f"'{name}', {condition}" for name, condition in DATE_RULES.items()
    )
    return (
        read_cleaned_export(spark, folder, ORDERS)
        .selectExpr(
            "order_id",
            "order_status",
            PURCHASED_AT,
            DELIVERED_AT,
            f"stack({len(DATE_RULES)}, {stack_args}) AS (problem, is_broken)",
        )
        .where("is_broken")
        .drop("is_broken")
    )


def daily_volume_checks(
    spark: SparkSession, folder: str, lookback_days: int = 56
) -> DataFrame:
    """Flag anomalous daily order counts to detect days missing from or duplicated in an export.

    `usual_count` is the median over the days with orders in the preceding `lookback_days`. A day is
    'low' or 'high' if it deviates by at least 50% and by more than four Poisson standard deviations,
    which avoids false positives from noise in small shops. Any other day is 'normal'.
    """
    counts = (
        read_cleaned_export(spark, folder, ORDERS)
        .groupBy(expr(f"date({PURCHASED_AT}) AS purchase_date"))
        .agg(count("*").alias("order_count"))
        .dropna()
    )
    daily_counts = fill_calendar(counts, "purchase_date", "day")
    baseline = (
        daily_counts.where("order_count > 0")
        .selectExpr("*", f"explode(sequence(1, {lookback_days})) AS days_later")
        .groupBy(expr("date_add(purchase_date, days_later) AS purchase_date"))
        .agg(median("order_count").alias("usual_count"))
    )
    deviation = "abs(order_count - usual_count)"
    is_anomaly = (
        f"{deviation} >= usual_count / 2 AND {deviation} > 4 * sqrt(usual_count)"
    )
    verdict = f"IF({is_anomaly}, IF(order_count < usual_count, 'low', 'high'), 'normal') AS verdict"
    return daily_counts.join(baseline, "purchase_date", "left").selectExpr("*", verdict)
