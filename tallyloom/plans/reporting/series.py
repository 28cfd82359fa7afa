"""Order and revenue time series. Revenue is the amount paid, including for canceled orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from tallyloom.functions.times import month_start
from tallyloom.operators.calendar import fill_calendar
from tallyloom.plans.reporting.sales import read_sales, aggregate_sales_by
from tallyloom.sources.catalog import PURCHASED_AT
from tallyloom.storage.scratch import materialize


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and revenue per calendar month, zero-filling months without orders."""
    sales = read_sales(spark, folder, with_category=False).where(
        isnotnull(PURCHASED_AT)
    )
    monthly_sales = aggregate_sales_by(
        sales, month_start(col(PURCHASED_AT)).alias(PURCHASED_AT)
    )
    return fill_calendar(monthly_sales, PURCHASED_AT, "month")


def state_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, revenue and rolling 7-day revenue for every state and calendar day."""
    sales = read_sales(spark, folder, with_category=False).where(
        f"{PURCHASED_AT} IS NOT NULL AND customer_state IS NOT NULL"
    )
    daily_sales = materialize(
        aggregate_sales_by(
            sales, "customer_state", expr(f"date({PURCHASED_AT}) AS day")
        )
    )
    # Explode each day into the seven dates it contributes to, avoiding a window over a whole state.
    exploded = daily_sales.selectExpr(
        "*", "explode(sequence(0, 6)) AS later"
    ).selectExpr(
        "customer_state",
        "date_add(day, later) AS purchase_date",
        "IF(later = 0, order_count, 0) AS order_count",
        "IF(later = 0, revenue, 0) AS revenue",
        "revenue AS revenue_7d",
    )
    in_range = exploded.where(
        col("purchase_date") <= daily_sales.select(F.max("day")).scalar()
    )
    return fill_calendar(in_range, "purchase_date", "day", by=["customer_state"])
