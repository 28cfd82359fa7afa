"""Compute point-in-time totals at each month-end close without reconciling once per month.

An order version is valid from the first close at which it is known until it is superseded, and a
payment is valid from its first arrival onward. Each version/payment pair contributes to an interval
of closes. Contributions are aggregated by interval before being exploded into individual closes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, isnotnull

from tallyloom.functions.text import quoted
from tallyloom.functions.times import month_start
from tallyloom.operators.aggregates import union_by_name, sum_by_key
from tallyloom.operators.cleaning import repair_and_filter, is_valid_row, typed
from tallyloom.operators.skew import salted_join, find_hot_keys
from tallyloom.plans.updates.feeds import (
    UPDATE_VERSION_COLUMNS,
    clean_updates,
    read_feeds,
)
from tallyloom.sources.catalog import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
)
from tallyloom.sources.exports import load_sources, read_export
from tallyloom.sources.source import Source
from tallyloom.storage.scratch import materialize

# Sentinel date that makes exported rows effective before the first close.
_INITIAL_SINCE_EXPR = "DATE '0001-01-01' AS since"

# Each window partition has at most one row per close, regardless of update or payment volume.
_PERIOD_CLOSE_WINDOW = "OVER (PARTITION BY order_id ORDER BY since)"


def _accounting_period() -> Column:
    return month_start(col("received_at")).alias("since")


def _build_order_versions(updates: DataFrame) -> DataFrame:
    """Return each order's latest known version at the close of every month it received updates.

    A version is valid from `since` (inclusive) to `until` (exclusive).
    """
    struct_fields = ", ".join([*UPDATE_VERSION_COLUMNS, *ORDERS.required[1:]])
    return (
        clean_updates(updates)
        .where("order_id IS NOT NULL")
        .groupBy("order_id", _accounting_period())
        .agg(expr(f"max(struct({struct_fields})) AS version"))
        .withColumns(
            {
                "version": expr(f"max(version) {_PERIOD_CLOSE_WINDOW}"),
                "until": expr(f"lead(since) {_PERIOD_CLOSE_WINDOW}"),
            }
        )
        .select(
            "order_id",
            "since",
            "until",
            *(f"version.{name}" for name in ORDERS.required[1:]),
        )
    )


def _build_order_intervals(
    orders: Source, updates: DataFrame, customers: Source
) -> DataFrame:
    """Count the rows each order contributes once paid, by purchase month and validity interval."""
    versions = materialize(_build_order_versions(updates))
    superseded = versions.groupBy("order_id").agg(expr("min(since) AS until"))
    exported = orders.select(*ORDERS.required, expr(_INITIAL_SINCE_EXPR)).join(
        superseded, "order_id"
    )
    all_versions = union_by_name([exported, versions.where(is_valid_row(ORDERS))])
    duplicate_counts = customers.rows.groupBy("customer_id").count().where("count > 1")
    hot_keys = orders.hot("customer_id").union(
        *find_hot_keys((versions, "customer_id"))
    )
    return (
        salted_join(
            all_versions.where(isnotnull(PURCHASED_AT)),
            duplicate_counts,
            "customer_id",
            "left",
            hot_keys,
        )
        .withColumn("purchase_month", month_start(col(PURCHASED_AT)))
        .groupBy("order_id", "purchase_month", "since", "until")
        .agg(expr("sum(coalesce(count, 1)) AS n_rows"))
    )


def _sum_payments_by_period(exported: DataFrame, late_payments: DataFrame) -> DataFrame:
    """Sum deduplicated payments by order and period, flagging the earliest period as `is_first`."""
    payment_dfs = [
        exported.selectExpr("*", _INITIAL_SINCE_EXPR),
        late_payments.select("*", _accounting_period()),
    ]
    payments = typed(union_by_name(payment_dfs).drop("received_at"), PAYMENTS)
    dedup_cols = [quoted(name) for name in payments.columns if name != "since"]
    return (
        repair_and_filter(
            payments.groupBy(*dedup_cols).agg(expr("min(since) AS since")), PAYMENTS
        )
        .groupBy("order_id", "since")
        .agg(expr("sum(payment_value) AS paid"))
        .withColumn("is_first", expr(f"row_number() {_PERIOD_CLOSE_WINDOW} = 1"))
        .withColumnRenamed("since", "paid_since")
    )


def month_end_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, revenue and their changes per purchase month as of each close.

    A close is the end of a month in which an update or a late payment arrived. It covers the orders
    reconciled as of that time and purchased in or before that month. Later arrivals never alter an
    earlier close. A month whose orders have all been removed appears one last time, with zeros.
    """
    updates, late_payments = feeds = read_feeds(spark, folder)
    orders, items, customers = load_sources(
        spark, folder, ORDERS, ORDER_ITEMS, CUSTOMERS
    )
    arrival_months = union_by_name(feed.select(_accounting_period()) for feed in feeds)
    close_months = arrival_months.agg(expr("sort_array(collect_set(since))")).scalar()
    entries = (
        _build_order_intervals(orders, updates, customers)
        .join(items.distinct_keys(), "order_id")
        .join(
            _sum_payments_by_period(
                read_export(spark, folder, PAYMENTS), late_payments
            ),
            "order_id",
        )
        .withColumn("since", greatest("since", "paid_since", "purchase_month"))
        .groupBy("purchase_month", "since", "until")
        .agg(
            expr("sum(if(is_first, n_rows, 0)) AS n"),
            expr("sum(paid * n_rows) AS amount"),
        )
        .withColumn("closes", close_months)
        .selectExpr("*", "posexplode(closes) AS (number, close)")
        .where("close >= since AND (close >= until) IS NOT TRUE")
        .selectExpr(
            "purchase_month",
            """stack(2,
                close, n, amount, n, amount,
                get(closes, number + 1), NULL, NULL, -n, -amount
            ) AS (close_month, order_count, revenue, count_change, revenue_change)""",
        )
    )
    return sum_by_key(
        ["close_month", "purchase_month"], entries.where("close_month IS NOT NULL")
    )
