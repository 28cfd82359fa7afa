"""Order status history and the daily backlog of unpaid orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyloom.operators.calendar import fill_calendar
from tallyloom.operators.cleaning import clean_join_key
from tallyloom.operators.ordered import (
    NextValue,
    GroupSum,
    OrderedGroups,
    PreviousValue,
    RunningSum,
)
from tallyloom.operators.skew import find_hot_keys
from tallyloom.plans.reconciliation.rollups import sum_billed
from tallyloom.plans.updates.feeds import UPDATE_VERSION_COLUMNS, clean_updates
from tallyloom.sources.catalog import ORDER_ITEMS, ORDERS, PAYMENTS, PURCHASED_AT
from tallyloom.sources.exports import (
    load_sources,
    read_cleaned_with_duplicates,
    read_table,
)
from tallyloom.storage.scratch import materialize


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an order's updates with the same status.

    Invalid statuses are included. The latest version of each order has a null `valid_to`.
    """
    updates = (
        clean_updates(read_table(spark, folder, "order_updates"))
        .select("order_id", "order_status", *UPDATE_VERSION_COLUMNS)
        .dropna()
    )
    [hot_keys] = find_hot_keys((updates, "order_id"))
    return (
        OrderedGroups.of(
            updates.distinct(), ["order_id"], UPDATE_VERSION_COLUMNS, hot_keys
        )
        .scan(
            seq=RunningSum("1"),
            total=GroupSum("1"),
            status_before=PreviousValue("order_status"),
        )
        .where("order_status IS DISTINCT FROM status_before")
        .scan(run_no=RunningSum("1"), next_run=NextValue("struct(seq, changed_at)"))
        .rows()
        .selectExpr(
            "order_id",
            "int(run_no) AS version_no",
            "order_status",
            "changed_at AS valid_from",
            "next_run.changed_at AS valid_to",
            "coalesce(next_run.seq, total + 1) - seq AS n_updates",
        )
    )


def _find_unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return `opened_on`, `settled_on` and `billed` for orders with no payment in the export.

    Orders without a purchase date are excluded.
    """
    [items] = load_sources(spark, folder, ORDER_ITEMS)
    paid_order_ids = (
        read_cleaned_with_duplicates(spark, folder, PAYMENTS)
        .select("order_id")
        .distinct()
    )
    late_payments = read_table(spark, folder, "late_payments")
    first_payments = late_payments.groupBy(
        clean_join_key(late_payments, PAYMENTS, "order_id")
    ).agg(expr("date(min(received_at)) AS paid_on"))
    unpaid = materialize(
        read_cleaned_with_duplicates(spark, folder, ORDERS)
        .groupBy("order_id")
        .agg(expr(f"date(min({PURCHASED_AT})) AS opened_on"))
        .dropna()
        .join(paid_order_ids, "order_id", "left_anti")
    )
    return (
        unpaid.join(first_payments, "order_id", "left")
        .join(
            sum_billed(items.narrowed_to(unpaid.select("order_id")).rows),
            "order_id",
            "left",
        )
        .selectExpr(
            "opened_on",
            "IF(paid_on < opened_on, opened_on, paid_on) AS settled_on",
            "coalesce(billed, 0) AS billed",
        )
    )


def unpaid_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Track the daily backlog of orders with no payment in the export as late payments arrive.

    An order opens on its purchase date and settles on the day its first late payment is received,
    regardless of amount. The settlement date is never earlier than the purchase date.
    """
    deltas = (
        _find_unpaid_orders(spark, folder)
        .selectExpr(
            "stack(2, opened_on, 1, 0, billed, settled_on, 0, 1, -billed)"
            " AS (backlog_date, opened, settled, amount)"
        )
        .dropna()
        .groupBy("backlog_date")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "settled", "amount")))
    )
    daily_deltas = fill_calendar(deltas, "backlog_date", "day")
    return (
        OrderedGroups.of(daily_deltas, [], ["backlog_date"])
        .scan(
            still_open=RunningSum("opened - settled"), open_amount=RunningSum("amount")
        )
        .rows()
        .drop("amount")
    )
