"""Compare two versions of the reconciled table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyloom.functions.text import quoted
from tallyloom.operators.aggregates import union_by_name
from tallyloom.operators.cleaning import clean, is_valid_row
from tallyloom.operators.skew import LookupTable
from tallyloom.plans.reconciliation.orders import join_order_details
from tallyloom.plans.reconciliation.rollups import summarize_baskets, summarize_payments
from tallyloom.plans.updates.feeds import (
    UPDATE_VERSION_COLUMNS,
    get_latest_updates,
    read_feeds,
    touched_orders,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import ORDER_ITEMS, ORDERS, PAYMENTS
from tallyloom.sources.exports import read_exports
from tallyloom.sources.source import prepare_sources, filter_raw_by_keys
from tallyloom.sources.spec import SourceSpec
from tallyloom.storage.scratch import materialize


def compare_reconciled(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two reconciled tables as multisets and return one row per order that differs."""
    tagged_dfs = [
        before.selectExpr("*", "1 AS _before", "0 AS _after"),
        after.selectExpr("*", "0 AS _before", "1 AS _after"),
    ]
    by_status = (
        union_by_name(tagged_dfs)
        .groupBy(*map(quoted, before.columns))
        .agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
        .groupBy("order_id", "order_status")
        .agg(
            expr("sum(_before) AS rows_before"),
            expr("sum(_after) AS rows_after"),
            expr("sum(_before * total_paid) AS revenue_before"),
            expr("sum(_after * total_paid) AS revenue_after"),
            expr("any(_before != _after) AS differs"),
        )
    )
    metric_cols = ("rows_before", "rows_after", "revenue_before", "revenue_after")
    change_expr = (
        "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' END"
    )
    return (
        by_status.groupBy("order_id")
        .agg(
            expr("any(differs) AS differs"),
            expr("any(least(rows_before, rows_after) = 0) AS one_sided_status"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .where("differs")
        .selectExpr(
            "order_id",
            f"coalesce({change_expr}, 'changed') AS change_kind",
            *metric_cols,
            f"IF({change_expr} IS NULL, one_sided_status, NULL) AS status_changed",
        )
    )


def _materialize_affected_rows(
    touched: LookupTable, raw: DataFrame, spec: SourceSpec
) -> DataFrame:
    return materialize(filter_raw_by_keys(touched, raw, spec))


def reconciled_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reconciled orders added, removed or changed by updates and late payments.

    This is a dry run of `incremental_reconcile`. Only orders that appear in a feed can differ, so
    only those are reconciled, once without the feeds and once with them.
    """
    exports = read_exports(spark, folder)
    updates, late_payments = read_feeds(spark, folder)
    affected_keys = LookupTable(touched_orders(updates, late_payments), "order_id")
    specs = (ORDERS, ORDER_ITEMS, PAYMENTS)
    reads = (
        partial(_materialize_affected_rows, affected_keys, exports[spec], spec)
        for spec in specs
    )
    exports.update(zip(specs, run_concurrently(spark, reads)))
    orders, items, payments, customers, products = prepare_sources(exports)
    baskets = materialize(summarize_baskets(items, products.rows))

    latest_updates = get_latest_updates(updates).drop(*UPDATE_VERSION_COLUMNS)
    unchanged = orders.join(latest_updates.select("order_id"), "order_id", "left_anti")
    merged_orders = orders.with_rows(
        union_by_name([unchanged, latest_updates.where(is_valid_row(ORDERS))])
    )
    all_payments = union_by_name([exports[PAYMENTS], late_payments.drop("received_at")])
    return compare_reconciled(
        join_order_details(
            orders, baskets, summarize_payments(payments.rows), customers
        ),
        join_order_details(
            merged_orders,
            baskets,
            summarize_payments(clean(all_payments, PAYMENTS)),
            customers,
        ),
    )
