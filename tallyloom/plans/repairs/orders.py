"""Order repairs: deduplication, mixed-format timestamp parsing and orphan payment matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, bool_or, coalesce, col, get

from tallyloom.functions.times import EXPORT_TIME_FORMATS, parse_time
from tallyloom.operators.aggregates import get_most_complete_rows
from tallyloom.operators.cleaning import clean_values, is_valid_row
from tallyloom.operators.near_match import find_near_matches
from tallyloom.plans.checks.amounts import ROUNDING_TOLERANCE
from tallyloom.plans.reconciliation.rollups import sum_billed, sum_payments
from tallyloom.sources.catalog import (
    DELIVERED_AT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
)
from tallyloom.sources.exports import load_sources, read_export
from tallyloom.storage.scratch import materialize


def resolve_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate cleaned orders to the most complete row per id, with the candidate row count."""
    [orders] = load_sources(spark, folder, ORDERS)
    return get_most_complete_rows(orders.rows, "order_id")


def parse_mixed_dates(
    spark: SparkSession, folder: str, formats: tuple[str, ...] = EXPORT_TIME_FORMATS
) -> DataFrame:
    """Parse both raw order timestamps with the first matching format, and add its 1-based index."""
    parse_attempts, output_cols = {}, []
    for prefix, name in (("purchase", PURCHASED_AT), ("delivered", DELIVERED_AT)):
        parse_attempts[prefix] = array(*(parse_time(col(name), fmt) for fmt in formats))
        timestamp = coalesce(*(get(prefix, i) for i in range(len(formats))))
        format_index = array_position(prefix, timestamp).cast("int")
        output_cols += [
            timestamp.alias(f"{prefix}_time"),
            format_index.alias(f"{prefix}_format"),
        ]
    return (
        read_export(spark, folder, ORDERS)
        .withColumns(parse_attempts)
        .select("order_id", *output_cols)
    )


def match_orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy match orphan payments to unpaid orders by `order_id`.

    Ids may differ in case and by one character. A payment is an orphan only if no order of any
    status has its id. All candidate pairs are returned, and `amounts_agree` flags those where the
    paid and billed amounts match within the rounding tolerance.
    """
    items, payments = load_sources(spark, folder, ORDER_ITEMS, PAYMENTS)
    known_orders = (
        clean_values(read_export(spark, folder, ORDERS), ORDERS)
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(bool_or(is_valid_row(ORDERS)).alias("is_valid"))
    )
    is_orphan = "is_valid IS NULL"
    is_unpaid = "is_valid AND total_paid IS NULL"
    all_ids = known_orders.join(sum_payments(payments.rows), "order_id", "full")
    unmatched = materialize(all_ids.where(f"{is_orphan} OR {is_unpaid}"))
    orphans = unmatched.where(is_orphan).selectExpr(
        "order_id AS payment_order_id", "total_paid"
    )
    unpaid_orders = unmatched.where(is_unpaid).select("order_id")
    return (
        find_near_matches(orphans, "payment_order_id", unpaid_orders, "order_id")
        .join(sum_billed(items.narrowed_to(unpaid_orders).rows), "order_id", "left")
        .selectExpr(
            "payment_order_id",
            "order_id",
            "distance",
            "total_paid",
            "billed",
            f"(abs(billed - total_paid) <= {ROUNDING_TOLERANCE}) IS TRUE AS amounts_agree",
        )
    )
