"""Read the order update and late payment feeds and split their backlog into batches."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyloom.operators.aggregates import union_by_name, get_latest_rows
from tallyloom.operators.cleaning import clean_values
from tallyloom.sources.catalog import ORDERS, PAYMENTS
from tallyloom.sources.exports import read_table

# Sort key for an order's updates: greater values mean a more recent version.
UPDATE_VERSION_COLUMNS = ("changed_at", "update_id")


def read_feeds(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the `order_updates` and `late_payments` tables."""
    return [
        read_table(spark, folder, name) for name in ("order_updates", "late_payments")
    ]


def clean_updates(updates: DataFrame) -> DataFrame:
    """Clean update values using the rules for orders, without dropping any rows."""
    return clean_values(updates, ORDERS)


def touched_orders(updates: DataFrame, late_payments: DataFrame) -> DataFrame:
    """Return the distinct, non-null cleaned order IDs that appear in either feed."""
    feeds = (clean_updates(updates), clean_values(late_payments, PAYMENTS))
    return union_by_name(feed.select("order_id") for feed in feeds).dropna().distinct()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest cleaned update per order, regardless of status or arrival time."""
    cleaned = clean_updates(updates.drop("received_at"))
    return get_latest_rows(cleaned, "order_id", UPDATE_VERSION_COLUMNS).drop("n_rows")


def split_by_arrival(*feeds: DataFrame, deliveries: int) -> Iterator[list[DataFrame]]:
    """Split the feeds into `deliveries` batches over equal, consecutive `received_at` intervals."""
    arrivals = union_by_name(feed.select("received_at") for feed in feeds)
    min_ts, max_ts = arrivals.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is None:
        return
    batch_starts = [
        min_ts + (max_ts - min_ts) * i / deliveries for i in range(deliveries)
    ]
    start_filters = [
        col("received_at") >= lit(str(ts)).cast("timestamp_ntz") for ts in batch_starts
    ]
    for at_or_after_start, at_or_after_end in zip(
        start_filters, [*start_filters[1:], lit(False)]
    ):
        yield [feed.where(at_or_after_start & ~at_or_after_end) for feed in feeds]
