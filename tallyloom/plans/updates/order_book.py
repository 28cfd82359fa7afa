"""Persistent table of cleaned orders, maintained by upserting order updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyloom.operators.cleaning import is_valid_row
from tallyloom.plans.updates.feeds import (
    UPDATE_VERSION_COLUMNS,
    clean_updates,
    get_latest_updates,
    split_by_arrival,
)
from tallyloom.sources.catalog import ORDERS
from tallyloom.sources.exports import read_cleaned_export, read_table
from tallyloom.storage.keys import KeySet
from tallyloom.storage.scratch import new_scratch_path
from tallyloom.storage.tables import KeyedTable


class OrderBook:
    """Table of cleaned orders in which an order's latest update replaces all of its rows.

    An order updated to an invalid status is hidden from reads but retained as a tombstone, so a
    late-arriving older update cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, "order_id")

    def create(self, orders: DataFrame) -> None:
        """Create the table from the cleaned orders if it does not exist."""
        null_version_exprs = (
            "bigint(NULL) AS update_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        )
        self._table.create(orders.selectExpr("*", *null_version_exprs))

    def apply(self, updates: DataFrame, affected_keys: KeySet | None = None) -> None:
        """Upsert a batch of raw updates, ignoring any that are not newer than the stored version.

        Args:
            affected_keys: Optional precomputed order IDs. Must include every updated order.
        """
        affected_keys = affected_keys or KeySet(
            clean_updates(updates).select("order_id")
        )
        stored = self._table.history(affected_keys).where("update_id IS NOT NULL")
        stored = stored.selectExpr(
            "order_id AS id", f"({', '.join(UPDATE_VERSION_COLUMNS)}) AS version"
        )
        is_stale = expr(
            f"id = order_id AND version >= ({', '.join(UPDATE_VERSION_COLUMNS)})"
        )
        new_updates = get_latest_updates(updates).join(stored, is_stale, "left_anti")
        self._table.upsert(self._table.last_batch_id() + 1, new_updates)

    def read(self, keys: KeySet | None = None) -> DataFrame:
        """Return the current valid orders, optionally filtered to `keys`.

        `update_id` identifies the update that produced each row, or is null if never updated.
        """
        return self._table.read(keys).where(is_valid_row(ORDERS)).drop("changed_at")


def upsert_order_updates(
    spark: SparkSession, folder: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Store the cleaned orders, upsert all updates in arrival order, and return the result.

    An update replaces, inserts or removes its order. Rerunning with the same `output` applies only
    new updates.
    """
    order_book = OrderBook(spark, output or new_scratch_path(spark, "order-book"))
    order_book.create(read_cleaned_export(spark, folder, ORDERS))
    updates = read_table(spark, folder, "order_updates")
    for batch in split_by_arrival(updates, deliveries=deliveries):
        order_book.apply(*batch)
    return order_book.read()
