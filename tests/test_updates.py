"""Stored tables reach the same state regardless of batch order, replays or interruptions."""

from datetime import datetime

import pytest

from tallyloom.operators.cleaning import clean
from tallyloom.plans.updates.feeds import split_by_arrival
from tallyloom.plans.updates.incremental import incremental_reconcile
from tallyloom.plans.updates.order_book import OrderBook
from tallyloom.sources.catalog import ORDER_UPDATES_SCHEMA, ORDERS
from tallyloom.sources.exports import read_table
from tests.support import (
    make_df,
    collect_sorted,
    write_tables,
)


def make_updates_df(spark, *updates):
    """Build a DataFrame of updates to order 'o' from (update_id, status, day of change) tuples."""
    received_at = datetime(2024, 2, 1)
    rows = (
        (
            update_id,
            "o",
            "c",
            status,
            None,
            None,
            None,
            datetime(2024, 1, day),
            received_at,
        )
        for update_id, status, day in updates
    )
    return make_df(spark, ORDER_UPDATES_SCHEMA.toDDL(), rows)


def test_stale_update_does_not_overwrite_or_restore_order(spark, tmp_path):
    order_book = OrderBook(spark, str(tmp_path))
    initial_rows = [("o", "c", "invoiced"), ("o", "d", "invoiced")]
    order_book.create(
        clean(make_df(spark, ORDERS.layout.toDDL(), initial_rows), ORDERS)
    )
    steps = [
        ((5, "shipped", 5), [("shipped", 5)]),
        ((9, "processing", 4), [("shipped", 5)]),
        ((6, "returned", 5), []),
        ((5, "shipped", 5), []),
        ((1, "delivered", 6), [("delivered", 1)]),
    ]
    for update, expected in steps:
        order_book.apply(make_updates_df(spark, update))
        assert (
            collect_sorted(order_book.read(), "order_status", "update_id") == expected
        )


def test_batches_contain_every_row_once_in_arrival_order(spark, messy_tables):
    updates_df = read_table(spark, messy_tables, "order_updates")
    batches = [
        collect_sorted(batch_df, "received_at")
        for [batch_df] in split_by_arrival(updates_df, deliveries=4)
    ]
    assert all(batches) and len(batches) == 4
    assert sum(batches, []) == collect_sorted(updates_df, "received_at")


def test_incremental_batch_rewrites_only_affected_orders(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        raw_orders=[(order_id, "c", "shipped") for order_id in ("paid", "rescued")],
        raw_order_items=[("paid",), ("rescued",)],
        raw_payments=[("paid",)],
        late_payments=[("rescued", 1, "card", 1, "5", datetime(2024, 1, 1))],
    )
    reconciled_df = incremental_reconcile(spark, input_dir, str(tmp_path), deliveries=1)
    assert collect_sorted(reconciled_df, "order_id", "total_paid") == [
        ("paid", 0),
        ("rescued", 5),
    ]
    changes_df = spark.read.parquet(f"{tmp_path}/reconciled/changes")
    assert set(collect_sorted(changes_df, "order_id")) == {("rescued",)}
