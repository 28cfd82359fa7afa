"""Keep the reconciled table equivalent to a full rebuild by reprocessing only changed orders."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.cleaning import clean, pack_rows_with_key, unpack_rows
from tallyloom.plans.reconciliation.orders import join_order_details
from tallyloom.plans.reconciliation.rollups import summarize_baskets, summarize_payments
from tallyloom.plans.updates.feeds import read_feeds, split_by_arrival, touched_orders
from tallyloom.plans.updates.order_book import OrderBook
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tallyloom.sources.exports import read_exports
from tallyloom.sources.source import prepare_sources, sources_from_cleaned
from tallyloom.sources.spec import SourceSpec
from tallyloom.storage.keys import KeySet
from tallyloom.storage.scratch import materialize, new_scratch_path
from tallyloom.storage.tables import AppendTable, HistoryTable, KeyedTable


class ReconciledStore:
    """Storage for the reconciled table and the state needed to recompute any order.

    The state consists of the order book, per-order item summaries, cleaned customers, and the raw
    payments used to deduplicate late payments. Each table is organized by its key, so a batch
    reads little more than the rows of the affected orders.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._orders = OrderBook(spark, f"{folder}/orders")
        self._baskets = AppendTable(spark, f"{folder}/baskets", "order_id")
        self._customers = AppendTable(spark, f"{folder}/customers", "customer_id")
        self._payments = HistoryTable(spark, f"{folder}/payments", "order_id")
        self._touched = AppendTable(spark, f"{folder}/touched_orders", "order_id")
        self._reconciled = KeyedTable(
            spark, f"{folder}/reconciled", "order_id", read_whole=True
        )

    def create(self, exports: Mapping[SourceSpec, DataFrame]) -> None:
        """Initialize the store from the five raw exports, unless it is already initialized."""
        if self._reconciled.last_batch_id() >= 0:
            return
        items, products = prepare_sources(
            {spec: exports[spec] for spec in (ORDER_ITEMS, PRODUCTS)}
        )
        writes = [
            partial(self._orders.create, clean(exports[ORDERS], ORDERS)),
            partial(self._baskets.append, 0, summarize_baskets(items, products.rows)),
            partial(self._customers.append, 0, clean(exports[CUSTOMERS], CUSTOMERS)),
            partial(
                self._payments.append,
                0,
                pack_rows_with_key(exports[PAYMENTS], PAYMENTS),
            ),
        ]
        run_concurrently(self._spark, writes)
        self._reconciled.create(self._reconcile())

    def apply(self, updates: DataFrame, late_payments: DataFrame) -> None:
        """Ingest a batch of updates and late payments and recompute the affected orders.

        Affected order IDs are written first, so the next call reprocesses them if the job fails
        partway through. Replaying updates or payments is idempotent.
        """
        batch_id = max(self._touched.last_batch_id(), 0) + 1
        self._touched.append(batch_id, touched_orders(updates, late_payments))
        pending_batch_ids = self._touched.batch_ids(
            after=self._reconciled.last_batch_id()
        )
        affected_keys = self._touched.keys_of(pending_batch_ids)
        payments = pack_rows_with_key(late_payments.drop("received_at"), PAYMENTS)
        writes = [
            partial(self._orders.apply, updates, affected_keys),
            partial(self._payments.append, batch_id, payments),
        ]
        run_concurrently(self._spark, writes)
        self._reconciled.upsert(
            batch_id, self._reconcile(affected_keys), cleared=affected_keys.rows
        )
        self._touched.discard(self._touched.batch_ids()[:-1])

    def _reconcile(self, keys: KeySet | None = None) -> DataFrame:
        order_rows = self._orders.read(keys).drop("update_id")
        customer_rows = self._customers.read()
        if keys:
            order_rows = materialize(order_rows)
            customer_rows = self._customers.narrowed_to(order_rows)
        orders, customers = sources_from_cleaned(
            {ORDERS: order_rows, CUSTOMERS: customer_rows}
        )
        [payments] = prepare_sources(
            {PAYMENTS: unpack_rows(self._payments.read(keys), PAYMENTS)}
        )
        payment_summary = summarize_payments(payments.by_key())
        return join_order_details(
            orders, self._baskets.read(keys), payment_summary, customers
        )

    def read(self) -> DataFrame:
        """Return the current reconciled table."""
        return self._reconciled.read()


def incremental_reconcile(
    spark: SparkSession, folder: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Store the reconciled table, apply all updates and late payments, and return the result.

    A late payment can restore a dropped order, a new order matches previously orphaned items and
    payments, and an order updated to an invalid status is removed.
    """
    store = ReconciledStore(
        spark, output or new_scratch_path(spark, "reconciled-store")
    )
    store.create(read_exports(spark, folder))
    for batch in split_by_arrival(*read_feeds(spark, folder), deliveries=deliveries):
        store.apply(*batch)
    return store.read()
