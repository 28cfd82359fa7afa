"""Incrementally update reconciled orders and monthly metrics as source rows arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, struct, when

from tallyloom.functions.times import month_start
from tallyloom.operators.aggregates import union_by_name
from tallyloom.operators.calendar import fill_calendar
from tallyloom.operators.cleaning import (
    clean,
    clean_join_key,
    pack_rows_with_key,
    build_cast_exprs,
    unpack_rows,
)
from tallyloom.plans.reconciliation.orders import reconcile
from tallyloom.plans.reconciliation.outcome import with_fan_out
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import (
    CUSTOMERS,
    LATE_PAYMENTS_SCHEMA,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
)
from tallyloom.sources.exports import (
    load_sources,
    read_export,
    read_exports,
    read_cleaned_with_duplicates,
)
from tallyloom.sources.source import prepare_sources, sources_from_cleaned
from tallyloom.storage.keys import KeySet
from tallyloom.storage.scratch import materialize
from tallyloom.storage.tables import (
    BATCH_ID_COLUMN,
    AppendTable,
    HistoryTable,
    KeyedTable,
)
from tallyloom.streaming.job import Landing, StreamJob

_STREAMING_SOURCES = (ORDERS, ORDER_ITEMS, PAYMENTS)
_STATIC_SOURCES = (CUSTOMERS, PRODUCTS)

# Retain recent versions of the series for in-flight readers.
_RETAINED_SERIES_COUNT = 16


class ReconciledOrdersStream(StreamJob):
    """Maintains the reconciled table from the orders, items and payments feeds.

    An order is added once it appears in all three feeds, regardless of arrival order or delay, and
    later rows update it. Stream-stream joins cannot update emitted rows, so input rows are stored
    by order id and each batch recomputes its affected orders from their full history.

    Customers and products are snapshotted from `static_folder` when the job first runs.
    """

    def __init__(self, spark: SparkSession, folder: str, static_folder: str):
        super().__init__(spark, folder)
        self._static_folder = static_folder
        self._static = {
            s: AppendTable(spark, f"{folder}/{s.name}", s.key) for s in _STATIC_SOURCES
        }
        self._arrivals = HistoryTable(spark, f"{folder}/arrivals", "order_id")
        self._reconciled = KeyedTable(
            spark, f"{folder}/reconciled", "order_id", read_whole=True
        )

    def prepare(self) -> None:
        exports = read_exports(self.spark, self._static_folder, list(self._static))
        writes = (
            partial(self._static[s].append, 0, clean(raw_df, s))
            for s, raw_df in exports.items()
        )
        run_concurrently(self.spark, writes)

    def stream(self, landing: Landing) -> DataFrame:
        feeds = (
            pack_rows_with_key(landing.read_export(self.spark, s), s)
            for s in _STREAMING_SOURCES
        )
        return union_by_name(feeds)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._arrivals.append(batch_id, batch_df)
        affected_keys = self._arrivals.keys_of(batch_id)
        history_df = self._arrived_for(affected_keys)
        orders, items, payments = prepare_sources(
            {s: unpack_rows(history_df, s) for s in _STREAMING_SOURCES}
        )
        references = zip(
            _STATIC_SOURCES, (orders.with_repeats().rows, items.with_repeats().rows)
        )
        customers, products = sources_from_cleaned(
            {
                spec: _read_referenced_rows(self._static[spec], df, affected_keys)
                for spec, df in references
            }
        )
        self._reconciled.upsert(
            batch_id, reconcile(orders, items, payments, customers, products)
        )

    def _arrived_for(self, affected_keys: KeySet) -> DataFrame:
        """Read these orders' full history. Any extra orders included recompute to the same result."""
        history_df = self._arrivals.read()
        if affected_keys.is_bulk_for(history_df):
            return affected_keys.sift(history_df)
        return materialize(self._arrivals.read(affected_keys))

    def result(self) -> DataFrame:
        return self._reconciled.read()


def _read_referenced_rows(
    table: AppendTable, referencing_df: DataFrame, affected_keys: KeySet
) -> DataFrame:
    full_df = table.read()
    return (
        full_df
        if affected_keys.is_bulk_for(full_df)
        else table.narrowed_to(referencing_df)
    )


class MonthlyVolumeStream(StreamJob):
    """Restates monthly order counts and revenue from the `late_payments` feed.

    Each payment counts once, in its order's purchase month, even if it was also in the export. An
    order is counted when its first payment arrives. Each batch adds its delta to the series.

    The series is initialized from the tables in `static_folder` when the job first runs.
    """

    def __init__(self, spark: SparkSession, folder: str, static_folder: str):
        super().__init__(spark, folder)
        self._static_folder = static_folder
        self._order_months = AppendTable(spark, f"{folder}/order_months", "order_id")
        self._payments = HistoryTable(spark, f"{folder}/payments", "order_id")
        self._series = AppendTable(spark, f"{folder}/series")

    def prepare(self) -> None:
        if self._series.batch_ids():
            return
        initial_payments = _key_payments_by_order_id(
            read_export(self.spark, self._static_folder, PAYMENTS)
        )
        writes = [
            partial(self._order_months.append, 0, self._rows_if_paid()),
            partial(self._payments.append, 0, initial_payments),
        ]
        run_concurrently(self.spark, writes)
        self._restate(0, self._difference(0))

    def _rows_if_paid(self) -> DataFrame:
        """Return `n_rows` per order and `month`: the order's reconciled row count once paid."""
        orders, customers = load_sources(
            self.spark, self._static_folder, ORDERS, CUSTOMERS
        )
        items = read_cleaned_with_duplicates(
            self.spark, self._static_folder, ORDER_ITEMS
        )
        return (
            with_fan_out(orders, customers.rows)
            .groupBy("order_id", month_start(col(PURCHASED_AT)).alias("month"))
            .agg(F.sum("fan_out").alias("n_rows"))
            .dropna()
            .join(items.select("order_id").distinct(), "order_id")
        )

    def stream(self, landing: Landing) -> DataFrame:
        late_payments = landing.read(self.spark, "late_payments", LATE_PAYMENTS_SCHEMA)
        return _key_payments_by_order_id(late_payments.drop("received_at"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._payments.append(batch_id, batch_df)
        affected_keys = self._payments.keys_of(batch_id)
        self._restate(
            batch_id, self.result(), self._difference(batch_id, affected_keys)
        )

    def _difference(
        self, batch_id: int, affected_keys: KeySet | None = None
    ) -> DataFrame:
        """Compute a batch's monthly deltas from the full payment history of its affected orders."""
        amount = PAYMENTS.rules["payment_value"].cleaned(col("payment.payment_value"))
        order_deltas = (
            self._payments.read(affected_keys)
            .groupBy("order_id", "payment")
            .agg(expr(f"min({BATCH_ID_COLUMN}) = {batch_id} AS is_new"))
            .groupBy("order_id")
            .agg(
                F.sum(when(col("is_new"), amount)).alias("added"),
                bool_and("is_new").alias("was_unpaid"),
            )
        )
        return (
            order_deltas.join(self._order_months.read(affected_keys), "order_id")
            .groupBy(col("month").alias(PURCHASED_AT))
            .agg(
                expr("sum(IF(was_unpaid, n_rows, 0)) AS order_count"),
                expr("sum(added * n_rows) AS revenue"),
            )
        )

    def _restate(self, batch_id: int, *dfs: DataFrame) -> None:
        self._series.append(
            batch_id, fill_calendar(union_by_name(dfs), PURCHASED_AT, "month")
        )
        self._series.discard(self._series.batch_ids()[:-_RETAINED_SERIES_COUNT])

    def result(self) -> DataFrame:
        return self._series.read_batches([self._series.last_batch_id()]).drop(
            BATCH_ID_COLUMN
        )


def _key_payments_by_order_id(raw_df: DataFrame) -> DataFrame:
    payment = struct(*build_cast_exprs(raw_df, PAYMENTS)).alias("payment")
    return raw_df.select(clean_join_key(raw_df, PAYMENTS, "order_id"), payment)
