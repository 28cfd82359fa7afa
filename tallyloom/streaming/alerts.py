"""Alerts that correlate events from two feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyloom.operators.aggregates import union_by_name
from tallyloom.operators.cleaning import clean_join_key, build_cast_exprs
from tallyloom.operators.skew import find_hot_keys
from tallyloom.operators.time_join import join_within_days
from tallyloom.plans.updates.feeds import clean_updates
from tallyloom.sources.catalog import (
    LATE_PAYMENTS_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    PAYMENTS,
)
from tallyloom.storage.scratch import materialize
from tallyloom.storage.tables import BATCH_ID_COLUMN, AppendTable, HistoryTable
from tallyloom.streaming.job import Landing, StreamJob
from tallyloom.streaming.repeats import deduplicate_stream


class PaidAfterCancelStream(StreamJob):
    """Emits an alert for each payment received within `days` after a cancellation.

    Events may arrive in either order with any delay, and later updates do not retract an alert. A
    native stream-stream join would send all events for an order to one task. Instead, events are
    persisted, and each batch joins its new events to their orders' history with a skew-aware join.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, days: int = 30):
        super().__init__(spark, folder)
        self._days = days
        self._events = HistoryTable(spark, f"{folder}/events", "order_id")
        self._alerts = AppendTable(spark, f"{folder}/alerts")

    def stream(self, landing: Landing) -> DataFrame:
        updates = clean_updates(
            landing.read(self.spark, "order_updates", ORDER_UPDATES_SCHEMA)
        )
        cancellations = updates.where("order_status = 'canceled'").selectExpr(
            "order_id", "update_id", "changed_at AS canceled_at"
        )
        late_payments = landing.read(self.spark, "late_payments", LATE_PAYMENTS_SCHEMA)
        payments = late_payments.select(
            clean_join_key(late_payments, PAYMENTS, "order_id"),
            struct(*build_cast_exprs(late_payments, PAYMENTS)).alias("payment"),
        ).where("payment.payment_value > 0")
        events = union_by_name([cancellations, payments]).where("order_id IS NOT NULL")
        return deduplicate_stream(events)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.append(batch_id, batch_df)
        events = materialize(self._events.read(self._events.keys_of(batch_id)))
        new_events = events.where(f"{BATCH_ID_COLUMN} = {batch_id}")
        prior_events = events.where(f"{BATCH_ID_COLUMN} < {batch_id}")
        hot_keys = find_hot_keys(
            (_select_cancellations(events), "order_id"), (_payments(events), "order_id")
        )
        time_columns = ("canceled_at", "paid_at")
        alert_dfs = (
            join_within_days(
                cancellations, payments, "order_id", time_columns, self._days, *hot_keys
            )
            for cancellations, payments in (
                (_select_cancellations(new_events), _payments(events)),
                (_select_cancellations(prior_events), _payments(new_events)),
            )
        )
        self._alerts.append(batch_id, union_by_name(alert_dfs))

    def result(self) -> DataFrame:
        return self._alerts.read()


def _select_cancellations(events: DataFrame) -> DataFrame:
    return events.where("payment IS NULL").select(
        "order_id", "update_id", "canceled_at"
    )


def _payments(events: DataFrame) -> DataFrame:
    return events.where("payment IS NOT NULL").selectExpr(
        "order_id",
        "payment.received_at AS paid_at",
        "payment.payment_number",
        "payment.payment_value",
    )
