"""Consume the `order_updates` feed, which contains duplicate and out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, isnull

from tallyloom.functions.times import seconds_between
from tallyloom.operators.aggregates import get_latest_rows
from tallyloom.operators.cleaning import is_valid_row
from tallyloom.plans.updates.feeds import UPDATE_VERSION_COLUMNS, clean_updates
from tallyloom.sources.catalog import ORDER_UPDATES_SCHEMA, ORDERS
from tallyloom.storage.tables import KeyedTable
from tallyloom.streaming.job import Landing, StreamJob
from tallyloom.streaming.repeats import deduplicate_by_id

LATE_AFTER_SECONDS = 24 * 60 * 60


class _UpdateAggregation(StreamJob):
    """Runs a stateful aggregation of deduplicated updates by `key` and upserts changed groups."""

    output_mode = "update"
    key: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/table", self.key)

    def _distinct_updates(self, landing: Landing) -> DataFrame:
        updates = landing.read(self.spark, "order_updates", ORDER_UPDATES_SCHEMA)
        return clean_updates(deduplicate_by_id(updates, "update_id"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._table.read()


class LatestOrdersStream(_UpdateAggregation):
    """Maintains the latest version and update count of each updated order, regardless of status."""

    key = "order_id"

    def stream(self, landing: Landing) -> DataFrame:
        updates = self._distinct_updates(landing).drop("received_at")
        return get_latest_rows(updates, self.key, UPDATE_VERSION_COLUMNS).select(
            *ORDERS.layout.names,
            "update_id",
            "changed_at",
            is_valid_row(ORDERS).alias("valid_status"),
            col("n_rows").alias("n_updates"),
        )


class UpdateMonitorStream(_UpdateAggregation):
    """Maintains data quality and lateness metrics for updates, grouped by change date.

    Late updates count toward their event date, not their arrival date.
    """

    key = "change_date"

    def stream(self, landing: Landing) -> DataFrame:
        delay_seconds = seconds_between(col("changed_at"), col("received_at"))
        return (
            self._distinct_updates(landing)
            .groupBy(expr("date(changed_at)").alias(self.key))
            .agg(
                count("*").alias("n_updates"),
                count_if(~is_valid_row(ORDERS)).alias("n_invalid_status"),
                count_if(isnull("order_id")).alias("n_no_order_id"),
                count_if(delay_seconds > LATE_AFTER_SECONDS).alias("n_late"),
                floor(F.max(delay_seconds)).cast("long").alias("max_delay_seconds"),
            )
        )
