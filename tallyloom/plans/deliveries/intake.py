"""Ingest a delivery, quarantining invalid files and records instead of failing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.deliveries.reading import report_rejected_files
from tallyloom.plans.loading.loads import loaded_sources
from tallyloom.plans.reconciliation.orders import reconcile
from tallyloom.plans.reconciliation.outcome import compute_run_stats
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import SOURCES
from tallyloom.sources.delivery import Delivery
from tallyloom.sources.exports import read_table
from tallyloom.storage.publish import publish
from tallyloom.storage.scratch import new_scratch_path


def _publish_all(
    spark: SparkSession, output: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    write_tasks = (
        partial(publish, df, f"{output}/{name}.parquet") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def quarantine_bad_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load a delivery's valid records into one table per source and quarantine the rest.

    Returns the quarantine table: records that come from a rejected file, are malformed, or have an
    unparseable amount or timestamp, each with its location, rejection reason and raw line.
    """
    delivery = Delivery(read_table(spark, folder, "export_lines"))
    valid_dfs = {spec.name: delivery.good_records(spec) for spec in SOURCES}
    output = output or new_scratch_path(spark, "intake")
    return _publish_all(spark, output, quarantine=delivery.bad_records(), **valid_dfs)[
        "quarantine"
    ]


def reconcile_export_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconcile a delivery end to end and return the published table.

    Malformed records and records from rejected files go to `quarantine.parquet`. Unparseable values
    are repaired by the usual cleaning rules. Run statistics are written alongside the table.
    """
    output = output or new_scratch_path(spark, "delivery")
    delivery = Delivery(read_table(spark, folder, "export_lines"))
    report_rejected_files(delivery, output)
    with loaded_sources(
        spark, {spec: delivery.export(spec) for spec in SOURCES}
    ) as sources:
        orders, items, payments, customers, _ = sources
        published_tables = _publish_all(
            spark,
            output,
            reconciled=reconcile(*sources),
            counters=compute_run_stats(orders, items, payments, customers),
            quarantine=delivery.bad_records(check_values=False),
        )
    return published_tables["reconciled"]
